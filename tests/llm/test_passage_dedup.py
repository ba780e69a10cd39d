"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import numpy as np

from edgeloom.llm.passage_dedup import hash_runs, repeated_passages, without_passages, write_texts
from edgeloom.llm.words import WORD
from edgeloom.session import fresh_folder

RANDOM = np.random.default_rng(11)


def kept_words(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """Id, word count and the words left of every row, by looking every window up."""
    order = lambda i: float("-inf") if i is None else i
    first: dict[tuple, float] = {}
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, float("inf")), order(i))
    result = []
    for i, words in texts:
        covered = np.zeros(len(words), bool)
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < order(i):
                covered[k : k + length] = True
        result.append((i, len(words), " ".join(w for w, c in zip(words, covered) if not c)))
    return result


def made_up(n: int, words: int = 3000) -> str:
    return " ".join(f"w{k}" for k in RANDOM.integers(0, words, n))


def found(spark, rows: list[tuple], length: int, seed: int) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id bigint, text string, anchor string, start int")
    texts = fresh_folder(spark, "texts")
    blocks = write_texts(docs, texts)
    cleaned = without_passages(blocks, texts, repeated_passages(blocks, texts, length, seed)).collect()
    assert all(r.n_removed == r.n_words - len(WORD.findall(r.text)) for r in cleaned)
    return [(r.doc_id, r.n_words, r.text) for r in cleaned]


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is not None, r))


def test_hash_of_a_run_depends_on_its_words_only():
    hashes = RANDOM.integers(0, 2**63, 200).astype("u8")
    for n in (1, 2, 7, 16, 50):
        whole = hash_runs(hashes, n)
        assert len(whole) == 201 - n
        assert whole[13] == hash_runs(hashes[13 : 13 + n], n)[0]


def test_passages_equal_those_of_all_windows(spark):
    common, other = made_up(70), made_up(55)
    base = made_up(400).split()
    rows = [(k, f"{made_up(int(RANDOM.integers(0, 90)))} {common} {made_up(30)}") for k in range(10, 30)]
    for k in range(30, 45):  # copies with other edits each, and a passage moved to another place
        copy = list(base)
        for at in RANDOM.integers(0, 400, 4):
            copy[at] = f"edit{k}"
        rows.append((k, " ".join(copy) + (f"\n{other}" if k % 2 else "")))
    rows += [(5, f"{common}\t{made_up(9)}\n{common}"), (45, other), (46, f"{other} {other}"), (47, " ".join(base))]
    assert in_order(found(spark, rows, 50, 16)) == in_order(kept_words(rows, 50))


def test_odd_rows_and_few_different_words(spark):
    few = [(int(k), made_up(int(n), 2)) for k, n in enumerate(RANDOM.integers(0, 60, 60))]
    same = "a " * 40
    rows = [*few, (100, same), (101, same), (101, same), (None, made_up(30, 2)), (None, None), (102, ""), (103, " \n"), (101, "a b")]
    assert in_order(found(spark, rows, 9, 3)) == in_order(kept_words(rows, 9))
    assert found(spark, [], 9, 3) == []
