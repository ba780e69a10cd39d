"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np

from edgeloom.llm.spelling import LETTERS, spelling_variants

CAPITALS = {c: c + 32 for c in range(65, 91)}
RANDOM = np.random.default_rng(3)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts: list[str | None], letters: int, occurrences: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in LETTERS.findall((t or "").translate(CAPITALS)))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= occurrences}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    result = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return result


def test_variants_equal_those_of_all_pairs(spark):
    # Few letters and lengths, so that many words are near, with letters doubled and equal counts.
    words = {"".join(RANDOM.choice(list("aabÉé"), RANDOM.integers(2, 7))) for _ in range(300)}
    texts = [f"{w.upper() if k % 3 else w}, " * int(RANDOM.pareto(0.7) + 1) for k, w in enumerate(sorted(words))]
    texts += ["colour color colours " * 9, "Colour? colr" * 3, "color " * 90, None, "", "1 2 3", "x" * 3000 + " " + "x" * 3001]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    for letters, occurrences in ((3, 1), (5, 3)):
        found = spelling_variants(docs, letters, occurrences).collect()
        assert len(found) == len({r.word for r in found})
        assert {tuple(r) for r in found} == expected(texts, letters, occurrences)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
