"""Repeated lines of a corpus, exact or with small edits.

Lines are compared by the letters and digits of their words. Each line is taken as a ring, with its
first word after the last. An edit changes at most four runs of four words in it, so at 0.8 similarity
a fifth of the runs stay. If the runs of each line are put in order, the seldom ones first, then two
similar lines share one of their first four fifths. Only these runs key a line, and only if another
line has them too. Lines that share a key are linked to one of them, if the edit similarity of their
words confirms it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.components import connected_groups, links_in_bucket, similar_links, spread_buckets
from edgeloom.llm.tables import stored
from edgeloom.llm.word_blocks import Block, count_over_blocks, load_block, totals_of, write_blocks
from edgeloom.llm.words import MIX, hash_words, scramble, sums
from edgeloom.session import fresh_folder

LEAST_WORDS = 5
LEAST_SIMILARITY = 0.8
#: The characters from U+0001 up to the surrogates.
CODES = 0xD7FF
#: Pairs of words that a line has beyond a less similar one, to find others that have them too.
REST = 12
#: Numbers that a task holds to compare one line with others.
STEP_VALUES = 2_000_000
#: A run of letters and digits, or the end of a line.
WORD_OR_END = re.compile(r"[^\W_]+|\n")
#: Where the hash of a run of words and the number of its line in a block share 64 bits, those of the line.
LINE_BITS = np.uint64(22)


def lines_of(
    docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``key`` and ``codes``, for lines of ``least_words`` words or more.

    ``key`` is a hash of all words. ``codes`` has one of CODES characters for each word, by its hash,
    so that words can be aligned as text; it is null for lines under LEAST_WORDS words.
    """
    end = hash_words(["\n"])[0]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            found = [[] if t is None else [*WORD_OR_END.findall(t.lower()), "\n"] for t in part.column(1).to_pylist()]
            hashes = hash_words([w for x in found for w in x])
            ends = np.flatnonzero(hashes == end)
            starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
            lengths = ends - starts
            doc = np.searchsorted(np.cumsum([len(x) for x in found]), ends, "right")
            line = np.arange(len(ends)) - np.searchsorted(doc, doc)
            place = (np.arange(len(hashes)) - np.repeat(starts, lengths + 1)).astype("u8")
            keys = scramble(sums(scramble(hashes + place * MIX[2]), lengths + 1)).view("i8")
            codes = (hashes % np.uint64(CODES) + np.uint64(1)).astype("<u2").tobytes().decode("utf-16-le")
            chosen = np.flatnonzero(lengths >= max(1, least_words))
            texts = [codes[starts[k] : ends[k]] if lengths[k] >= LEAST_WORDS else None for k in chosen]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc[chosen])), pa.array(line[chosen], "int32"), pa.array(keys[chosen]), pa.array(texts, "string")],
                ["doc_id", "line", "key", "codes"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(split, f"doc_id {id_type}, line int, key bigint, codes string")


def split_codes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The length of each text and the numbers of all characters."""
    return texts.str.len().to_numpy("i8"), np.frombuffer("".join(texts).encode("utf-16-le"), "<u2").astype("u8")


def word_runs(block: Block, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words of each line, sorted: a hash of the run in the upper bits, the line in the lower.

    The first words follow the last ones, so a line has as many runs as words.
    """
    codes = block.words[block.tokens]
    line = np.repeat(np.arange(len(block.lengths)), block.lengths)
    start, length = (np.cumsum(block.lengths) - block.lengths)[line], block.lengths[line]
    place = np.arange(len(codes)) - start
    total = codes
    for k in range(1, width):
        total = scramble(total * MIX[0] + MIX[1]) + codes[start + (place + k) % length]
    return np.unique(scramble(total) >> LINE_BITS << LINE_BITS | line.astype("u8"))


def with_seldom_runs(texts: DataFrame, least_similarity: float) -> DataFrame:
    """``key``, ``codes`` and the ``runs`` by which similar lines meet, for ``texts`` (``key, codes``).

    Of n words at most (1 - least_similarity) * n are edited, and each edit takes away no more runs than
    a run has words. So one more run than that, the seldom ones first, has one in common with every
    similar line. Runs that no other line has are left out, and lines without any other run too.
    """
    width = min(LEAST_WORDS - 1, max(1, math.ceil(1 / max(1e-9, 1 - least_similarity) - 1e-6) - 1))
    folder = fresh_folder(texts.sparkSession, "line-blocks")
    blocks = write_blocks(texts.select(F.col("key").alias("doc_id"), F.col("codes").alias("text")), folder, split=split_codes)

    def lines_with_run(block: Block) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        runs, lines = np.unique(word_runs(block, width) >> LINE_BITS << LINE_BITS, return_counts=True)
        return {"run": (runs, lines[None])}

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        block = load_block(folder, rows["block"].iloc[0])
        found = word_runs(block, width)
        line, run = (found & ((np.uint64(1) << LINE_BITS) - np.uint64(1))).astype("i8"), found >> LINE_BITS
        _, lines = np.unique(run, return_counts=True)
        total = np.repeat(totals_of(rows, "run", 1)[0], lines)
        shared = total > 1
        alone = np.bincount(line[~shared], minlength=len(block.lengths))
        line, run, total = line[shared], run[shared].astype("i8"), total[shared]
        order = np.lexsort((run, total, line))
        line, run = line[order], run[order]
        rank = alone[line] + np.arange(len(line)) - np.searchsorted(line, line)
        chosen = rank <= np.floor(width * (1 - least_similarity) * block.lengths + 1e-9)[line]
        line, first = np.unique(line[chosen], return_index=True)
        codes = block.words[block.tokens].astype("<u2").tobytes().decode("utf-16-le")
        ends = np.cumsum(block.lengths)
        return pd.DataFrame(
            {
                "key": block.ids[line],
                "codes": [codes[ends[k] - block.lengths[k] : ends[k]] for k in line],
                "runs": np.split(run[chosen], first[1:]) if len(line) else [],
            },
            dtype=object,
        ).astype({"key": "i8"})

    counted = count_over_blocks(blocks, folder, lines_with_run)
    return counted.groupBy("block").applyInPandas(choose, "key bigint, codes string, runs array<bigint>")


def are_similar(a: Column, b: Column, least_similarity: float) -> Column:
    """Whether 1 less the edit distance over the longer length is at least ``least_similarity``."""
    longest, shortest = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    most = F.floor(longest * (1 - least_similarity) + 1e-9).cast("int")
    return F.when(longest - shortest > most, False).otherwise(F.call_function("levenshtein", a, b, most) >= 0)


def edit_distances(one: np.ndarray, others: list[np.ndarray], most: int) -> np.ndarray:
    """The edit distance of each of some texts from one, where it is at most ``most``; else a larger number.

    Only places that ``most`` edits can reach are kept, for all texts at once.
    """
    lengths = np.array([len(x) for x in others], "i8")
    size = max(len(one), int(lengths.max(initial=0))) + 2 * most + 1
    # A zero stands for no character.
    padded = np.zeros((len(others), size), "u2")
    padded[np.arange(size) - most < lengths[:, None]] = 1
    padded[:, :most] = 0
    padded[padded > 0] = np.concatenate([*others, np.empty(0, "u2")])
    steps = np.arange(2 * most + 1, dtype="i4")
    far = np.int32(1 << 20)
    row = np.tile(np.where(steps < most, far, steps - most).astype("i4"), (len(others), 1))
    for k, code in enumerate(one):
        best = row + (padded[:, k : k + len(steps)] != code)
        np.minimum(best[:, :-1], row[:, 1:] + 1, out=best[:, :-1])
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    at = lengths - len(one) + most
    inside = (at >= 0) & (at < len(steps))
    return np.where(inside, row[np.arange(len(others)), np.where(inside, at, 0)], far)


def link_similar(texts: list[np.ndarray], similar: np.ndarray, least_similarity: float) -> tuple[list[int], list[int]]:
    """Links that connect all similar ones of some lines' codes, of which those marked ``similar`` are connected."""
    lengths = np.array([len(x) for x in texts], "i8")
    starts, codes = np.cumsum(lengths) - lengths, np.concatenate(texts)
    known = np.zeros(1 << 16, bool)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        longer = np.maximum(lengths[others], lengths[one])
        most = np.floor(longer * (1 - least_similarity) + 1e-9).astype("i8")
        hit = np.zeros(len(others), bool)
        near = np.flatnonzero(np.abs(lengths[others] - lengths[one]) <= most)
        if len(near):
            # All but the edited words occur in both lines.
            n = lengths[others[near]]
            first = np.cumsum(n) - n
            known[texts[one]] = True
            shared = np.add.reduceat(known[codes[np.repeat(starts[others[near]] - first, n) + np.arange(n.sum())]], first, dtype="i8")
            known[texts[one]] = False
            near = near[shared >= (longer - most)[near]]
        step = max(1, STEP_VALUES // (2 * int(lengths[one]) + 1))
        for some in (near[k : k + step] for k in range(0, len(near), step)):
            found = edit_distances(texts[one], [texts[k] for k in others[some]], int(most[some].max()))
            hit[some] = found <= most[some]
        return hit

    return links_in_bucket(similar, alike)


def beyond(a: Column, b: Column) -> Column:
    """Hashes of up to REST pairs of neighbouring words in the codes ``a`` and not in ``b``."""

    def pairs(codes: Column) -> Column:
        words = F.split(codes, "")
        return F.transform(F.arrays_zip(words.alias("w"), F.slice(words, 2, F.length(codes)).alias("next")), lambda x: F.hash(x))

    return F.slice(F.sort_array(F.array_except(pairs(a), pairs(b))), 1, REST)


def repeated_lines(
    docs: DataFrame, least_similarity: float = LEAST_SIMILARITY, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Every line that repeats another one, and the occurrence that stays.

    Returns ``doc_id, line`` (from 0) and ``kept_doc_id, kept_line``. The first occurrence by
    document id and line stays for each connected group of similar lines. Lines under ``least_words``
    words are never repeats, and those under LEAST_WORDS words only exact ones; null and empty texts have no lines; rows of ``docs`` with the same id
    and text are taken as one document, a null id as the smallest.
    """
    occurrences = stored(lines_of(docs, least_words), "lines")
    texts = occurrences.where("codes is not null").select("key", "codes").dropDuplicates(["key"])
    texts = stored(with_seldom_runs(texts, least_similarity), "line-runs")
    members = texts.select(F.explode("runs").alias("key"), F.col("key").alias("item"))

    def check(links: DataFrame) -> DataFrame:
        sides = [texts.select(F.col("key").alias(s), F.col("codes").alias(f"codes_{s}")) for s in "ab"]
        return links.join(sides[0], "a").join(sides[1], "b").select(
            "a",
            "b",
            are_similar(F.col("codes_a"), F.col("codes_b"), least_similarity).alias("similar"),
            beyond(F.col("codes_a"), F.col("codes_b")).alias("rest"),
        )

    def settle(buckets: DataFrame) -> DataFrame:
        """Links that connect all similar lines of each bucket."""
        buckets = stored(buckets, "buckets")
        found = buckets.join(texts.select(F.col("key").alias("item"), "codes"), "item")
        return spread_buckets(found, buckets.count()).groupBy("key").applyInPandas(link_bucket, "a bigint, b bigint")

    def link_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(x.encode("utf-16-le"), "<u2") for x in rows["codes"]]
        items = rows["item"].to_numpy()
        a, b = link_similar(codes, rows["similar"].to_numpy(bool), least_similarity)
        return pd.DataFrame({"a": items[np.array(a, "i8")], "b": items[np.array(b, "i8")]})

    groups = connected_groups(similar_links(members, check, settle)).withColumnRenamed("item", "key")
    grouped = occurrences.join(groups, "key", "left").select("doc_id", "line", F.coalesce("first", "key").alias("group"))
    place = F.struct("doc_id", "line")
    kept = grouped.groupBy("group").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    return (
        grouped.join(kept, "group")
        .where(~place.eqNullSafe(F.col("kept")))
        .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))
    )


def without_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeats`` names, and without documents that lose all lines."""
    dropped = repeats.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).alias("dropped")
    texts = docs.alias("docs").join(dropped, F.col("docs.doc_id").eqNullSafe(F.col("dropped.doc_id")), "left")
    lines = F.split("docs.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped.lines"))
    text = F.array_join(F.transform(stay, lambda k: F.get(lines, k)), "\n")
    cut = F.col("dropped.lines").isNotNull()
    columns = [F.when(cut, text).otherwise(F.col("docs.text")).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]
    return texts.where(~cut | (F.trim(text) != "")).select(columns)
