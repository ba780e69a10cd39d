"""Benchmark passages that occur in documents, up to a few edits, by the q-gram lemma.

A passage of m characters with at most k edits still shares m + 1 - q (k + 1) runs of q characters
with the text, all on diagonals that differ by at most k. So shared runs are counted in overlapping
bands of diagonals, and only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
#: One edit is allowed for so many characters of a passage.
CHARS_PER_EDIT = 20
#: Longer items are searched in overlapping passages of this length, so parts of them are found.
PASSAGE = 160
#: So are shorter ones, at small steps, so that any quote of QUOTE + QUOTE_STEP characters is found.
QUOTE, QUOTE_STEP = 80, 20
#: Characters of benchmark text that are sent to the executors at a time.
PART_CHARS = 7_000_000
SLICE_CHARS = 2_000_000
LEAKS = "array<struct<item_id bigint, start bigint, end bigint, edits bigint>>"
SPACE, GAP = 32, 0


class Passages(NamedTuple):
    """Benchmark passages, and the places of all their q-grams sorted by hash."""

    items: list[int]
    codes: list[np.ndarray]
    edits: np.ndarray
    bound: np.ndarray
    grams: np.ndarray
    passage: np.ndarray
    offset: np.ndarray
    present: np.ndarray


@cache
def folding() -> np.ndarray:
    """For each character of the basic plane its lower-case letter or digit, or a space."""
    lower = [c.lower() for c in map(chr, range(0x10000))]
    return np.array([ord(c) if len(c) == 1 and c.isalnum() else SPACE for c in lower], "u4")


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between, and each one's place in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < 0x10000, folding()[np.minimum(codes, 0xFFFF)], codes)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    places = np.flatnonzero(kept)
    return codes[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of Q characters."""
    if len(codes) < Q:
        return np.empty(0, "u4")
    found, width = codes * np.uint32(0x9E3779B1) + np.uint32(1), 1
    while width < Q:
        step = min(width, Q - width)
        found = found[:-step] * np.uint32(0x85EBCA6B) + (found[step:] ^ (found[step:] >> np.uint32(15)))
        width += step
    return found


def index_passages(items: list[tuple[int, str]]) -> Passages:
    """Cut items into passages and index their q-grams. Items under Q letters and digits are left out."""
    owners, codes = [], []
    for item, text in items:
        whole = np.trim_zeros(folded(text or "")[0] - SPACE) + np.uint32(SPACE)
        for size, step in ((PASSAGE, PASSAGE // 2), (QUOTE, QUOTE_STEP)):
            last = max(0, len(whole) - size)
            for start in [*range(0, last, step), last]:
                part = whole[start : start + size]
                if len(part) >= Q and (size == PASSAGE or last):
                    owners.append(item)
                    codes.append(part)
    lengths = np.array([len(x) for x in codes], "i8")
    edits = np.maximum(0, np.minimum(lengths // CHARS_PER_EDIT, lengths // Q - 1))
    grams = [gram_hashes(x) for x in codes]
    joined = np.concatenate([np.empty(0, "u4"), *grams])
    passage = np.repeat(np.arange(len(codes)), [len(x) for x in grams])
    offset = np.concatenate([np.empty(0, "i8"), *(np.arange(len(x)) for x in grams)])
    order = np.argsort(joined, kind="stable")
    present = np.zeros(1 << 22, bool)
    present[joined >> np.uint32(10)] = True
    return Passages(owners, codes, edits, lengths + 1 - Q * (edits + 1), joined[order], passage[order], offset[order], present)


def align(passage: np.ndarray, text: np.ndarray, most_edits: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the best place for ``passage`` in a short ``text``, if within budget.

    Each row keeps only the diagonals of the region, which ``text`` spans beyond the passage.
    """
    width = len(text) - len(passage) + 1
    if width < 1:
        text = np.append(text, np.zeros(1 - width, text.dtype))
        width = 1
    width += most_edits
    padded = np.concatenate([np.full(most_edits, GAP, "u4"), text, np.full(most_edits + 1, GAP, "u4")])
    steps = np.arange(width + most_edits)
    # Cost and start in one number, so that minima carry the start along.
    scale = 1 << 32
    row = steps.astype("i8")
    for k, code in enumerate(passage):
        match = row + scale * (padded[k : k + len(steps)] != code)
        skip = np.append(row[1:] + scale, 1 << 60)
        best = np.minimum(match, skip)
        row = np.minimum.accumulate(best - steps * scale) + steps * scale
    at = int(row.argmin())
    edits, start = divmod(int(row[at]), scale)
    if edits > most_edits:
        return None
    return edits, start - most_edits, at + len(passage) - most_edits


def find_passages(codes: np.ndarray, known: Passages) -> list[tuple[int, int, int, int]]:
    """Passage, start, end and edits of every passage in ``codes``."""
    hashes = gram_hashes(codes)
    at = np.flatnonzero(known.present[hashes >> np.uint32(10)])
    low, high = (np.searchsorted(known.grams, hashes[at], side) for side in ("left", "right"))
    times = high - low
    which = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    passage = known.passage[which]
    diagonal = np.repeat(at, times) - known.offset[which]
    step = known.edits[passage] + 1
    band = diagonal // step
    # Each band spans two steps and the next one begins a step later.
    keys = np.concatenate([band, band - 1]) + (1 << 40) + (np.tile(passage, 2) << 41)
    regions, shared = np.unique(keys, return_counts=True)
    regions = regions[shared >= known.bound[regions >> 41]]
    found = {}
    for region in regions.tolist():
        p, first = region >> 41, (region & ((1 << 41) - 1)) - (1 << 40)
        edits = int(known.edits[p])
        start = max(0, first * (edits + 1) - edits)
        text = codes[start : (first + 2) * (edits + 1) + len(known.codes[p]) + edits]
        if place := align(known.codes[p], text, edits):
            cost, a, b = place
            found[p, max(0, start + a)] = (p, max(0, start + a), min(len(codes), start + b), cost)
    return list(found.values())


def leaks_in(texts: pd.Series, known: Passages) -> list[list[dict]]:
    """For each text the benchmark items in it, with the span of all their passages."""
    result: list[list[dict]] = [[] for _ in range(len(texts))]
    if not known.items:
        return result
    at = 0
    while at < len(texts):
        parts, begins, size, first = [], [], 0, at
        while at < len(texts) and size < SLICE_CHARS:
            codes, places = folded(texts.iloc[at] or "")
            parts.append((codes, places))
            begins.append(size)
            size += len(codes) + 1
            at += 1
        joined = np.concatenate([x for codes, _ in parts for x in (codes, np.array([GAP], "u4"))])
        spans: dict[tuple[int, int], list[int]] = {}
        for p, a, b, cost in find_passages(joined, known):
            # An end can reach into the next text, where edits cost as much as missing characters.
            k = int(np.searchsorted(begins, (a + b) // 2, "right")) - 1
            places = parts[k][1]
            a, b = max(0, a - begins[k]), min(b - begins[k], len(places))
            if a < b:
                old = spans.setdefault((k, known.items[p]), [int(places[a]), int(places[b - 1]) + 1, cost])
                old[:] = min(old[0], int(places[a])), max(old[1], int(places[b - 1]) + 1), min(old[2], cost)
        for (k, item), (a, b, cost) in sorted(spans.items()):
            result[first + k].append({"item_id": item, "start": a, "end": b, "edits": cost})
    return result


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str, text_column: str = "text") -> DataFrame:
    """``docs`` with an array ``column`` of the benchmark items found in each whole text.

    Each entry has ``item_id``, ``start`` and ``end`` in code points of the text (from the first to
    the last passage found), and the fewest ``edits`` of a passage. Case, punctuation and white
    space do not count. All rows and columns of ``docs`` stay; a null or empty text has none, and
    null or very short items are never found. The benchmark (``item_id, text``) is sent to the
    executors in parts of about PART_CHARS characters.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // PART_CHARS) + 1
    dealt = benchmark.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))

    def search(part: int):
        items = dealt.where((F.col("part") == part) & F.col("item_id").isNotNull()).select("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

        @F.pandas_udf(LEAKS)
        def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = index_passages(shared.value)
            for batch in texts:
                yield pd.Series(leaks_in(batch, known), dtype=object)

        return leaks(docs[text_column])

    return docs.withColumn(column, F.concat(*(search(k) for k in range(parts))))
