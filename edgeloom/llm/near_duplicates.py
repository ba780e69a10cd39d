"""Near copies of documents by improved consistent weighted sampling.

A document is the weighted set of its five-word shingles: how often each occurs, times how rare its
words are. Samples of the set agree between two documents as often as their weighted Jaccard
similarity says. Documents that agree in all samples of a band are linked to one of them, and every
link is checked against the true similarity. Those unlike that one are linked again by what it lacks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.components import connected_groups, links_in_bucket, similar_links, spread_buckets
from edgeloom.llm.tables import map_array, stored, write_bytes
from edgeloom.llm.word_blocks import Block, count_over_blocks, load_block, totals_of, write_blocks
from edgeloom.llm.words import MIX, hash_windows, inside, scramble, sums

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: A pair at the least similarity shares a band with probability 1 - (1 - 0.8 ** 3) ** 16 = 0.99999.
BANDS, BAND_SAMPLES = 16, 3
SEED = 20
#: Shingles that a document has beyond a less similar one, to find others that have them too.
REST = 16
#: Blocks that one task loads to find the shingles of linked texts, about.
BLOCKS_A_TASK = 4
SIGNATURE = "doc_id bigint, text_key bigint, block string, position int, bands array<bigint>"
CHECKED = "similar boolean, rest array<bigint>"
SHINGLES = "text_key bigint, shingles binary, weights binary"


class Shingles(NamedTuple):
    """Distinct shingles of documents one after another, their weights, and the number in each."""

    keys: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def text_keys(block: Block) -> np.ndarray:
    """A hash of each document's sequence of words."""
    starts = np.cumsum(block.lengths) - block.lengths
    place = (np.arange(len(block.tokens)) - np.repeat(starts, block.lengths)).astype("u8")
    return scramble(sums(scramble(block.words[block.tokens] + place * MIX[2]), block.lengths)).view("i8")


def weighted_shingles(block: Block, rarity: np.ndarray, chosen: np.ndarray) -> Shingles:
    """The shingles of the ``chosen`` documents; one of fewer words than a shingle is one itself.

    The last token of a document, its end, is no word.
    """
    ends = np.cumsum(block.lengths)
    parts = [block.tokens[ends[k] - block.lengths[k] : ends[k] - 1] for k in chosen]
    n = np.array([len(x) for x in parts], "i8")
    tokens = np.concatenate([*parts, np.zeros(0, "i4")])
    hashes, rare = block.words[tokens], rarity[tokens].astype("f8")
    long = inside(n, SHINGLE_WORDS)
    keys = hash_windows(hashes, SHINGLE_WORDS)[long]
    total = np.concatenate([[0.0], np.cumsum(rare)])
    weights = ((total[SHINGLE_WORDS:] - total[:-SHINGLE_WORDS]) / SHINGLE_WORDS)[long] if len(long) else np.zeros(0)
    owner = np.repeat(np.arange(len(n)), np.maximum(0, n - SHINGLE_WORDS + 1))
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        keys = np.concatenate([keys, text_keys(block)[chosen[short]].view("u8")])
        weights, owner = np.concatenate([weights, np.ones(len(short))]), np.concatenate([owner, short])
    order = np.lexsort((keys, owner))
    keys, weights, owner = keys[order], weights[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(keys)))
    return Shingles(keys[starts], weights[starts] * times, np.bincount(owner[starts], minlength=len(n)))


def consistent_samples(found: Shingles, samples: int, seed: int = SEED) -> np.ndarray:
    """Samples of each document's weighted set, one column a document; every set must have a shingle.

    Each sample draws, for a shingle of weight w, r and c from Gamma(2, 1) and b from [0, 1), all
    fixed by the shingle. With t = floor(ln w / r + b), the shingle of least
    ln c - r (t - b + 1) is chosen together with its t. The draws come from tables that different
    bits of the shingle's hash address.
    """
    random = np.random.default_rng(seed)
    size = 1 << 16
    places = [((found.keys >> np.uint64(s)) & np.uint64(size - 1)).astype("i4") for s in (0, 16, 32)]
    log_weight = np.log(found.weights).astype("f4")
    starts = np.cumsum(found.counts) - found.counts
    owner = np.repeat(np.arange(len(starts)), found.counts)
    result = np.empty((samples, len(starts)), "u8")
    for k in range(samples):
        r, c = (random.gamma(2, 1, size).astype("f4") for _ in range(2))
        b = random.random(size, "f4")
        rate, shift = r[places[0]], b[places[1]]
        step = np.floor(log_weight / rate + shift)
        value = np.log(c)[places[2]] - rate * (step - shift + 1)
        least = np.minimum.reduceat(value, starts)
        at = np.flatnonzero(value == least[owner])
        first = at[np.searchsorted(at, starts)]  # of equal values the least shingle
        result[k] = scramble(found.keys[first] + step[first].astype("i8").view("u8") * MIX[0])
    return result


def weighted_jaccard(a: Shingles, b: Shingles) -> float:
    """The sum of smaller weights over the sum of larger ones, of two single documents."""
    _, left, right = np.intersect1d(a.keys, b.keys, assume_unique=True, return_indices=True)
    shared = float(np.minimum(a.weights[left], b.weights[right]).sum())
    return shared / max(1e-9, float(a.weights.sum()) + float(b.weights.sum()) - shared)


def link_similar(sets: list[Shingles], similar: np.ndarray, least_similarity: float) -> tuple[list[int], list[int]]:
    """Links that connect all similar ones of single documents, of which those marked ``similar`` are connected."""
    counts = np.array([len(x.keys) for x in sets], "i8")
    starts = np.cumsum(counts) - counts
    keys, number = np.unique(np.concatenate([x.keys for x in sets]), return_inverse=True)
    weights = np.concatenate([x.weights for x in sets]).astype("f8")
    totals = np.add.reduceat(weights, starts)
    own = np.zeros(len(keys))

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        span = slice(starts[one], starts[one] + counts[one])
        own[number[span]] = weights[span]
        # The shared weight is at most the lesser total.
        near = np.minimum(totals[others], totals[one]) >= 0.999 * least_similarity * np.maximum(totals[others], totals[one])
        hit = np.zeros(len(others), bool)
        if near.any():
            n = counts[others[near]]
            first = np.cumsum(n) - n
            at = np.repeat(starts[others[near]] - first, n) + np.arange(n.sum())
            shared = np.add.reduceat(np.minimum(own[number[at]], weights[at]), first)
            hit[near] = shared >= least_similarity * (totals[others[near]] + totals[one] - shared)
        own[number[span]] = 0
        return hit

    return links_in_bucket(similar, alike)


def beyond(a: Shingles, b: Shingles) -> np.ndarray:
    """Hashes of up to REST shingles that ``a`` has more of than ``b``, the same choice for all documents."""
    at = np.minimum(np.searchsorted(b.keys, a.keys), len(b.keys) - 1)
    # The weight of one shingle differs a little between documents, by rounding.
    more = (b.keys[at] != a.keys) | (a.weights > b.weights[at] * 1.001)
    return np.sort(scramble(a.keys[more]))[:REST].view("i8")


def near_duplicates(docs: DataFrame, folder: str, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Each document with the group of near copies it belongs to.

    Returns ``doc_id``, ``group_id`` (the smallest document id of the group) and ``group_size``,
    one row for each row of ``docs``. Two texts are linked if their weighted Jaccard similarity is
    at least ``least_similarity``; groups are the connected ones. Texts with equal words, in upper
    or lower case, are copies. A text without words, or null, is a group of its own. A group of
    null ids has a null ``group_id``. ``folder`` is a new folder for intermediate files.
    """
    blocks = write_blocks(docs, folder, end_of_text=True)

    def documents_with_word(block: Block) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        owner = np.repeat(np.arange(len(block.lengths)), block.lengths)
        pairs = np.unique(owner * len(block.words) + block.tokens)
        return {"word": (block.words, np.bincount(pairs % len(block.words), minlength=len(block.words))[None])}

    frequencies = count_over_blocks(blocks, folder, documents_with_word)
    total = docs.count()
    # Rows that name blocks are few bytes, but each block must be loaded, so they are spread over tasks.
    loading_tasks = 1 + blocks.count() // BLOCKS_A_TASK

    def sign(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows["block"].iloc[0]
        block = load_block(folder, name)
        # From 1 for a word in every document to 1.5 for one in a single document. A wider range
        # would part near copies, as their shared words are frequent just because of the copies.
        frequency = totals_of(rows, "word", 1)[0]
        rarity = (1 + 0.5 * np.log(total / frequency) / np.log(total + 1)).astype("<f4")
        write_bytes(f"{folder}/{name}.rarity", rarity.tobytes())
        keys = text_keys(block)
        worded = np.flatnonzero(block.lengths > 1)
        _, first = np.unique(keys[worded], return_index=True)  # the first of equal texts
        bands: list = [None] * len(keys)
        for at in range(0, len(first), 500):
            places = worded[first[at : at + 500]]
            samples = consistent_samples(weighted_shingles(block, rarity, places), BANDS * BAND_SAMPLES)
            joined = np.arange(BANDS, dtype="u8")[:, None] * MIX[1]
            for k in range(BAND_SAMPLES):
                joined = scramble(joined + samples[k::BAND_SAMPLES])
            for place, found in zip(places, joined.T.view("i8")):
                bands[place] = found
        return pd.DataFrame(
            {
                "doc_id": pd.arrays.IntegerArray(block.ids, block.missing),
                "text_key": pd.arrays.IntegerArray(keys, block.lengths <= 1),
                "block": name,
                "position": np.arange(len(keys)),
                "bands": bands,
            }
        )

    signed = stored(frequencies.groupBy("block").applyInPandas(sign, SIGNATURE), "signatures")
    one = F.min_by(F.struct("block", "position", "bands"), F.struct("block", "position"))
    texts = signed.where("bands is not null").groupBy("text_key").agg(one.alias("text"))
    texts = stored(texts.select("text_key", "text.*"), "texts")
    members = texts.select(F.explode("bands").alias("key"), F.col("text_key").alias("item"))

    def shingles_of_texts(keys: DataFrame) -> DataFrame:
        """The shingles of the texts that the rows of ``text_key`` name."""
        places = texts.select("text_key", "block", "position").join(keys.distinct(), "text_key")
        return places.repartition(loading_tasks, "block").groupBy("block").applyInPandas(shingles_of, SHINGLES)

    def settle(buckets: DataFrame) -> DataFrame:
        """Links that connect all similar texts of each bucket."""
        buckets = stored(buckets, "buckets")
        found = shingles_of_texts(buckets.select(F.col("item").alias("text_key"))).withColumnRenamed("text_key", "item")
        return spread_buckets(buckets.join(found, "item"), buckets.count()).groupBy("key").applyInPandas(link_bucket, "a bigint, b bigint")

    def link_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [Shingles(np.frombuffer(k, "<u8"), np.frombuffer(w, "<f4"), None) for k, w in zip(rows["shingles"], rows["weights"])]
        items = rows["item"].to_numpy()
        a, b = link_similar(sets, rows["similar"].to_numpy(bool), least_similarity)
        return pd.DataFrame({"a": items[np.array(a, "i8")], "b": items[np.array(b, "i8")]})

    def check(links: DataFrame) -> DataFrame:
        """Whether the linked texts are similar enough, and what ``a`` has beyond ``b``."""
        links = stored(links, "candidates")
        shingles = stored(shingles_of_texts(links.select(F.explode(F.array("a", "b")).alias("text_key"))), "shingles")
        found = F.struct("shingles", "weights")
        sides = [shingles.select(F.col("text_key").alias(s), found.alias(f"of_{s}")) for s in "ab"]

        @F.pandas_udf(CHECKED)
        def compared(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            sets = [
                [Shingles(np.frombuffer(k, "<u8"), np.frombuffer(w, "<f4"), None) for k, w in zip(x["shingles"], x["weights"])]
                for x in (a, b)
            ]
            similar = [weighted_jaccard(*pair) >= least_similarity for pair in zip(*sets)]
            return pd.DataFrame({"similar": similar, "rest": list(map(beyond, *sets))})

        both = links.join(sides[0], "a").join(sides[1], "b")
        return both.select("a", "b", compared("of_a", "of_b").alias("found")).select("a", "b", "found.*")

    def shingles_of(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows["block"].iloc[0]
        block, rarity = load_block(folder, name), map_array(f"{folder}/{name}.rarity", "<f4")
        found = weighted_shingles(block, rarity, rows["position"].to_numpy("i8"))
        ends = np.cumsum(found.counts)
        spans = list(zip(ends - found.counts, ends))
        return pd.DataFrame(
            {
                "text_key": rows["text_key"],
                "shingles": [found.keys[a:b].astype("<u8").tobytes() for a, b in spans],
                "weights": [found.weights[a:b].astype("<f4").tobytes() for a, b in spans],
            }
        )

    groups = connected_groups(similar_links(members, check, settle))
    group = F.coalesce("first", "text_key").alias("group")
    labelled = signed.join(groups.withColumnRenamed("item", "text_key"), "text_key", "left").select("doc_id", group)
    sizes = (
        labelled.groupBy("group")
        .agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
        .where("group is not null and group_size > 1")
    )
    return labelled.join(sizes, "group", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
