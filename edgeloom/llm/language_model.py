"""A word-pair language model smoothed by deleted interpolation.

The probability of a word mixes its relative frequency after the word before it, its relative
frequency in the corpus, and an even share for every known word and one unknown. The weights
depend on how frequent the word before is, and are learned by expectation-maximisation on
documents that the frequencies leave out.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.tables import stored
from edgeloom.llm.word_blocks import Block, count_over_blocks, load_block, totals_of, write_blocks
from edgeloom.llm.words import MIX, scramble, sums

FOLDS = 5
#: Documents of this fold are never learned from; those of the next one set the weights.
HELD_OUT, TUNING = 1, 2
END = np.uint64(pd.util.hash_array(np.array([""], object), categorize=False)[0])
SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
#: Steps of a probability ratio, to a factor of two, in which tuning events are grouped.
STEPS = 4


def folds_of(block: Block) -> np.ndarray:
    """Each document's fold, by the CRC-32 of its id as text; a null id is in fold 0."""
    folds = np.array([zlib.crc32(str(x).encode()) % FOLDS for x in block.ids.tolist()], "i8")
    return np.where(block.missing, 0, folds)


def word_pairs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the distinct pairs, both words of each, and each token's pair.

    The word before a document's first is the end of text.
    """
    n = len(block.words)
    before = np.concatenate([[np.searchsorted(block.words, END)], block.tokens[:-1]]).astype("i8")
    codes, where = np.unique(before * n + block.tokens, return_inverse=True)
    left, right = codes // n, codes % n
    keys = scramble(scramble(block.words[left] * MIX[0] + MIX[1]) + block.words[right])
    order = np.argsort(keys)
    rank = np.empty(len(order), "i8")
    rank[order] = np.arange(len(order))
    return keys[order], left[order], right[order], rank[where]


def token_weights(block: Block) -> np.ndarray:
    """For each token 1 in the first row if its document sets frequencies, in the second if it tunes."""
    folds = np.repeat(folds_of(block), block.lengths)
    return np.array([(folds != HELD_OUT) & (folds != TUNING), folds == TUNING], "f8")


def count_items(block: Block) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Counts of words and pairs in the documents for frequencies and for tuning."""
    weights = token_weights(block)
    keys, _, _, pairs = word_pairs(block)
    return {
        "word": (block.words, np.array([np.bincount(block.tokens, w, len(block.words)) for w in weights])),
        "pair": (keys, np.array([np.bincount(pairs, w, len(keys)) for w in weights])),
    }


def shares(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """The three probabilities that are mixed, for arrays of counts."""
    return np.array([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(pair), 1 / (types + 1))])


def frequency_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a count of 0, and one bucket more for each doubling."""
    return np.frexp(count.astype("f8"))[1]


def learn_weights(events: pd.DataFrame, turns: int = 50) -> np.ndarray:
    """Mixture weights of each bucket, by expectation-maximisation over grouped events.

    ``events`` has ``bucket``, the two ratios to the even share in STEPS (NaN for a probability of
    0) and ``events``. Each bucket also gets ten events' worth of the weights of all buckets.
    """
    ratio = np.array([np.exp2(events[c].astype("f8") / STEPS).fillna(0) for c in ("pair_step", "word_step")])
    ratio = np.vstack([ratio, np.ones(len(events))])
    bucket, times = events["bucket"].to_numpy("i8"), events["events"].to_numpy("f8")

    def fit(group: np.ndarray, groups: int, prior: np.ndarray, strength: float) -> np.ndarray:
        weights = np.repeat(prior[:, None], groups, axis=1)
        for _ in range(turns):
            mixed = weights[:, group] * ratio
            mixed *= times / mixed.sum(0)
            found = np.array([np.bincount(group, x, groups) for x in mixed]) + strength * prior[:, None]
            weights = found / found.sum(0)
        return weights

    even = np.full(3, 1 / 3)
    overall = fit(np.zeros(len(events), "i8"), 1, even, 1e-3)[:, 0]
    weights = fit(bucket, 65, overall, 10.0)
    weights[0, 0] = 0  # nothing is known after a word that was never seen
    return weights / weights.sum(0)


def score_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Log10 probability of every text under a model of the documents outside fold HELD_OUT.

    ``folder`` is a new folder for intermediate files. Counts cover all documents for learning;
    ``base_score`` is that of single words with half an occurrence added to each. A null or empty
    text is the end of text alone; repeated rows count and are scored as often as they occur; an
    empty table gives an empty result.
    """
    blocks = write_blocks(docs, folder, end_of_text=True)
    totals = stored(count_over_blocks(blocks, folder, count_items), "word-totals")
    size = (
        totals.where("kind = 'word'")
        .agg(F.sum("distinct_items"), F.sum(F.col("occurrences")[0]), F.sum(F.col("occurrences")[1]))
        .first()
    )
    types, counted, tuning = (n or 0 for n in size)
    tokens = counted + tuning

    def tuning_events(rows: pd.DataFrame) -> pd.DataFrame:
        block = load_block(folder, rows["block"].iloc[0])
        keys, left, right, pairs = word_pairs(block)
        times = np.bincount(pairs, token_weights(block)[1], len(keys))
        word, pair = totals_of(rows, "word", 2)[0], totals_of(rows, "pair", 2)[0]
        seen = times > 0
        before = word[left[seen]]
        p = shares(pair[seen], before, word[right[seen]], counted, types)
        with np.errstate(divide="ignore"):
            steps = np.round(np.log2(p[:2] / p[2]) * STEPS)
        found = pd.DataFrame({"bucket": frequency_bucket(before), "pair_step": steps[0], "word_step": steps[1]})
        found = found.replace(-np.inf, np.nan).assign(events=times[seen])
        return found.groupby(["bucket", "pair_step", "word_step"], dropna=False, as_index=False)["events"].sum()

    # Grouped by logarithmic steps, the events are a short table however large the corpus is.
    grouped = (
        totals.groupBy("block")
        .applyInPandas(tuning_events, "bucket int, pair_step double, word_step double, events double")
        .groupBy("bucket", "pair_step", "word_step")
        .agg(F.sum("events").alias("events"))
        .toPandas()
    )
    weights = learn_weights(grouped)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        block = load_block(folder, rows["block"].iloc[0])
        keys, left, right, pairs = word_pairs(block)
        word, pair = totals_of(rows, "word", 2).sum(0), totals_of(rows, "pair", 2).sum(0)
        before = word[left]
        mixed = (weights[:, frequency_bucket(before)] * shares(pair, before, word[right], tokens, types)).sum(0)
        base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
        return pd.DataFrame(
            {
                "doc_id": pd.arrays.IntegerArray(block.ids, block.missing),
                "held_out": folds_of(block) == HELD_OUT,
                "n_tokens": block.lengths,
                "n_known": sums((word[block.tokens] > 0).astype("i8"), block.lengths),
                "train_tokens": tokens,
                "base_score": sums(base[block.tokens], block.lengths),
                "score": sums(np.log10(mixed)[pairs], block.lengths),
            }
        )

    return totals.groupBy("block").applyInPandas(score, SCORES)
