"""Documents as blocks of word numbers, and corpus-wide counts of what the blocks hold.

A block is one file with some documents' words as positions in the block's own sorted list of word
hashes. Statistics over a corpus then move one number for each distinct item of a block, not one
for each occurrence, and the texts are never shuffled.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.tables import id_and_text, open_store, write_bytes
from edgeloom.llm.words import WORD, hash_words

#: Words in a block, from which on it is written.
BLOCK_WORDS = 1_000_000
#: Items of all blocks that one task adds up, about.
SHARD_ITEMS = 2_000_000
TOTALS = "block string, kind string, shard int, totals binary, distinct_items bigint, occurrences array<bigint>"


class Block(NamedTuple):
    """Documents' ids, marks of null ids and word counts; all their words in order; the words' hashes."""

    ids: np.ndarray
    missing: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


def write_blocks(
    docs: DataFrame,
    folder: str,
    end_of_text: bool = False,
    split: Callable[[pd.Series], tuple[np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """Write all texts of ``docs`` (``doc_id, text``) as blocks to a new ``folder``.

    Words are lower-cased in A-Z. With ``end_of_text`` each document ends in one more token, the
    hash of the empty string. A null text has no words. ``split`` gives the word counts of texts and
    the hashes of all their words, if they are split in another way. Returns ``block, n_words``; a
    retried task writes blocks of new names, and only the returned ones count.
    """
    capitals = {c: c + 32 for c in range(65, 91)}

    def split_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        found = [WORD.findall(t.translate(capitals)) for t in texts]
        if end_of_text:
            found = [[*x, ""] for x in found]
        return np.array([len(x) for x in found], "i8"), hash_words([w for x in found for w in x])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush() -> tuple[str, int]:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            name, out = uuid.uuid4().hex, io.BytesIO()
            doc_ids = pd.concat(ids).astype("Int64")
            packed = np.frombuffer(zlib.compress(tokens.astype("<i4").tobytes(), 1), "u1")
            np.savez(
                out,
                ids=doc_ids.fillna(0).to_numpy("i8"),
                missing=doc_ids.isna().to_numpy(bool),
                lengths=np.concatenate(lengths),
                tokens=packed,
                words=words,
            )
            write_bytes(f"{folder}/{name}", out.getvalue())
            return name, len(tokens)

        done, ids, lengths, hashes, held = [], [], [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                counts, words = (split or split_words)(part["text"])
                ids.append(part["doc_id"])
                lengths.append(counts)
                hashes.append(words)
                held += len(hashes[-1])
                if held >= BLOCK_WORDS:
                    done.append(flush())
                    ids, lengths, hashes, held = [], [], [], 0
        if ids:
            done.append(flush())
        yield pd.DataFrame(done, columns=["block", "n_words"]).astype({"block": object})

    spark = docs.sparkSession
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    id_and_text(docs).mapInPandas(write, "block string, n_words bigint").write.parquet(f"{folder}/written")
    return spark.read.schema("block string, n_words bigint").parquet(f"{folder}/written")


def load_block(folder: str, name: str) -> Block:
    """Read one block."""
    store, path = open_store(f"{folder}/{name}")
    with store.open_input_file(path) as source, np.load(io.BytesIO(source.read())) as arrays:
        tokens = np.frombuffer(zlib.decompress(arrays["tokens"].tobytes()), "<i4")
        return Block(arrays["ids"], arrays["missing"], arrays["lengths"], tokens, arrays["words"])


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as steps from one to the next, byte by byte, so that high zeros compress."""
    return np.diff(keys, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The keys that ``pack_keys`` packed."""
    steps = np.frombuffer(packed, "u1").reshape(8, -1).T.copy().view("<u8")
    return np.cumsum(steps[:, 0], dtype="u8")


def count_over_blocks(
    blocks: DataFrame, folder: str, count: Callable[[Block], dict[str, tuple[np.ndarray, np.ndarray]]]
) -> DataFrame:
    """Corpus-wide sums for the items of every block.

    ``count`` gives for each kind of item the sorted 64-bit keys in a block and their counts there,
    one row of counts for each statistic. The result has the sums in the same order, cut by ranges
    of keys (``totals_of`` joins them), with the number of distinct items that occur and the
    sum of each statistic in the first row of each range. Every range of keys is added up in one task, where
    a frequent item is one number for each block.
    """
    items = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(0, int(items // SHARD_ITEMS).bit_length())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (b for batch in batches for b in batch["block"]):
            for kind, (keys, counts) in count(load_block(folder, name)).items():
                edges = np.searchsorted(keys, np.arange(1 << bits, dtype="u8") << np.uint64(64 - bits)) if bits else [0]
                edges = [*edges, len(keys)]
                rows = [
                    (name, kind, k, pack_keys(keys[a:b]), zlib.compress(counts[:, a:b].astype("<u4").tobytes(), 1))
                    for k, (a, b) in enumerate(zip(edges, edges[1:]))
                    if b > a
                ]
                for at in range(0, len(rows), 64):
                    yield pd.DataFrame(rows[at : at + 64], columns=["block", "kind", "shard", "keys", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(x) for x in rows["keys"]]
        counts = [np.frombuffer(zlib.decompress(c), "<u4").reshape(-1, len(k)) for c, k in zip(rows["counts"], keys)]
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.array([np.bincount(where, weights=x) for x in np.concatenate(counts, axis=1)])
        edges = np.cumsum([0, *map(len, keys)])
        first = np.arange(len(rows)) == 0
        return pd.DataFrame(
            {
                "block": rows["block"],
                "kind": rows["kind"],
                "shard": rows["shard"],
                "totals": [zlib.compress(totals[:, where[a:b]].astype("<i8").tobytes(), 1) for a, b in zip(edges, edges[1:])],
                "distinct_items": np.where(first, (totals.sum(0) > 0).sum(), 0),
                "occurrences": [totals.sum(1).astype("i8") * f for f in first],
            }
        )

    sent = blocks.select("block").repartition(max(1, blocks.count())).mapInPandas(
        send, "block string, kind string, shard int, keys binary, counts binary"
    )
    return sent.groupBy("kind", "shard").applyInPandas(add_up, TOTALS)


def totals_of(rows: pd.DataFrame, kind: str, statistics: int) -> np.ndarray:
    """The sums for one block's items of a kind, in the order of its keys."""
    own = rows[rows["kind"] == kind].sort_values("shard")
    parts = [np.frombuffer(zlib.decompress(x), "<i8").reshape(statistics, -1) for x in own["totals"]]
    return np.concatenate(parts, axis=1) if parts else np.zeros((statistics, 0), "i8")
