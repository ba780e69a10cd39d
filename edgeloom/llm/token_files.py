"""Tokenized corpora as flat binary files that training jobs can memory-map.

A corpus is a folder of shards in document order. Shard ``S`` has three flat little-endian files:
``S.tokens`` (unsigned 16-bit ids, or 32-bit for vocabularies above 65,536), ``S.offsets``
(unsigned 64-bit, where each document begins in the shard, and the shard's length at the end) and
``S.documents`` (signed 64-bit document ids, then one byte for each that is 1 where the id is
null). The parquet table ``shards`` in the folder lists the shards with the number of tokens and
documents before each, so any document's place in the whole corpus is a sum of two numbers.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.tables import id_and_text, map_array, open_store, write_bytes
from edgeloom.llm.tokens import encoder, share_tokenizer

SHARD = "shard string, width int, first_id bigint, first_hash bigint, n_docs bigint, n_tokens bigint"


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2) -> DataFrame:
    """Encode every text, append ``end_id``, and write the corpus to a new ``folder``.

    Documents are in ascending ``doc_id`` order, null ids first, equal ids by a hash of the text.
    A null text is an empty one and gives ``end_id`` alone. An empty table gives no shard. Returns
    the table of shards. ``width`` is the size of an id in bytes, 2 or 4; an id that does not fit
    raises an error. A retried task writes files of new names, and only those that the table of
    shards names belong to the corpus.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    kind = f"<u{width}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, first, ids, lengths = encoder(shared).encode, None, [], [0]
        end = np.array([end_id], "<u4").tobytes()
        name = uuid.uuid4().hex
        store, path = open_store(f"{folder}/{name}.tokens")
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                if first is None and len(batch):
                    first = (batch["doc_id"].iloc[0], batch["text_hash"].iloc[0])
                ids.append(batch["doc_id"])
                for at in range(0, len(batch), 256):
                    found = [x + end for x in encode(batch["text"].iloc[at : at + 256])]
                    lengths += [len(x) // 4 for x in found]
                    tokens = np.frombuffer(b"".join(found), "<u4")
                    if len(tokens) and tokens.max() >> (8 * width):
                        raise ValueError(f"token id {tokens.max()} needs more than {width} bytes")
                    out.write(tokens.astype(kind).tobytes())
        if first is None:
            store.delete_file(path)
            return
        all_ids = pd.concat(ids).astype("Int64")
        offsets = np.cumsum(lengths, dtype="<u8")
        write_bytes(f"{folder}/{name}.offsets", offsets.tobytes())
        numbers, missing = all_ids.fillna(0).to_numpy("<i8"), all_ids.isna().to_numpy("u1")
        write_bytes(f"{folder}/{name}.documents", numbers.tobytes() + missing.tobytes())
        first_id = None if pd.isna(first[0]) else int(first[0])
        row = (name, width, first_id, int(first[1]), len(all_ids), int(offsets[-1]))
        yield pd.DataFrame([row], columns=[c.split()[0] for c in SHARD.split(", ")]).astype({"first_id": "Int64"})

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    keyed = id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.mapInPandas(write, SHARD).write.parquet(f"{folder}/written")
    # One row for each shard: the bases are running sums over this short table.
    before = Window.orderBy("first_id", "first_hash").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.schema(SHARD).parquet(f"{folder}/written").select(
        "shard",
        "width",
        "n_docs",
        "n_tokens",
        F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("tokens_before"),
    ).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def read_shard(folder: str, shard: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, offsets, document ids and the marks of null ids of one shard."""
    tokens = map_array(f"{folder}/{shard}.tokens", f"<u{width}")
    offsets = map_array(f"{folder}/{shard}.offsets", "<u8")
    documents = map_array(f"{folder}/{shard}.documents", "u1")
    n = len(offsets) - 1
    return tokens, offsets, documents[: 8 * n].view("<i8"), documents[8 * n :]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a corpus: its id, place, length and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it; the checksum is over 32-bit ids whatever
    the width in the files.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens, offsets, ids, missing = read_shard(folder, row.shard, row.width)
                for at in range(0, len(ids), 5_000):
                    edges = offsets[at : at + 5_001].astype("i8")
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(edges, edges[1:])]
                    shown = pd.arrays.IntegerArray(
                        ids[at : at + 5_000].astype("i8"), missing[at : at + 5_000].astype(bool)
                    )
                    yield pd.DataFrame(
                        {
                            "doc_id": shown,
                            "start": row.tokens_before + edges[:-1],
                            "n_tokens": np.diff(edges),
                            "ids_crc32": np.array(sums, "i8"),
                        }
                    )

    shards = spark.read.parquet(f"{folder}/shards")
    return shards.repartition(max(1, shards.count())).mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
