"""Packing of documents into training sequences of a fixed length, with proven bounds.

Best-fit decreasing packs groups of pieces in parallel. Dual feasible functions give each group a
number of sequences below which no packing can go. Groups above their bound, and the last open
sequence of the others, exchange their pieces and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.tables import id_and_text, stored
from edgeloom.llm.tokens import encoder, share_tokenizer

#: Pieces that one task packs at most, about; they take some 100 MB.
LARGEST_GROUP = 1_000_000
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = f"{PIECE}, packed_in bigint, bin bigint, offset bigint, moves boolean"


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token counts and checksums of every document's pieces of at most ``capacity`` ids.

    Only longer documents are cut; all their pieces are full but the first, which may be shorter.
    A null text is an empty one, which is the end id alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(shared).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                part = batch.iloc[at : at + 256]
                for doc, ids in zip(part["doc_id"], encode(part["text"])):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [
                        (doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                        for k, (a, b) in enumerate(zip(edges, edges[1:]))
                    ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                    {"doc_id": "Int64"}
                )

    return id_and_text(docs).mapInPandas(cut, PIECE)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can beat, by dual feasible functions."""
    if not len(lengths):
        return 0
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(count @ size) // capacity)
    for small in range(1, capacity // 2 + 1):
        # Sizes under ``small`` count nothing, those that leave less than ``small`` a whole bin.
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, -(-int(count @ value) // capacity))
    for k in range(1, 21):
        # Sizes rounded down to multiples of 1 / (k + 1), then counted in units of 1 / k.
        steps = (k + 1) * size
        value = np.where(steps % capacity == 0, k * size, capacity * (steps // capacity))
        best = max(best, -(-int(count @ value) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first into the fullest bin with room, and each bin's fill."""
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r places left
    left: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        bins[item], offsets[item] = chosen, capacity - room
        left[chosen] = room - length
        open_bins[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets, capacity - np.array(left, "i8")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    group_size: int = 50_000,
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Pieces of a sequence
    lie side by side from 0 and never exceed ``capacity``. Repeated rows are packed as often as
    they occur, null ids stay null, an empty table gives an empty result. Groups of about
    ``group_size`` pieces are packed in one task each. Open groups swap pieces in half as many groups
    each turn, of at most LARGEST_GROUP pieces, until one is left or nothing is gained.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer, end_id, capacity), "pieces")
    number = F.monotonically_increasing_id()
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - number).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy("i8")
        bins, offsets, filled = best_fit_decreasing(lengths, capacity)
        # Full sequences stay. Open ones go on if the group is above its bound; a group at its
        # bound sends only its emptiest sequence, as two such halves may still fill one.
        above = len(filled) > least_bins(lengths, capacity)
        moves = (filled[bins] < capacity) & (above | (bins == filled.argmin()))
        return rows.assign(bin=bins, offset=offsets, moves=moves)

    def pack_groups(open_pieces: DataFrame, groups: int, turn: int) -> DataFrame:
        dealt = F.pmod(F.xxhash64(number, F.lit(turn)), F.lit(groups))
        numbered = open_pieces.withColumn("packed_in", F.lit(turn * 2**24) + dealt)
        return stored(numbered.groupBy("packed_in").applyInPandas(pack, PLACED), "packed")

    columns = pieces.columns
    bins = F.count_distinct("packed_in", "bin").alias("bins")
    short = pieces.where(F.col("length") < capacity)
    groups, turn, settled = max(1, -(-short.count() // group_size)), 0, []
    packed = pack_groups(short, groups, turn)
    while groups > 1:
        moving = packed.where("moves")
        before = moving.agg(bins, F.count("*").alias("n"), F.count_distinct("packed_in").alias("groups")).first()
        fewer = max(-(-min(groups, before["groups"]) // 2), -(-before["n"] // LARGEST_GROUP))
        if before["groups"] < 2 or fewer >= groups:
            break
        groups, turn = fewer, turn + 1
        again = pack_groups(moving.select(columns), groups, turn)
        if again.agg(bins).first()["bins"] < before["bins"]:
            settled.append(packed.where(~F.col("moves")))
            packed = again
    for part in settled:
        packed = packed.unionByName(part)
    sequence = (F.col("packed_in") * 2**32 + F.col("bin")).alias("sequence_id")
    return packed.select(*columns, sequence, "offset").unionByName(whole)
