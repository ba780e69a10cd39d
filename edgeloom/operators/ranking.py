"""Exact global positions without a single-partition window, and size-checked broadcasts.

``global_rank`` numbers the rows of a table 0.., 1.. in a total order. It range-partitions and
sorts the table, cuts the lineage with a reliable ``checkpoint()`` (so range sampling is never
redone and the numbering is stable across actions and executor loss), counts the rows of each
partition, and adds the prefix sum of the counts of the partitions before it to the row's
position within its partition. The only table that reaches one task is the per-partition count
table, whose size is the partition count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.session import checkpoint_dir

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1

# Largest table, in estimated bytes, that a join sends to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Ranked:
    """A ranked table and its exact row count (known from the partition counts)."""

    df: DataFrame
    count: int


def _sort_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(
    df: DataFrame,
    order: list[Column | str],
    rank_col: str = "rank",
    start: int = 0,
    num_partitions: int | None = None,
) -> Ranked:
    """Append ``rank_col`` = position of each row in ``order`` (which must be total), from ``start``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = _sort_columns(order)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    stored = sorted_rows.checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    located = stored.withColumn("_mid", mid).withColumns(
        {"_pid": F.shiftright("_mid", _POS_BITS), "_pos": F.col("_mid").bitwiseAND(F.lit(_POS_MASK))}
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select(
        "_pid", "_off", "_cnt"
    )
    # The offset table has one row per partition: bounded by the partition count, not the data.
    offset_rows = offsets.collect()
    total = int(sum(r["_cnt"] for r in offset_rows))
    offset_table = spark.createDataFrame(
        [(int(r["_pid"]), int(r["_off"])) for r in offset_rows], "_pid long, _off long"
    )
    ranked = (
        located.join(F.broadcast(offset_table), "_pid")
        .withColumn(rank_col, F.col("_off") + F.col("_pos") + F.lit(start))
        .drop("_mid", "_pid", "_pos", "_off")
    )
    return Ranked(ranked, total)


def top_n(
    df: DataFrame, order: list[Column | str], n: int | None, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of ``order`` (a total order) with their 1-based rank; all when n is None.

    The table is ranked over range partitions with :func:`global_rank`, so no task holds more than
    its share, whatever ``n`` is.
    """
    cols = _sort_columns(order)
    if n is not None and n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("long"))
    ranked = global_rank(df, cols, rank_col=rank_col, start=1).df
    if n is None:
        return ranked
    return ranked.filter(F.col(rank_col) <= F.lit(n))


def maybe_broadcast(df: DataFrame, n_rows: int | None, bytes_per_row: int) -> DataFrame:
    """Hint a broadcast only when the side's size is known and below the limit.

    Without a known size (or above the limit) the join stays a shuffle join, where adaptive
    execution may still switch to a broadcast from measured stage sizes and splits skewed
    partitions.
    """
    if n_rows is not None and n_rows * bytes_per_row <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df
