"""Streaming ratings ingest: clean table and quarantine, exactly once across stop and restart.

Each micro-batch is judged with the same rules as the batch ingest and written by
``foreachBatch`` into a ``batch_id=<n>`` partition of the clean table and of the quarantine, in
overwrite mode. A batch that is replayed after a failure (Spark replays the last uncommitted
batch from the checkpoint's offset log) rewrites its own partition, so no row is lost or
duplicated. Late rows are not special: there is no watermark and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from edgeloom.sources import schemas
from edgeloom.sources.ingest import judge_ratings


def _stream_path(spark: SparkSession, source: str) -> str:
    """A folder is streamed as is; a single file is named by a one-element glob of its folder,
    since the streaming file source lists folders."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return source
    parent, _, name = source.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming scan of rating files in arrival order with the declared schema."""
    return (
        spark.readStream.schema(schemas.RATINGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(_stream_path(spark, source))
    )


def _writer(clean_path: str, quarantine_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = judge_ratings(batch).persist()
        try:
            judged.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{clean_path}/batch_id={batch_id}"
            )
            judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}"
            )
        finally:
            judged.unpersist()

    return write_batch


def start_ingest(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops once the source is consumed."""
    stream = ratings_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_writer(clean_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table written by the ingest (all batches), with the ratings columns."""
    return spark.read.schema(schemas.RATINGS).parquet(clean_path).select(*schemas.RATINGS.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = T.StructType(list(schemas.RATINGS.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine_path).select(*schema.fieldNames())
