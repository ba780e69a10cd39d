"""Session helpers: where lineage cuts and job outputs are written."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only when none is set.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (shared storage that every
    executor can reach). Only a local-mode session without that setting gets a fresh folder under
    the machine's temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="edgeloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which the packaged jobs keep their stored tables, next to the checkpoints.

    The checkpoint folder Spark reports ends in a per-application random subfolder; the stored
    tables go into its ``tables`` subfolder, one new folder per job run.
    """
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/tables"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (nothing is created here)."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_run(spark: SparkSession, name: str) -> str:
    """A new folder for the stored result ``name``, which :func:`last_run` finds in any session.

    The folder lies beside the checkpoints of single applications. Runs never replace each other.
    """
    return f"{_runs(spark, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def last_run(spark: SparkSession, name: str, written_last: str = "") -> str | None:
    """The newest complete run of ``name``: one whose table ``written_last`` is there; else None."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    store = path(_runs(spark, name)).getFileSystem(sc._jsc.hadoopConfiguration())
    if not store.exists(path(_runs(spark, name))):
        return None
    runs = sorted((s.getPath().toString() for s in store.listStatus(path(_runs(spark, name)))), reverse=True)
    return next((r for r in runs if store.exists(path(f"{r}/{written_last}/_SUCCESS"))), None)


def table_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of the files of a table, to notice that it was written again."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(sc._jsc.hadoopConfiguration())
    if not store.exists(place):
        return []
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in store.listStatus(place))


def _runs(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/').rpartition('/')[0]}/stored/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate table feeds several passes (fit and evaluation, several reports):
    each pass then reads the stored rows instead of recomputing their shuffles, and a lost
    executor costs a re-read, not a recomputation from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, as a parquet table.

    For loops: a checkpoint carries what the optimizer knows of the plan so far, which makes planning
    slower with every turn.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
