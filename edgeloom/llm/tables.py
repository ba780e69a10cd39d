"""What the corpus operators share: column selection and files in the shared folder."""

from __future__ import annotations

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import fresh_folder

#: Stands for a null id where ids are put in order, before all others.
NO_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, whatever else the table holds; a null text is empty."""
    return docs.select(
        docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new parquet table in the shared folder and read it back.

    Later passes read the stored rows, so that a lost executor costs a re-read only.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Turns:
    """A stored table that grows by a part each turn of a loop, so that plans stay as short as in the first turn."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, fresh_folder(spark, name)
        self.turns, self.schema = 0, None

    def add(self, df: DataFrame) -> DataFrame:
        """Store the rows of one turn and read them back."""
        part = f"{self.path}/turn={self.turns}"
        df.write.parquet(part)
        self.turns, self.schema = self.turns + 1, df.schema
        return self.spark.read.schema(df.schema).parquet(part)

    def all(self) -> DataFrame:
        """The rows of all turns so far."""
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or of an absolute local path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.replace("file:/", "file:///", 1)
    return fs.FileSystem.from_uri(uri)


def write_bytes(uri: str, data: bytes) -> None:
    """Write one whole file."""
    store, path = open_store(uri)
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """A flat file of numbers: memory-mapped on a local or mounted path, else read whole."""
    store, path = open_store(uri)
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)
