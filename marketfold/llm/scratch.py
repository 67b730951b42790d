"""Tables that one job writes in the cluster's shared folder to cut lineage between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.sources.sinks import new_output_dir


class Scratch:
    """A fresh folder for one job run.

    A saved table survives the loss of any executor. Tables that a returned DataFrame still reads
    stay; `drop` frees one that no later step needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        short_batches(spark)
        self.path = new_output_dir(spark, job)
        self._saved: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write the table and return it as read back."""
        path = f"{self.path}/{len(self._saved)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._saved[id(out)] = path
        self._keep = [*getattr(self, "_keep", []), out]
        return out

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this object saved."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._saved[id(saved)])
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers few rows at a time from now on: a text or page can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_side(scratch: Scratch, narrow: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Save a table of ids and numbers, and mark it for broadcast if it has at most `most` rows.

    A larger one is joined by shuffle.
    """
    saved = scratch.save(narrow)
    return F.broadcast(saved) if saved.count() <= most else saved
