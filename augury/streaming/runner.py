"""Streams over arriving files, run until the input available now is processed.

A job's stream reads Parquet files with the table's declared schema, keeps its
progress in a checkpoint below the shared folder and writes each micro-batch
idempotently: a batch's output goes to a folder named by its batch id and is
overwritten when the batch is replayed after a failure, so a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int = 100) -> DataFrame:
    """Stream table ``name`` of ``folder`` with the schema it has now.

    A table stored as a folder of Parquet files streams its files oldest
    first, ``max_files`` per micro-batch; a table stored as one file is that
    file's rows.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Process everything available now through ``on_batch`` and stop; restarts resume from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per batch: the batch's own folder is overwritten on replay."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


class VersionedState:
    """State of a streaming job kept as one table version per micro-batch.

    Batch b reads the latest version written by an earlier batch and writes
    version b, so replaying b after a failure reads the same input state and
    overwrites the same output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest version older than batch ``before`` (the newest if None); None before the first."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.folder}/v={versions[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/v={batch_id}")


def latest_per_key(df: DataFrame, keys: list[str], version_col: str = "batch_id") -> DataFrame:
    """Rows of the newest batch that wrote each key."""
    newest = df.groupBy(*keys).agg(F.max(version_col).alias("__newest"))
    return df.join(newest, keys).filter(F.col(version_col) == F.col("__newest")).drop("__newest")
