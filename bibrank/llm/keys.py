"""Row keys and size-checked broadcasts shared by the operators on documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.session import fresh_scratch_dir

#: Rows of a few numbers each that a broadcast may hold (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000


def row_key() -> Column:
    """A 64-bit key of a document row: repeated rows share it, rows that merely share an id do not."""
    return F.xxhash64("doc_id", "text")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so lost executors cost no recomputation.

    Results are lazy and may read the table at any later time, so it is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_scratch_dir(spark, purpose)
    df.write.parquet(path)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(stored)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is (joined by a shuffle)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df



def keep_batches_small(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Let Spark hand at most ``rows`` rows at once to Python, so long texts stay within a worker's memory.

    Sets the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` unless it is lower already.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= rows:
        df.sparkSession.conf.set(name, str(rows))
    return df
