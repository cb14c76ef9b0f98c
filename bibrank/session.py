"""Session-level helpers: shared scratch folders and plan settings.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``.  The library never invents a local folder: the
caller (a cluster config, a test fixture) sets the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder (set on the context or in the config)."""
    return bool(spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
                or spark.conf.get("spark.checkpoint.dir", None))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the iterations that follow.

    With a checkpoint folder (the normal cluster setup) the rows are written
    there by a reliable checkpoint, which survives lost executors.  Without
    one the rows are persisted (memory, then disk) and recomputed from
    lineage if a block is lost.
    """
    if has_checkpoint_dir(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def discard(df: DataFrame) -> None:
    """Give back what :func:`materialize` stored for ``df``, which must not be read again."""
    df.unpersist()
    plan = df._jdf.queryExecution().logical()
    if plan.getClass().getSimpleName() != "LogicalRDD":
        return
    stored = plan.rdd().getCheckpointFile()
    if stored.isDefined():
        jvm = df.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(stored.get())
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class Steps:
    """The steps of an iteration, each computed once and stored for the next.

    A step is written as Parquet to a folder of its own below the session's
    checkpoint folder, or persisted where the session has none.  Unlike a
    checkpoint, which keeps the size that was guessed for its plan, a stored
    step is planned with its true size: guesses multiply at every join, and
    after a dozen rounds they alone take longer than the work.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = fresh_scratch_dir(spark, purpose) if has_checkpoint_dir(spark) else None
        self._stored: dict[str, DataFrame] = {}
        self._count = 0

    def store(self, df: DataFrame, spread: bool = False) -> DataFrame:
        """``df`` computed once; ``spread`` deals rows that every round reads over all shuffle partitions."""
        if spread:
            df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        self._count += 1
        if self._folder is None:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()
            return kept
        path = f"{self._folder}/step-{self._count}"
        df.write.parquet(path)
        self._stored[path] = df.sparkSession.read.schema(df.schema).parquet(path)
        return self._stored[path]

    def drop(self, step: DataFrame) -> None:
        """Give back what :meth:`store` wrote for ``step``, which must not be read again."""
        for path in [path for path, stored in self._stored.items() if stored is step]:
            del self._stored[path]
            spark = step.sparkSession
            where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
        step.unpersist()

    def clear(self) -> None:
        """Drop every step that is still stored."""
        for step in list(self._stored.values()):
            self.drop(step)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Prefers the folder set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting.  Raises if neither is set, because a
    machine-local fallback would break on a cluster.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
