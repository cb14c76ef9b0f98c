"""Ordering helpers that stay distributed: global positions and top-k per group.

``with_global_position`` numbers the rows of a global sort without pulling
them into one task: the sort is range-partitioned, every partition numbers
its own rows, and a table of per-partition counts (one row per partition,
so its size is bounded by the partition count) supplies the offsets.

``top_k_per_group`` keeps the k best rows of every group in two phases.  A
hot group (a venue holding a third of all rows) is first cut into salted
sub-groups that each keep their own k best, so no task sorts the whole
group; the second phase picks the k best of at most ``k * salt_buckets``
survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.session import materialize


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         sorted_output: bool = True) -> DataFrame:
    """Rows of ``df`` in ``order`` with a 1-based ``name`` column.

    ``order`` must be a total order (end it with a unique column) so that the
    numbering is deterministic.  Runs eagerly: the numbered rows are
    materialised and the intermediate cache released before returning.  The
    rows are returned in ``order`` unless ``sorted_output`` is false (for
    callers that only need the numbers, such as dense ids).
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    ).drop("_part", "_local", "_offset")
    result = materialize(numbered)
    tagged.unpersist()
    return result.orderBy(name) if sorted_output else result


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position", salt_of: Column | None = None,
                    salt_buckets: int = 16) -> DataFrame:
    """The ``k`` first rows of every group by ``order``, with 1-based ``position``.

    ``order`` must be a total order within a group.  ``salt_of`` is a column
    spread evenly within a group (by default a hash of all columns); rows are
    first ranked within ``(group, salt)`` and only the top ``k`` of each salt
    survive to the final per-group ranking.
    """
    salt = F.pmod(F.hash(*(salt_of if salt_of is not None else F.struct(*df.columns),)),
                  F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    pre = salted.withColumn(
        "_pre", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_pre") <= k)
    final = pre.withColumn(position, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col(position) <= k).drop("_salt", "_pre")
