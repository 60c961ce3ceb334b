"""A dense 1-based rank over a total order without gathering rows in one task.

Rows are range-partitioned and sorted on the keys and the result is
checkpointed, which fixes both the partition boundaries and the row order.
Each partition's count (one small row per partition) then gives its start
offset, and a row's rank is that offset plus its place in the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_global_rank(df: DataFrame, keys: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    counts = fixed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.select(
        "__pid",
        "__first",
        (F.sum("__n").over(_running()) - F.col("__n")).alias("__offset"),
    )
    ranked = fixed.join(F.broadcast(offsets), "__pid")
    return ranked.withColumn(name, F.col("__offset") + (F.col("__mid") - F.col("__first")) + F.lit(1)).drop(
        "__pid", "__mid", "__first", "__offset"
    )


def _running():
    from pyspark.sql.window import Window

    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
