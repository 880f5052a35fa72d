"""Consecutive ids in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead rows are cut into ranges of the ordering key; each range is numbered
by a window partitioned by the range, and the ranges' row counts, one row per
range, give each range's offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

DEFAULT_RANGE_WIDTH = 1 << 20


def with_consecutive_ids(
    df: DataFrame,
    order_key: str,
    id_col: str,
    start: int | Column,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``id_col = start + k`` where ``k`` is the 1-based rank of the row by
    ``order_key`` (a bigint whose values are unique in ``df``)."""
    ranged = df.withColumn("_range", F.floor(F.col(order_key) / F.lit(range_width)))
    within = Window.partitionBy("_range").orderBy(order_key)
    numbered = ranged.withColumn("_pos", F.row_number().over(within))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, "_range")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_range", "_pos", "_offset")
    )


def with_ranks(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col``, the 1-based place of each row in ``order``, over all tasks.

    Spark cuts the rows into ranges of ``order``, whatever its columns and wherever its
    NULLs sort.  The cut rows are written, so that the places within a range and the
    ranges' row counts agree even if a lost executor repeats its part.  ``order`` must
    leave no ties.
    """
    spark, location = df.sparkSession, new_location(df.sparkSession, "ranges")
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cut = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    cut.write.parquet(location)
    ranged = spark.read.schema(cut.schema).parquet(location)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranged.withColumn("_place", place).join(offsets, "_range")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_place")).select(*df.columns, rank_col)
