"""Tables that a long job writes on the way to its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import new_location


class WorkingTables:
    """Stores steps of one job in shared storage and removes those it no longer needs.

    A stored step cuts the lineage: a lost executor repeats work since that step only.
    Only tables that this object wrote can be dropped.  Drop one when every result
    that reads it has been stored itself.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a read of what was written."""
        location = new_location(self._spark, name)
        df.write.parquet(location)
        self._written[name] = location
        return self._spark.read.parquet(location)

    def drop(self, *names: str) -> None:
        """Remove tables stored earlier under these names."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
