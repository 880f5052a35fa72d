"""A folder holding the stored tables and landed inputs as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.sources.tables import read_table


class TableFolder:
    """Typed access to the tables of one folder.  A table that does not exist
    yet reads as empty with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def stream_path(self, name: str) -> str:
        """A path a file stream source accepts for this table.  The source
        needs a folder or a glob; a glob whose last character is a class
        matches exactly the table's own path."""
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
