"""Typed reads and retry-safe writes of the stored tables.

Tables are Parquet.  Plain Parquet has no UPDATE or MERGE, so every job that
changes a table writes the complete new table to a new location and leaves the
old one readable; a rerun or a retried write overwrites only its own new
location, so it never leaves duplicate rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake import schemas

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``location`` with the declared schema.  A location
    that does not exist yet reads as an empty table of that schema."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def load_table(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Typed read of a stored table or landed input by kind ('ledger',
    'quotes', 'history', 'quote_payloads', ...)."""
    return read_table(spark, location, schemas.TABLES[kind])


def load_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The purchase ledger: one row per stored purchase, values unchanged."""
    return read_table(spark, location, schemas.LEDGER)


def load_quotes(spark: SparkSession, location: str) -> DataFrame:
    """The latest-quote table: one row per registered asset."""
    return read_table(spark, location, schemas.QUOTES)


def load_history(spark: SparkSession, location: str) -> DataFrame:
    """The daily valuation history per portfolio."""
    return read_table(spark, location, schemas.HISTORY)


def write_table(df: DataFrame, location: str, kind: str | None = None) -> None:
    """Write ``df`` as the complete table at ``location``; with ``kind``, rows
    are first coerced to that table's stored types (``schemas.conform``).

    Overwrite mode makes a rerun or a retried write replace what an earlier
    attempt left, so rows never appear twice.  Writing over one of the
    DataFrame's own input files is refused: the job would read the table it is
    replacing.
    """
    if kind is not None:
        df = schemas.conform(df, kind)
    target = _path_part(location)
    for path in df.inputFiles():
        source = _path_part(path)
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to write {location}: it is an input of the table being written")
    df.write.mode("overwrite").parquet(location)


def _path_part(location: str) -> str:
    """The path of a location without scheme and host, so that '/x' and
    'file:///x' compare equal."""
    from urllib.parse import unquote, urlparse

    return unquote(urlparse(location).path).rstrip("/")


def write_and_reload(df: DataFrame, location: str, schema: T.StructType) -> DataFrame:
    """Write the table and return a typed read of what was written, which also
    cuts the lineage for the steps that follow."""
    write_table(df, location)
    return read_table(df.sparkSession, location, schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows that arrive in fewer splits than the cluster has cores (a few
    files) before work that is heavy for their size, such as parsing JSON.  An input
    that is already split finely enough, such as a large landing folder, is
    left as it is, so no shuffle is added there."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    On a cluster it must be set (``spark.checkpoint.dir``) to storage every
    executor can reach.  A local session without the setting gets a fresh
    temporary folder, registered as the session's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, under the shared storage root."""
    return f"{storage_root(spark)}/ledgerlake/{name}/{uuid.uuid4().hex}"
