"""Partitioned datasets that need no catalog entry: quarantined records, summaries and other auxiliary outputs."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, lit

from quayside.operators.skew import repartition_for_write
from quayside.sources import paths

# Spark's placeholder for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def key_value(folder_name: str) -> str:
    """Parse the partition value from a ``key=value`` directory name."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == HIVE_DEFAULT_PARTITION else value


def is_partitioned_by(df: DataFrame, key: str) -> bool:
    """Return whether the input files of ``df`` are partitioned by ``key``. Fetches only one path from the JVM."""
    files = df._jdf.inputFiles()
    return len(files) > 0 and f"/{key}=" in files[0]


def create_partition_writer(
    df: DataFrame, path: str, keys: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that uses dynamic partition overwrite, skipping its slower commit if ``path`` is new."""
    writer = df.write.partitionBy(*keys)
    if not paths.exists(df.sparkSession, path):
        return writer
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def fill_null_partition_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null. Keys are never written as null."""
    return df.withColumns({key: coalesce(key, lit("")) for key in keys})


def replace_partitions(
    df: DataFrame, path: str, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting partitions by string ``keys``, and return the full dataset at ``path``.

    ``like`` is passed to :func:`quayside.operators.skew.repartition_for_write`.
    """
    create_partition_writer(repartition_for_write(df, keys, like), path, keys).parquet(
        path
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return fill_null_partition_keys(stored_df, keys).select(*df.columns)
