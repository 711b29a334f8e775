"""Scratch storage that survives executor loss, and helpers for moving small datasets to and from the driver."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched, groupby
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_METADATA_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 16
# Batch size for writing rows generated on the driver, such as the results of catalog statements.
BATCH_ROWS = 50_000
_POOL_NAME = "quayside-job"

# Exceptions raised by a failed Spark statement or job.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return paths.qualify_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def make_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{make_unique_name(label)}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`make_scratch_path` and delete it on exit. No result may depend on its contents."""
    folder = make_scratch_path(spark, label)
    reserved_paths = paths.ReservedPaths(spark)
    reserved_paths.reserve(folder)
    try:
        yield folder
    finally:
        reserved_paths.release(folder)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not exist yet, and read the table back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the scratch directory so that they are computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return store(rows, make_scratch_path(rows.sparkSession, label))


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect run configuration to the driver. Use for one row per interface or table, never per date or file.

    Raises instead of truncating if there are more rows than a catalog could reasonably hold (``MAX_METADATA_ROWS``).
    """
    collected = rows.limit(MAX_METADATA_ROWS + 1).collect()
    if len(collected) > MAX_METADATA_ROWS:
        raise ValueError(f"more than {MAX_METADATA_ROWS} {description}; split the run")
    return collected


def iter_row_groups(rows: DataFrame, *keys: str) -> Iterator[tuple[tuple, list[Row]]]:
    """Yield rows on the driver one key group at a time, such as a table's partitions for its catalog statements."""
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    for key, group in groupby(
        sorted_df.toLocalIterator(), lambda row: tuple(row[name] for name in keys)
    ):
        yield key, list(group)


def to_arrow_table(
    rows: Iterable[Sequence], schema: str | StructType
) -> tuple[pa.Table, StructType]:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a metadata DataFrame that has a known size and can be read without a Python worker."""
    return spark.createDataFrame(*to_arrow_table(rows, schema))


def materialize_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, label: str
) -> DataFrame:
    """Materialize any number of rows in the scratch directory, holding only one batch in memory at a time."""
    batch_paths = []
    for batch in batched(rows, BATCH_ROWS):
        batch_paths.append(make_scratch_path(spark, label))
        create_local_df(spark, batch, schema).coalesce(1).write.parquet(batch_paths[-1])
    return spark.read.schema(schema).parquet(*batch_paths)


def iter_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run ``action`` concurrently on independent items, so that small Spark jobs don't leave the cluster idle.

    Items are consumed lazily, with a bounded number of pending results. Nested calls run sequentially.
    """
    if threading.current_thread().name.startswith(_POOL_NAME):
        yield from map(action, items)
        return
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS, _POOL_NAME) as pool:
        futures = deque()
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(futures) > 4 * MAX_CONCURRENT_JOBS:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    return list(iter_concurrently(spark, action, items))


def union_concurrently(
    spark: SparkSession,
    build: Callable[[Item], DataFrame],
    items: Iterable[Item],
    schema: str,
) -> DataFrame:
    """Union the results of ``build`` for all items, materializing each one to keep the query plan small."""

    def write_part(item: Item) -> str:
        build(item).write.parquet(folder := make_scratch_path(spark, "part"))
        return folder

    return spark.read.schema(schema).parquet(
        *run_concurrently(spark, write_part, items)
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error message, for use in reports."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
