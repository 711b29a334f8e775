"""Streaming loads of movements and accounts. State lives in the target table to avoid an unbounded state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sha2, struct, to_json, unhex

from quayside.functions.dates import exec_date
from quayside.functions.layout import HISTORIC, LATEST
from quayside.functions.text import quote_name
from quayside.operators.accounts import ACCOUNT_KEY, filter_accounts_with_id
from quayside.operators.loading import ACCOUNTS, LOAD_METADATA_COLUMNS, MOVEMENTS
from quayside.operators.selection import label_snapshots
from quayside.operators.skew import repartition_for_write
from quayside.sources import paths
from quayside.sources.folders import (
    key_value,
    create_partition_writer,
    fill_null_partition_keys,
)
from quayside.sources.lists import RunLists
from quayside.streaming.tables import StreamingTable
from quayside.workspace import create_local_df


class MovementStreamLoader(StreamingTable):
    """Load the movement ODS table in micro-batches, dropping exact duplicates.

    Each batch writes its own partitions under each date and country, which a replay overwrites. A duplicate has the
    same date as its original, so deduplication reads only the digests for the batch's dates. Each batch publishes
    the latest date per interface. Snapshot labels are derived from it, so they change without rewriting any rows.
    """

    _KEYS = ("exec_date", "country")

    def __init__(
        self, raw_df: DataFrame, lists: RunLists, insert_date: str, folder: str
    ) -> None:
        super().__init__(
            raw_df,
            folder,
            raw_df.select("interface", exec_date().alias("newest_date")).schema,
        )
        self._lists = lists
        self._insert_date = insert_date
        self._rows_folder = f"{folder}/rows"
        self._row_schema = (
            self._ods_rows(raw_df).selectExpr("*", "bigint(NULL) AS batch_id").schema
        )

    def _ods_rows(self, raw_df: DataFrame) -> DataFrame:
        """Filter and cast raw rows for the ODS, adding a ``digest`` of each row's raw values."""
        digest = unhex(sha2(to_json(struct(*raw_df.drop("row_id").columns)), 256))
        return MOVEMENTS.wanted(
            raw_df.withColumn("digest", digest), self._lists
        ).select(
            "interface",
            *MOVEMENTS.typed(),
            lit(self._insert_date).alias("insert_date"),
            "digest",
            "exec_date",
            self._lists.country().alias("country"),
        )

    def _stored(
        self, max_batch_id: int | None, dates: set[str] | None = None
    ) -> DataFrame:
        """Read the rows of all batches through ``max_batch_id``. If ``dates`` is given, list only those partitions."""
        spark = self.stream.sparkSession
        names = [
            name
            for name in paths.list_child_names(spark, self._rows_folder)
            if name.startswith("exec_date=")
        ]
        folders = [
            f"{self._rows_folder}/{name}"
            for name in names
            if dates is None or key_value(name) in dates
        ]
        reader = spark.read.schema(self._row_schema).option(
            "basePath", self._rows_folder
        )
        df = (
            reader.parquet(*map(paths.escape_glob, folders))
            if folders
            else create_local_df(spark, [], self._row_schema)
        )
        return fill_null_partition_keys(
            df.where(col("batch_id") <= max_batch_id), self._KEYS
        )

    def next_version(
        self, batch_df: DataFrame, batch_id: int, current_df: DataFrame
    ) -> DataFrame:
        ods_df = self._ods_rows(batch_df)
        dates_df = ods_df.select("interface", "exec_date").distinct()
        existing_df = self._stored(
            self.versions.newest(), set(ods_df.agg(collect_set("exec_date")).first()[0])
        )
        new_df = ods_df.distinct().join(
            existing_df.select("digest"), "digest", "left_anti"
        )
        output_df = repartition_for_write(
            new_df.withColumn("batch_id", lit(batch_id)), self._KEYS, like=ods_df
        )
        create_partition_writer(
            output_df, self._rows_folder, [*self._KEYS, "batch_id"]
        ).parquet(self._rows_folder)

        return (
            current_df.union(dates_df)
            .groupBy("interface")
            .agg(F.max("newest_date").alias("newest_date"))
        )

    def read(self) -> DataFrame:
        version = self.versions.newest()
        labelled_df = label_snapshots(
            self._stored(version), self.versions.read(version)
        )
        return labelled_df.select(
            "interface", *MOVEMENTS.column_types, *LOAD_METADATA_COLUMNS
        )

    def publish_view(self, name: str) -> None:
        """Expose the current :meth:`read` result, with snapshot labels, as a SQL view. No-op if the table is empty."""
        spark = self.stream.sparkSession
        version = self.versions.newest()
        if self.versions.read(version).isEmpty():
            return
        spark.sql(f"""
            CREATE OR REPLACE VIEW {name} AS
            SELECT interface, {", ".join(MOVEMENTS.column_types)}, insert_date,
                if(loaded_date = newest_date, '{LATEST}', '{HISTORIC}') AS snapshot, loaded_date AS exec_date, country
            FROM (SELECT *, coalesce(string(exec_date), '') AS loaded_date FROM parquet.{quote_name(self._rows_folder)})
            JOIN parquet.{quote_name(self.versions.folder_of(version))} USING (interface)
            WHERE batch_id <= {version}
        """)


class CurrentAccounts(StreamingTable):
    """Upsert each account's latest state by date and arrival order, so late data never overwrites newer state.

    Extracts are full snapshots, so each batch updates nearly every account and the whole table is rewritten.
    """

    _STATE = ("holder_name", "account_status", "credit_limit", "opened_on")

    def __init__(self, raw_df: DataFrame, lists: RunLists, folder: str) -> None:
        accounts_df = filter_accounts_with_id(raw_df).select(
            *ACCOUNT_KEY,
            *ACCOUNTS.typed(*self._STATE),
            col("exec_date").alias("first_date"),
            "exec_date",
            lists.country().alias("country"),
            "row_id",
        )
        super().__init__(accounts_df, folder, accounts_df.schema)

    def next_version(
        self, batch_df: DataFrame, batch_id: int, current_df: DataFrame
    ) -> DataFrame:
        latest_record = F.max(struct("exec_date", "row_id", *self._STATE, "country"))
        merged_df = (
            batch_df.union(current_df)
            .groupBy(*ACCOUNT_KEY)
            .agg(latest_record.alias("newest"), F.min("first_date").alias("first_date"))
        )
        return merged_df.select("*", "newest.*").select(*batch_df.columns)

    def read(self) -> DataFrame:
        return super().read().drop("row_id")
