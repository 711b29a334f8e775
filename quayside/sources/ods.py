"""ODS table storage: Parquet or ORC catalog tables, written in whole partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from quayside.functions.layout import ODS_KEYS
from quayside.functions.text import is_in
from quayside.operators.skew import broadcast_if_small, repartition_for_write
from quayside.sources import catalog
from quayside.sources.environment import Environment
from quayside.sources.folders import fill_null_partition_keys
from quayside.sources.specs import OdsSpec

# Feeds that share a layout are stored together and loaded in one pass; each interface's directory is its ODS table.
FEED_KEYS = ("interface", *ODS_KEYS)


@dataclass(frozen=True)
class OdsTable:
    """A catalog table and its partition keys."""

    spark: SparkSession
    name: str
    keys: tuple[str, ...] = FEED_KEYS

    @classmethod
    def for_spec(
        cls, spark: SparkSession, environment: Environment, spec: OdsSpec
    ) -> OdsTable:
        """Get or create the external table defined by ``spec``."""
        name = environment.ods_table(spec.table_name)
        columns = [
            *((column.name, column.type.storage) for column in spec.kept_columns),
            ("insert_date", "string"),
        ]
        catalog.ensure_table(
            spark,
            name,
            columns,
            ODS_KEYS,
            spec.storage_format,
            environment.ods_folder(spec),
        )
        return cls(spark, name, ODS_KEYS)

    @classmethod
    def shaped_like(
        cls,
        df: DataFrame,
        environment: Environment,
        name: str,
        keys: tuple[str, ...] = FEED_KEYS,
        location: str | None = None,
    ) -> OdsTable:
        """Get or create a table with the schema of ``df``: external if ``location`` is given, otherwise managed."""
        spark = df.sparkSession
        table = environment.ods_table(name)
        columns = [
            (column, column_type)
            for column, column_type in df.dtypes
            if column not in keys
        ]
        catalog.ensure_databases(spark, environment)
        catalog.ensure_table(spark, table, columns, keys, "parquet", location)
        return cls(spark, table, keys)

    def read(self) -> DataFrame:
        return fill_null_partition_keys(self.spark.table(self.name), self.keys)

    def partitions(self) -> set[catalog.Partition]:
        return catalog.list_partitions(self.spark, self.name)

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the given partitions. Filtering on each key prunes other partitions before their files are listed."""
        df = self.read()
        for key, values in zip(
            self.keys, partitions_df.agg(*map(collect_set, self.keys)).first()
        ):
            df = df.where(is_in(values, key))
        return df.join(broadcast_if_small(partitions_df), list(self.keys), "left_semi")

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite only the partitions in ``df``. Set ``clustered`` if it is already clustered by partition key."""
        if catalog.has_files(self.spark, self.name) or self.partitions():
            self._insert(
                f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic')",
                df,
                clustered,
            )
        else:
            # The table is empty, so skip the dynamic overwrite commit, which moves partitions one at a time.
            self.append(df, clustered=clustered)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        self._insert(f"INTO {self.name}", df, clustered)

    def _insert(self, target_clause: str, df: DataFrame, clustered: bool) -> None:
        source_df = df if clustered else repartition_for_write(df, self.keys)
        self.spark.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{source}}", source=source_df
        )

    def drop(self, partitions_df: DataFrame) -> None:
        """Drop the given partitions and delete their data, so a later repair or append can't restore the rows."""
        catalog.drop_partitions(
            self.spark,
            self.name,
            self.keys,
            partitions_df.select(*self.keys).toLocalIterator(),
        )

    def register_folders(self) -> None:
        catalog.register_folders(self.spark, self.name)
