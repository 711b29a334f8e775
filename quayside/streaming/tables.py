"""Tables maintained by streaming queries. They can be read at any time, and batch replays are idempotent."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.sources.journal import Journal
from quayside.sources.paths import ReservedPaths
from quayside.workspace import create_local_df

# Number of versions to retain, since readers may still be using older ones.
KEPT_VERSIONS = 5


class Versions:
    """A table rewritten as a new version for each batch. A version becomes visible only once it is committed."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._journal = Journal(spark, folder)
        self._own = ReservedPaths(spark)

    def newest(self) -> int | None:
        return max(map(int, self._journal.finished_steps()), default=None)

    def folder_of(self, version: int) -> str:
        return self._journal.path(str(version))

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self.folder_of(version))

    def publish(self, version: int, df: DataFrame) -> None:
        """Commit a new version, and delete the expired version if this instance wrote it."""
        for path in self._paths(version):
            self._own.reserve(path)
        self._journal.store(str(version), df)
        for path in self._paths(version - KEPT_VERSIONS):
            self._own.release(path)

    def _paths(self, version: int) -> tuple[str, str]:
        return self._journal.marker(str(version)), self.folder_of(version)


class StreamingTable(ABC):
    """Base class for a stream whose checkpoint and output table share a folder. Reuse the folder to resume."""

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str, schema: StructType) -> None:
        self.stream = stream_df
        self.folder = folder
        self.versions = Versions(stream_df.sparkSession, f"{folder}/versions", schema)

    @abstractmethod
    def next_version(
        self, batch_df: DataFrame, batch_id: int, current_df: DataFrame
    ) -> DataFrame:
        """Build the next version from ``batch_df`` and the currently published version."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.versions.read(self.versions.newest())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_version = self.versions.newest()
        if latest_version is None or latest_version < batch_id:
            self.versions.publish(
                batch_id,
                self.next_version(
                    batch_df, batch_id, self.versions.read(latest_version)
                ),
            )
        elif latest_version == batch_id:
            # The batch is already published, but it must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(f"the table in {self.folder} is ahead of its checkpoint")

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


class AggregateTable(StreamingTable):
    """A low-cardinality streaming aggregate, post-processed by ``finalize`` after each batch.

    There is no watermark, so late data is never dropped. State grows with the time range covered, not with data volume.
    """

    output_mode = "complete"

    def __init__(
        self,
        aggregate_df: DataFrame,
        folder: str,
        finalize: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(aggregate_df, folder, finalize(aggregate_df).schema)
        self._finish = finalize

    def next_version(
        self, batch_df: DataFrame, batch_id: int, current_df: DataFrame
    ) -> DataFrame:
        return self._finish(batch_df)
