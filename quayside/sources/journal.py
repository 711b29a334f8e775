"""Durable checkpoints of completed steps, used to resume a run after a restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.sources import paths
from quayside.workspace import make_scratch_path

_DONE_MARKER = ".done"


@dataclass(frozen=True)
class Journal:
    """A checkpoint directory on shared storage. Reuse it to resume a run; use a new one for each new run."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Journal:
        return cls(spark, make_scratch_path(spark, "journal"))

    def path(self, step: str) -> str:
        return f"{self.folder}/{step}"

    def marker(self, step: str) -> str:
        return self.path(step) + _DONE_MARKER

    def section(self, name: str) -> Journal:
        return Journal(self.spark, self.path(name))

    def is_done(self, step: str) -> bool:
        return paths.exists(self.spark, self.marker(step))

    def finished_steps(self) -> list[str]:
        names = paths.list_child_names(self.spark, self.folder)
        return [
            name.removesuffix(_DONE_MARKER)
            for name in names
            if name.endswith(_DONE_MARKER)
        ]

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step is already complete. An interrupted action is rerun from the start."""
        if not self.is_done(step):
            action()
            paths.touch(self.spark, self.marker(step))

    def store(self, step: str, df: DataFrame) -> None:
        """Write ``df`` to :meth:`path` and mark the step complete, unless it already is."""
        self.run_once(step, lambda: df.write.parquet(self.path(step), mode="overwrite"))

    def keep(
        self, step: str, build: Callable[[], DataFrame], unless: Column | None = None
    ) -> DataFrame:
        """Checkpoint the first successful result of ``build`` and return it, even if its inputs have since changed.

        If any row matches ``unless``, the result is returned without a checkpoint, so a restart retries the step.
        """
        reader = self.spark.read
        if not self.is_done(step):
            df = build()
            if unless is not None and not df.where(unless).isEmpty():
                return df
            self.store(step, df)
            reader = reader.schema(df.schema)
        return reader.parquet(self.path(step))
