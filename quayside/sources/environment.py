"""Storage paths and table names for a warehouse environment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayside.functions.layout import (
    DATE_FOLDER,
    ODS_FOLDER,
    RAW_FOLDER,
    SCRIPTS_FOLDER,
)
from quayside.functions.text import quote_name
from quayside.sources.specs import OdsSpec
from quayside.workspace import get_scratch_dir, make_unique_name

STAGES = ("dev", "prod")


@dataclass(frozen=True)
class Environment:
    """A warehouse environment, defined by an absolute root path and its raw and ODS databases."""

    root: str
    raw_database: str
    ods_database: str

    @classmethod
    def of_stage(cls, stage: str, base_dir: str) -> Environment:
        """Return the ``dev`` or ``prod`` environment under ``base_dir``."""
        if stage not in STAGES:
            raise ValueError(
                f"the environment must be one of {', '.join(STAGES)}, not {stage!r}"
            )
        return cls(f"{base_dir.rstrip('/')}/{stage}", f"{stage}_raw", f"{stage}_ods")

    @classmethod
    def trial(cls, spark: SparkSession) -> Environment:
        """Return an empty, isolated environment in the shared scratch directory, for dry runs."""
        name = make_unique_name("trial")
        return cls(f"{get_scratch_dir(spark)}/{name}", f"{name}_raw", f"{name}_ods")

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    @property
    def scripts_folder(self) -> str:
        return self.path(SCRIPTS_FOLDER)

    @property
    def converted_folder(self) -> str:
        return self.path("converted")

    @property
    def reports_folder(self) -> str:
        return self.path("reports")

    def raw_folder(self, interface: str) -> str:
        return self.path(RAW_FOLDER % interface)

    def date_folder(self, interface: str, year: str, month: str, day: str) -> str:
        return self.path(DATE_FOLDER % (interface, year, month, day))

    def ods_folder(self, spec: OdsSpec) -> str:
        """Return the ODS table's directory. Each table needs its own, as an interface's tables differ in schema."""
        return self.path(ODS_FOLDER % spec.interface + spec.table_name)

    def raw_table(self, name: str) -> str:
        return f"{quote_name(self.raw_database)}.{quote_name(name)}"

    def ods_table(self, name: str) -> str:
        return f"{quote_name(self.ods_database)}.{quote_name(name)}"
