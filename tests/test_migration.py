"""End-to-end tests of the migration stages, run through the CLI on real files."""

from decimal import Decimal
from unittest import mock

import pytest

from quayside import cli
from quayside.operators.run_history import run_summary
from quayside.operators.scripts.conversion import ConversionTarget
from quayside.operators.scripts.porting import port_inserts
from quayside.plans import migration
from quayside.plans.scripts import organized_corpus, run_insert
from quayside.sources import catalog, paths, reports
from quayside.sources.environment import Environment
from quayside.sources.landing import list_landed_files
from tests.helpers import (
    assert_rows,
    bag,
    local_path,
    read_report,
    simulate_crash,
    read_data_files,
    write_texts,
)
from tests.legacy import LANDED_FILES, SCRIPTS, MAPPING_SHEET

DAY = "2022-02-01"
BILLS = [("1234", Decimal("1.01")), ("7", None), ("8", Decimal("200.00"))]
EXPECTED_TABLES = {
    "ods_10": [(*bill, DAY, "LATEST", "20220103", "PT") for bill in BILLS],
    "ods_10_2": [
        ("H/20220103", 400.0, DAY, "HISTORIC", "20220103", "PT"),
        ("D/20220103", 201.0, DAY, "HISTORIC", "20220103", "PT"),
        ("D/20220104", 600.0, DAY, "LATEST", "20220104", "PT"),
    ],
    "ods_20": [
        (*call, DAY, "LATEST", "20220103", "ES")
        for call in [("555", 60), ("555", 60), ("556", None)]
    ],
    "ods_20_2": [],
    "ods_20_3": [],
    "ods_20_4": [],
}


class MigrationHarness:
    """Set up the legacy warehouse files and an empty dev environment, and run CLI commands against them."""

    def __init__(self, spark, base):
        self.spark, self.base = spark, base
        self.environment = Environment.of_stage("dev", f"file:{base}")
        write_texts(base / "pool", SCRIPTS)
        write_texts(base / "dev", LANDED_FILES)
        write_texts(
            base,
            {"sheet.csv": MAPPING_SHEET, "interfaces.csv": "10,bills\n20\n\n030\n10\n"},
        )

    def run(self, command, *extra_args):
        legacy_args = [
            "--sheet",
            f"{self.base}/sheet.csv",
            "--pool",
            f"{self.base}/pool",
        ]
        interface_args = ["--interfaces", f"{self.base}/interfaces.csv"]
        validation_args = [*interface_args, "--run-date", DAY]
        load_args = [*validation_args, "--es", "10,20,", "--pt", "10"]
        options = {
            "organize": legacy_args,
            "convert": [],
            "repair": interface_args,
            "validate-raw": validation_args,
            "load-ods": load_args,
            "migrate": [
                *legacy_args,
                *load_args,
                "--partitions",
                "all",
                "--journal",
                f"{self.base}/journal",
            ],
        }
        return cli.main(
            [command, "--root", str(self.base), *options[command], *extra_args]
        )

    def report(self, report_type, scope):
        """Return each report entry's status and count, keyed by interface, operation and date."""
        path = reports.run_report_path(self.environment, report_type, DAY, scope)
        header, rows = read_report(path)
        assert len(read_data_files(path)) == 1
        assert (
            "|".join(header)
            == "type|interface|partition|operation|status|action_realized|error|date_gbr|count"
        )
        assert all(row[6] not in ("", "*") for row in rows if row[4] == "KO")
        return {(row[1], row[3], row[2]): (row[4], row[8]) for row in rows}

    def table(self, name):
        self.spark.catalog.refreshTable(f"dev_ods.{name}")
        return self.spark.table(f"dev_ods.{name}")

    def forget_tables(self):
        for database in ("dev_raw", "dev_ods"):
            self.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@pytest.fixture
def site(spark, tmp_path):
    harness = MigrationHarness(spark, tmp_path / "data lake")
    yield harness
    harness.forget_tables()


def test_organize_copies_mapped_scripts_unchanged(site):
    site.run("organize", "--first-rows", "1")
    assert list(read_data_files(site.environment.scripts_folder)) == [
        "10/bills_ddl.sql"
    ]
    interface_by_prefix = {"bills": "10", "calls": "20", "a": "030", "loans": "030"}
    scripts = {
        path.split("/")[1]: body.encode()
        for path, body in SCRIPTS.items()
        if "unlisted" not in path
    }
    for _ in range(2):
        site.run("organize")
        expected = {
            f"{interface_by_prefix[name.split('_')[0]]}/{name}": body
            for name, body in scripts.items()
        }
        assert read_data_files(site.environment.scripts_folder) == expected
    assert not (local_path(site.environment.scripts_folder) / "40").exists()


def test_conversion_writes_scripts_and_reports(site):
    site.run("organize")
    site.run("convert")
    root = site.environment.root
    files = read_data_files(site.environment.converted_folder)
    scripts = {
        name: " ".join(line.strip() for line in text.decode().splitlines())
        for name, text in files.items()
    }
    assert scripts["10/create_external_10.sql"] == (
        "CREATE EXTERNAL TABLE IF NOT EXISTS dev_raw.et_10 ( `kind` string, `Card` string, `amount` string ) "
        "PARTITIONED BY (dat_exec_year string, dat_exec_month string, dat_exec_day string) "
        f"ROW FORMAT DELIMITED FIELDS TERMINATED BY ';' LOCATION '{root}/DM/10/' "
        "TBLPROPERTIES ('skip.header.line.count'='2');"
    )
    assert scripts["10/create_ods_10.sql"].startswith(
        "CREATE TABLE IF NOT EXISTS dev_ods.ods_10 ( `card` varchar(4), `amount` decimal(6,2), "
        "insert_date varchar(12) ) PARTITIONED BY (snapshot string, exec_date string, country string) "
        f"STORED AS PARQUET LOCATION '{root}/ODS/10/'; CREATE TABLE IF NOT EXISTS dev_ods.ods_10_2 ("
    )
    assert scripts["10/insert_10.sql"].startswith(
        "INSERT OVERWRITE TABLE dev_ods.ods_10 "
        "PARTITION (snapshot = '${VSNAPSHOT}', exec_date = '${VODATE}', country = '${VCOUNTRY}') "
        "SELECT trim(s.Card) as card, amount, '${Vinsert_DATE}' FROM dev_raw.et_10 s "
        "WHERE dat_exec_year = '${VODATE_YYYY}' AND dat_exec_month = '${VODATE_MM}' AND dat_exec_day = '${VODATE_DD}' "
        "AND ((kind = 'H' or kind = 'a  and b')); INSERT INTO TABLE dev_ods.ods_10_2"
    )
    assert (
        "FROM (SELECT *, '${VODATE}' AS `date` FROM dev_raw.et_10) raw WHERE"
        in scripts["10/insert_10.sql"]
    )
    assert scripts["10/msck_ods_10_2.sql"] == "MSCK REPAIR TABLE dev_ods.ods_10_2;"
    assert scripts["030/alter_table_2.sql"].startswith(
        "ALTER TABLE dev_raw.et_030_2 ADD PARTITION (dat_exec_year = '"
    )
    assert scripts["030/create_ods_030_2.sql"] == ""

    written = {
        name: read_report(f"{site.environment.reports_folder}/{name}")
        for name in reports.METADATA_REPORTS
    }
    assert {
        name: tuple(header) for name, (header, _) in written.items()
    } == reports.METADATA_REPORTS
    rows = {name: sorted(map("|".join, rows)) for name, (_, rows) in written.items()}
    assert rows["external_fields"] == [
        "030|loan",
        "10|Card",
        "10|amount",
        "10|kind",
        "20|phone",
        "20|seconds",
    ]
    assert "10|ods_10|amount|decimal(6,2)" in rows["ods_fields"]
    assert rows["encripted_fields"] == ["10|card", "10|kind"]
    assert rows["ddl_wrong"] == [
        "030|NO EXTERNAL TABLE en ddl 1",
        "030|NO ODS TABLE en ddl 2",
    ]
    assert rows["stored_wrong"] == ["10|NO STORED AS"]
    assert rows["insert_wrong"] == ["20|insert_KO"]


def test_validators_add_partitions_load_tables_and_write_reports(site):
    site.run("organize")
    site.run("validate-raw")
    assert site.report("ET", "latest") == {
        ("10", "CREATE EXTERNAL 1", "*"): ("OK", "*"),
        ("10", "ALTER TABLE", "20220106"): ("OK", "0"),
        ("20", "CREATE EXTERNAL 1", "*"): ("OK", "*"),
        ("20", "ALTER TABLE", "20220103"): ("OK", "3"),
        ("030", reports.NO_SOURCE_FILES, "*"): ("KO", "*"),
    }
    assert site.run("validate-raw", "--partitions", "all") == cli.STEPS_FAILED
    partition_results = {
        key[2]: outcome
        for key, outcome in site.report("ET", "all").items()
        if key[:2] == ("10", "ALTER TABLE")
    }
    assert partition_results == {
        "20220103": ("OK", "5"),
        "20220104": ("OK", "1"),
        "20220105": ("OK", "0"),
        "20220106": ("KO", "*"),
    }
    assert site.spark.table("dev_raw.et_20").first() == (
        "555",
        "60",
        "2022",
        "01",
        "03",
    )

    site.run("load-ods", "--no-copy", "20")
    latest_report = site.report("ODS", "latest")
    assert latest_report["10", "INSERT 1", "20220105"] == ("KO", "*")
    assert latest_report["20", "INSERT 1", "*"] == ("OK", "*")
    site.run("load-ods", "--partitions", "20220103")
    backfill_report = site.report("ODS", "all")
    assert backfill_report["10", "INSERT 1", "20220103"] == ("OK", "3")
    assert [
        backfill_report["20", *step]
        for step in [("INSERT 2", "*"), ("INSERT 3", "20220103"), ("INSERT 4", "*")]
    ] == [("KO", "*")] * 3

    summary_df = run_summary(
        reports.read_run_reports(site.spark, site.environment)
    ).where("started_at IS NOT NULL")
    assert_rows(
        summary_df.select("report_type", "rows_counted"),
        [("ET", 3), ("ET", 6), ("ODS", 0), ("ODS", 9)],
    )

    site.forget_tables()
    site.run("repair")
    assert catalog.list_partitions(site.spark, "dev_raw.et_20") == {
        ("2022", "01", "03")
    }
    for name, rows in EXPECTED_TABLES.items():
        assert_rows(site.table(name), rows)


def test_validators_run_converted_scripts_with_manual_corrections(site):
    site.run("organize")
    site.run("convert")
    script_path = local_path(site.environment.converted_folder) / "20" / "insert_20.sql"
    script_path.write_text(
        script_path.read_text().replace("no_such_field = 'x'", "seconds = 'long'")
    )
    write_texts(
        local_path(site.environment.date_folder("030", "2022", "01", "03")),
        {"a": "loan\n"},
    )
    for command in ("validate-raw", "load-ods"):
        site.run(command, "--converted", "--partitions", "all")
    assert site.report("ET", "all")["030", "CREATE EXTERNAL 2", "*"] == ("OK", "*")
    for name in ("ods_10", "ods_10_2", "ods_20"):
        assert_rows(site.table(name), EXPECTED_TABLES[name])
    assert_rows(site.table("ods_20_3").select("phone"), [("556",)])


def test_manually_edited_script_runs_as_written(spark, site):
    write_texts(site.base, {"interfaces.csv": "20\n"})
    site.run("organize")
    site.run("convert")
    spark.sql("CREATE DATABASE IF NOT EXISTS old")
    spark.sql("CREATE OR REPLACE VIEW old.phones AS SELECT '555' AS number")
    partition = "PARTITION (snapshot = '${VSNAPSHOT}', exec_date = '${VODATE}', country = '${VCOUNTRY}')"
    script = f"""
        INSERT OVERWRITE TABLE prod_ods.ods_20 {partition}
        SELECT et_20.phone, sum(seconds), '${{Vinsert_DATE}}' FROM prod_raw.et_20 JOIN old.phones ON number = phone
        WHERE dat_exec_day = '${{VODATE_DD}}' GROUP BY phone
        UNION ALL SELECT 'all of ${{VCOUNTRY}}', count(*), '${{Vinsert_DATE}}' FROM prod_raw.et_20;
        INSERT INTO TABLE ods_20_2 {partition} SELECT phone, seconds FROM ods_20 WHERE exec_date < '${{VODATE}}';
        INSERT INTO TABLE ods_20_3 {partition} SELECT no_such_field FROM et_20;
        INSERT INTO TABLE ods_20 {partition} SELECT phone FROM et_20;
    """
    write_texts(
        local_path(site.environment.converted_folder), {"20/insert_20.sql": script}
    )
    write_texts(
        local_path(site.environment.date_folder("20", "2022", "01", "04")),
        {"b": "555\t1\r\n\n555\tlong\n"},
    )
    site.run("validate-raw", "--converted", "--partitions", "all")
    assert (
        site.run("load-ods", "--converted", "--partitions", "all") == cli.STEPS_FAILED
    )

    first_day_rows = [("555", 120), ("all of ES", 6)]
    expected = [(*row, DAY, "HISTORIC", "20220103", "ES") for row in first_day_rows]
    expected += [
        (*row, DAY, "LATEST", "20220104", "ES")
        for row in [("555", 1), ("all of ES", 6)]
    ]
    assert_rows(site.table("ods_20"), expected)
    assert all(name.endswith(".orc") for name in site.table("ods_20").inputFiles())
    assert_rows(
        site.table("ods_20_2"),
        [(*row, DAY, "LATEST", "20220104", "ES") for row in first_day_rows],
    )
    assert {
        key[1:]: outcome
        for key, outcome in site.report("ODS", "all").items()
        if "INSERT" in key[1]
    } == {
        ("INSERT 1", "20220103"): ("OK", "2"),
        ("INSERT 1", "20220104"): ("OK", "2"),
        ("INSERT 2", "20220103"): ("KO", "*"),
        ("INSERT 2", "20220104"): ("OK", "2"),
        ("INSERT 3", "20220103"): ("KO", "*"),
        ("INSERT 3", "20220104"): ("KO", "*"),
        ("INSERT 4", "*"): ("KO", "*"),
    }


def test_load_fails_without_partitions_and_registered_tables_persist_across_sessions(
    site, caplog
):
    write_texts(site.base, {"interfaces.csv": "10\n"})
    site.run("organize")
    assert site.run("load-ods", "--partitions", "all") == cli.STEPS_FAILED
    assert site.report("ODS", "all")["10", "INSERT 1", "*"] == ("KO", "*")
    assert "the catalog is in memory" in caplog.text
    site.run("validate-raw", "--single-date", "20220103")
    site.forget_tables()
    assert site.run("load-ods", "--partitions", "all") == 0


def test_migration_continues_after_malformed_script(site):
    scripts = {
        "cards/a_ddl.sql": "CREATE EXTERNAL TABLE old.cut_source (phone str",
        "cards/a_ins.sql": "",
    }
    write_texts(site.base / "pool", scripts)
    sheet = MAPPING_SHEET + "".join(
        f"b;20;{path.replace('/', ';')}\n" for path in scripts
    )
    write_texts(site.base, {"sheet.csv": sheet, "interfaces.csv": "20\n"})
    site.run("migrate")
    assert site.report("ET", "all")["20", "CREATE EXTERNAL 1", "*"] == ("KO", "*")
    assert_rows(site.table("ods_20"), EXPECTED_TABLES["ods_20"])


def test_listing_raises_on_file_names_spark_cannot_decode(site):
    with mock.patch.object(paths, "sees_all_names", return_value=False):
        assert list_landed_files(site.spark, site.environment, ["20"]).count() == 1
        with pytest.raises(RuntimeError, match="UTF-8"):
            list_landed_files(site.spark, site.environment, ["10"])


def test_completed_migration_is_not_rerun(site):
    write_texts(site.base, {"interfaces.csv": "10\n"})
    site.run("migrate")
    with (
        simulate_crash(migration, "organized_corpus", "before"),
        simulate_crash(migration, "validate_ods_from_files", "before"),
    ):
        site.run("migrate")
    assert_rows(site.table("ods_10_2"), EXPECTED_TABLES["ods_10_2"])


def test_ported_inserts_preserve_joins_and_grouping_in_ansi_mode(spark, site):
    site.run("organize")
    site.run("repair")
    spark.sql("CREATE DATABASE IF NOT EXISTS old")
    spark.sql(
        "CREATE OR REPLACE VIEW old.kinds AS SELECT 'H' AS code, id AS `date` FROM range(2)"
    )
    inserts = port_inserts(
        organized_corpus(spark, site.environment),
        ConversionTarget(None, "dev_raw", "dev_ods"),
    ).collect()
    inserts_by_table = {row.target_table: row for row in inserts}
    assert [inserts_by_table[name].status for name in EXPECTED_TABLES] == [
        "ported",
        "ported",
        "ported",
        "count_differs",
        "ported",
        "no_source",
    ]
    assert inserts_by_table["ods_10"].other_tables == ["old.kinds"]

    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    for name in ("ods_10", "ods_10_2", "ods_20"):
        run_insert(
            spark, inserts_by_table[name].sql_text, "20220103", "LATEST", "ES", DAY
        )
    loaded_rows = {
        name: bag(row[:2] for row in site.table(name).collect())
        for name in EXPECTED_TABLES
    }
    assert loaded_rows["ods_10"] == bag(BILLS * 2)
    assert loaded_rows["ods_10_2"] == bag(
        [("H/20220103", 400.0), ("D/20220103", 201.0)]
    )
    assert loaded_rows["ods_20"] == bag([("555", 60), ("556", None)])


@pytest.mark.parametrize(
    "options",
    [
        ["--env", "test"],
        ["--partitions", "newest"],
        ["--partitions", "20220230"],
        ["--single-date", "2022015"],
        ["--snapshot", "HISTORIC"],
        ["--snapshot", "OLD", "--single-date", "20220105"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["load-ods", "--root", "unused", *options])
    assert exc_info.value.code == 2


def test_builtin_job_runs_from_cli(spark, odd_dir, tmp_path):
    assert (
        cli.main(["job", "run_summary", odd_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 12
