"""Test raw tables on real files: the shared reader for counts, loads and scripts; file formats; many partitions."""

import hmac
import random
import re
from dataclasses import replace
from datetime import date

import pytest
from quayside.functions.delimited import split_fields
from quayside.operators.protection import build_tokenized_spec
from quayside.operators.scripts.conversion import SOURCE_PARTITION
from quayside.operators.scripts.deployment import DeployedSpec
from quayside.operators.selection import DateSelection
from quayside.plans.ods_load import OdsRun
from quayside.sources import catalog
from quayside.sources.lists import RunLists
from quayside.sources.ods import OdsTable
from quayside.sources.specs import OdsColumn, OdsSpec, RawSpec
from quayside.workspace import create_local_df
from tests.expected.data import folder
from tests.helpers import assert_rows, local_path, split_quoted_fields, write_texts

RAW_SPEC = RawSpec("1", 1, ";", 2, ("code", "amount"))
COLUMNS = (OdsColumn("code", "string"), OdsColumn("amount", "decimal(4,1)"))
DECLARED_SPEC = OdsSpec("1", 1, COLUMNS, RAW_SPEC)
SCRIPTED_SPEC = DeployedSpec(
    "1",
    2,
    COLUMNS,
    None,
    query=f"SELECT code, amount FROM et_1 WHERE {SOURCE_PARTITION}",
    warehouse_tables=("et_1",),
)
HEADER = "report\r\ncode;amount\r\n"


@pytest.fixture
def run(environment):
    return OdsRun(environment, RunLists(run=frozenset("1")), DateSelection("all"))


def write_landing_files(ods_run, contents_by_path):
    write_texts(local_path(ods_run.environment.root), contents_by_path)


def stored(spark, ods_run, spec):
    return OdsTable.for_spec(spark, ods_run.environment, spec).read()


@pytest.mark.parametrize("delimiter", [",", "|"])
def test_split_fields_handles_quoted_fields(spark, delimiter):
    rng = random.Random(0)
    lines = {
        "".join(rng.choices('""",,|a \\', k=rng.randrange(10))) for _ in range(3000)
    }
    lines.add('"' + 'a""' * 9000 + '"')
    result_df = create_local_df(spark, zip(lines), "line string").select(
        "line", split_fields("line", delimiter, '"')
    )
    assert_rows(
        result_df,
        [(line, list(split_quoted_fields(line, delimiter))) for line in lines],
    )


CSV_SERDE_CLAUSE = "ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.OpenCSVSerde'"
# Format clauses mapped to their (delimiter, quote) pair, or to the unsupported part of the clause.
FORMATS = {
    CSV_SERDE_CLAUSE: (",", '"'),
    CSV_SERDE_CLAUSE
    + r" WITH SERDEPROPERTIES ('separatorChar' = ';', 'quoteChar' = '~') STORED AS TEXTFILE": (
        ";",
        "~",
    ),
    CSV_SERDE_CLAUSE
    + r' WITH SERDEPROPERTIES ("separatorChar" = "\t", "quoteChar" = "\"")': (
        "\t",
        '"',
    ),
    r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '|' LINES TERMINATED BY '\n' TBLPROPERTIES ('owner'='x')": (
        "|",
        None,
    ),
    "TBLPROPERTIES ('skip.footer.line.count'='0', 'serialization.encoding'='UTF-8')": (
        "\x01",
        None,
    ),
    CSV_SERDE_CLAUSE
    + " WITH SERDEPROPERTIES ('escapeChar' = '!')": "'escapeChar' = '!'",
    "ROW FORMAT SERDE 'some.RegexSerDe'": "SERDE 'some.RegexSerDe'",
    "ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' ESCAPED BY '!'": "ESCAPED BY '!'",
    "STORED AS SEQUENCEFILE": "STORED AS SEQUENCEFILE",
    "TBLPROPERTIES ('skip.header.line.count'='1', 'skip.footer.line.count'='1')": "'skip.footer.line.count'='1'",
    "TBLPROPERTIES ('serialization.encoding'='ISO-8859-1')": "'serialization.encoding'='ISO-8859-1'",
}
