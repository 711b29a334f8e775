"""Test ported INSERTs in Spark's ANSI mode on raw text that would fail a plain cast."""

import pytest

from quayside.functions.dates import DATE_KEYS
from quayside.operators.scripts import deployment
from quayside.operators.scripts.conversion import ConversionTarget
from quayside.operators.scripts.corpus import Corpus
from quayside.operators.scripts.mapping import map_scripts_to_interfaces
from quayside.operators.scripts.porting import port_inserts
from quayside.plans.scripts import run_insert
from quayside.queries.scripts import port_inserts_to_strict_sql
from quayside.sources import catalog
from quayside.sources.ods import OdsTable
from quayside.sources.specs import filter_valid_specs
from quayside.sources.tables import read_table
from quayside.workspace import create_local_df, run_concurrently, make_unique_name
from tests.helpers import assert_rows

VIEWS = {
    "et_1 (code, amount, dat_exec_year, dat_exec_month, dat_exec_day)": """
        ('007', '1.5', '2022', '01', '03'), ('007', '2.5', '2022', '01', '03'),
        ('x', 'n/a', '2022', '01', '03'), ('8', '9', '2022', '01', '04'),
        ('7', '1.5', '2022', '01', '05'), ('7', 'n/a', '2022', '01', '05'), ('8', '0', '2022', '01', '05')
    """,
    "numbered (id, `date`)": "(7L, '20220103'), (9L, '20220104')",
    "named (id)": "('7'), ('x')",
}

# Legacy query text after the period column, mapped to the expected rows.
QUERIES = {
    "s.code, j.id, `date` from old.t_source s join numbered j on j.id = s.code": [
        ("007", 7.0)
    ]
    * 2,
    "code, amount, `date` from old.t_source join named on t_source.code=named.id": [
        ("x", None)
    ],
    "code, sum(2 * amount), `date` from old.t_source where `date` = '${run_date}' group by code": [
        ("007", 8.0),
        ("x", None),
    ],
    "encrypt(code), cast(amount as double), `date` FROM\nOLD.T_SOURCE where 2 < amount or code = 'x'": [
        ("007", 2.5),
        ("x", None),
    ],
    "code, amount, `date` from old.t_source where amount between 1 and 2 and code in (7, 8)": [
        ("007", 1.5)
    ],
    "code, amount, `date` from old.t_source where code = 'x' union all select 0, id, id, `date` from numbered": [
        ("x", None),
        ("7", 7.0),
    ],
}

# Expressions mapped to their expected values. The input amounts are 1.5 and n/a for code 7, and 0 for code 8.
EXPRESSIONS = {
    "sum(amount), `date` from old.t_source group by code": [1.5, 0.0],
    "round(amount,1), `date` from old.t_source": [1.5, None, 0.0],
    "coalesce(amount,0), `date` from old.t_source": [1.5, None, 0.0],
    "amount, `date` from old.t_source where trim(amount) > 1": [1.5],
    "if(code='7', amount, 0), `date` from old.t_source": [1.5, None, 0.0],
    "15 / amount, `date` from old.t_source": [10.0, None, None],
    "3 % (amount) + length(code) / (code - 7), `date` from old.t_source": [
        None,
        None,
        None,
    ],
    "avg(nvl(if(code = 7, trim(amount), 2), 0)), `date` from old.t_source group by code": [
        1.5,
        2.0,
    ],
    "case when code > 7 then 4 else amount end * 2, `date` from old.t_source": [
        3.0,
        None,
        8.0,
    ],
    "/* a share */ amount / sum(amount) over (), `date` from old.t_source": [
        1.0,
        None,
        0.0,
    ],
    "max(amount) - 1, `date` from old.t_source where amount < code * 2 group by code": [
        0.5,
        -1.0,
    ],
}
AMBIGUOUS_EXPRESSIONS = [
    "datediff(amount, code), `date` from old.t_source",
    "substr(code, amount), `date` from old.t_source",
    "nvl(nvl(nvl(amount, 0), 1), 2), `date` from old.t_source",
    "1 / (1 / amount), `date` from old.t_source",
]
ALL_QUERIES = [
    *QUERIES,
    *(f"code, {suffix}" for suffix in (*EXPRESSIONS, *AMBIGUOUS_EXPRESSIONS)),
]


@pytest.fixture(scope="module")
def ported(spark):
    """Yield the target database name and a mapping from each query to its ported INSERT."""
    for view, rows in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS VALUES {rows}")
    ddl_statements = ["CREATE TABLE old.t_source (code string, amount string)"]
    ddl_statements += [
        "CREATE TABLE old.t (periodid int, code varchar(3), amount double)"
    ] * len(ALL_QUERIES)
    insert_prefix = (
        "INSERT INTO TABLE old.t PARTITION (`date`) select substr(`date`, 1, 6)"
    )
    inserts = [f"{insert_prefix}, {query}" for query in ALL_QUERIES]
    scripts = [
        ("1", "t_ddl", ";".join(ddl_statements)),
        ("1", "t_ins", ";".join(inserts)),
    ]
    corpus = Corpus.of(
        create_local_df(
            spark, scripts, "interface string, file_name string, body string"
        )
    )
    database = make_unique_name("ported")
    spark.sql(f"CREATE DATABASE {database}")
    results = (
        port_inserts(corpus, ConversionTarget(ods_database=database))
        .sort("insert_no")
        .collect()
    )
    yield database, dict(zip(ALL_QUERIES, results, strict=True))
    for view in VIEWS:
        spark.catalog.dropTempView(view.split()[0])


def run_ported_query(spark, ported, query, exec_date):
    database, inserts = ported
    table = f"{database}.{inserts[query].target_table}"
    spark.sql(
        f"CREATE TABLE {table} (code varchar(3), amount double, insert_date varchar(12)) USING parquet "
        "PARTITIONED BY (snapshot string, exec_date string, country string)"
    )
    assert inserts[query].status == "ported", inserts[query].sql_text
    run_insert(spark, inserts[query].sql_text, exec_date, "LATEST", "ES", "2022-02-01")
    return spark.table(table)


@pytest.mark.parametrize("query", QUERIES, ids=range(len(QUERIES)))
def test_ported_insert_matches_legacy_output(spark, ported, query):
    expected = [
        (*row, "2022-02-01", "LATEST", "20220103", "ES") for row in QUERIES[query]
    ]
    assert_rows(run_ported_query(spark, ported, query, "20220103"), expected)


@pytest.mark.parametrize("rest", EXPRESSIONS, ids=range(len(EXPRESSIONS)))
def test_ported_expression_handles_invalid_values_and_division_by_zero(
    spark, ported, rest
):
    assert_rows(
        run_ported_query(spark, ported, f"code, {rest}", "20220105").select("amount"),
        zip(EXPRESSIONS[rest]),
    )


def test_ambiguous_expressions_are_flagged_for_review(ported):
    assert [
        ported[1][f"code, {suffix}"].status for suffix in AMBIGUOUS_EXPRESSIONS
    ] == ["needs_review"] * len(AMBIGUOUS_EXPRESSIONS)


def test_sample_inserts_without_other_tables_handle_invalid_values(
    spark, sample_dir, environment
):
    inserts = port_inserts_to_strict_sql(spark, sample_dir)
    inserts = inserts.where("status = 'ported' AND size(other_tables) = 0").collect()
    scripts_df = map_scripts_to_interfaces(
        *(
            read_table(spark, sample_dir, name)
            for name in ("mapping_sheet", "script_files")
        )
    )
    corpus = (
        Corpus.of(scripts_df).only({insert.interface for insert in inserts}).stored()
    )
    session = spark.newSession()
    raw_specs = deployment.raw_specs(corpus)
    catalog.ensure_databases(session, environment)
    session.catalog.setCurrentDatabase(environment.ods_database)
    for raw_spec in filter_valid_specs(raw_specs):
        rows = [
            (*[value] * len(raw_spec.field_names), "2022", "01", "03")
            for value in ("1.5", "n/a", "0", "")
        ]
        schema = ", ".join(
            f"`{name}` string" for name in (*raw_spec.field_names, *DATE_KEYS)
        )
        create_local_df(session, rows, schema).createTempView(raw_spec.table_name)
    ods_specs = {
        spec.table_name: spec for spec in deployment.ods_specs(corpus, raw_specs)
    }

    def load_target_table(insert):
        OdsTable.for_spec(session, environment, ods_specs[insert.target_table])
        run_insert(session, insert.sql_text, "20220103", "LATEST", "ES", "2022-02-01")

    assert len(run_concurrently(session, load_target_table, inserts)) > 60
