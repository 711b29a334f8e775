"""Test casting raw text to typed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions.dates import parse_date, is_real_date
from quayside.functions.text import quote_text
from quayside.functions.typed import ColumnType, cast_value
from quayside.workspace import create_local_df
from tests.expected.data import real_day, typed
from tests.odd_data import NUMBERS, TEXTS, TIMES

TYPES = [
    "string",
    "varchar(3)",
    "int",
    "bigint",
    "decimal(5,2)",
    "decimal(38,0)",
    "decimal(38,38)",
    "date",
    "timestamp",
]
NEARLY_VALID = st.one_of(
    st.from_regex(r" ?[+-]?[0-9]{1,40}(\.[0-9]{0,45})? ?", fullmatch=True),
    st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9]( [0-2][0-9]:[0-6][0-9]:[0-6][0-9])?",
        fullmatch=True,
    ),
    st.text(max_size=6),
)


def converted(spark, texts, expressions):
    return [
        tuple(row)
        for row in create_local_df(spark, zip(texts), "text string")
        .select(*expressions)
        .collect()
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(NEARLY_VALID, min_size=20, max_size=40))
def test_cast_matches_exact_arithmetic(spark, texts):
    texts = [*texts, *NUMBERS, *TIMES, *TEXTS, None]
    expected = [tuple(typed(text, data_type) for data_type in TYPES) for text in texts]
    assert (
        converted(spark, texts, [cast_value("text", data_type) for data_type in TYPES])
        == expected
    )


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("12.7", "int", None),
        (" -12 ", "INT", -12),
        ("3.455", "decimal(10,2)", Decimal("3.46")),
        ("-999.995", "decimal(5,2)", None),
        ("2020-02-29", "date", date(2020, 2, 29)),
        ("2022-03-27 02:30:00", "timestamp", datetime(2022, 3, 27, 2, 30)),
        (" año😀x", "varchar(5)", " año😀"),
        ("1.5e3", "double", 1500.0),
        ("TRUE", "boolean", True),
        ("y", "boolean", None),
    ],
)
def test_casts_known_values(spark, text, kind, value):
    assert converted(spark, [text], [cast_value("text", kind)]) == [(value,)]


@pytest.mark.parametrize(
    "kind",
    [
        "number(6)",
        "varchar",
        "varchar(0)",
        "decimal(39,2)",
        "decimal(2,3)",
        "int(4)",
        None,
    ],
)
def test_unknown_types_are_rejected(kind):
    assert ColumnType.parse(kind) is None


def test_date_parsing_and_validation_match_reference(spark):
    texts = [
        "20200229",
        "20210229",
        "00000101",
        "00010101",
        "2022011",
        "202201011",
        "2022010 ",
        "+0220101",
        "２０２２０１０１",
    ]
    assert converted(spark, texts, [parse_date("text")]) == [
        (real_day(text),) for text in texts
    ]
    assert list(map(is_real_date, texts)) == [
        real_day(text) is not None for text in texts
    ]


@pytest.mark.parametrize("text", ["it's", "a\\tb", "${env:HOME}", "\x01\n", "😀", ""])
def test_text_round_trips_as_sql_literal(spark, text):
    assert spark.sql(f"SELECT {quote_text(text)}").first()[0] == text
