"""Test SQL parsing with column expressions against a character-by-character reference parser."""

import random

from pyspark.sql.functions import col, transform

from quayside.functions import clauses
from quayside.functions.sqltext import mask_literals, split_statements, unseal
from quayside.operators.scripts.conversion import get_non_date_conditions
from quayside.workspace import create_local_df
from tests.expected import sql
from tests.odd_data import SQL_TOKENS


def parse_with_spark(spark, texts):
    masked_col = "sealed"
    masked_df = create_local_df(spark, zip(texts), "text string").withColumn(
        masked_col, mask_literals("text")
    )
    return masked_df.select(
        unseal(masked_col),
        split_statements("text"),
        clauses.declared_columns(masked_col),
        transform(clauses.items_after_period(masked_col), unseal),
        transform(get_non_date_conditions(masked_col), unseal),
        transform(clauses.encrypted_arguments(masked_col), unseal),
        unseal(clauses.strip_encrypt_calls(col(masked_col))),
        clauses.target_table(masked_col),
        clauses.source_tables(masked_col),
    ).collect()


def parse_with_reference(text):
    return (
        text,
        sql.statements(text),
        [(column.name, column.type) for column in sql.parse_declared_columns(text)],
        sql.items_after_period(text),
        sql.conditions(text),
        sql.extract_encrypt_arguments(text),
        sql.without_encrypt(text),
        sql.target(text),
        sql.sources(text),
    )


def assert_parsers_agree(spark, texts):
    for text, row in zip(texts, parse_with_spark(spark, texts), strict=True):
        assert tuple(row) == parse_with_reference(text)


def test_parsers_agree_on_random_fragments(spark):
    # Generate deliberately malformed SQL. As in any statement, an unterminated quote has no trailing whitespace.
    rng = random.Random(1)
    tokens = [token for token in SQL_TOKENS if not token.startswith("--")] + [" table "]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(40))) + rng.choice(["", "'open ("])
        for _ in range(3000)
    ]
    assert_parsers_agree(spark, texts)


def test_nesting_has_no_depth_limit(spark):
    assert_parsers_agree(
        spark, [f"select encrypt({'f(1, ' * 300}a{')' * 300}) as a, b from t"]
    )


def test_long_statements_are_not_truncated(spark):
    columns = ",\n".join(
        f"c{i} decimal(12, 2) COMMENT 'net; (in cents)'" for i in range(3000)
    )
    assert_parsers_agree(
        spark,
        [f"CREATE TABLE t ({columns})", f"select '{'x' * 300_000}', encrypt(z) from t"],
    )


def test_split_ignores_quotes_in_comments_and_comment_markers_in_literals(spark):
    body = "-- don't; stop\nA ';--' B -- gone; too\r\nC;;\n\t; D 'open; "
    statements = (
        create_local_df(spark, [(body,), (None,)], "body string")
        .select(split_statements("body"))
        .collect()
    )
    assert statements == [(["A ';--' B \nC", "D 'open;"],), ([],)]
