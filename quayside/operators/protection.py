"""HMAC tokenization of the columns the legacy load encrypted, so tables stay joinable without exposing plaintext."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, inline

from quayside.functions.dates import exec_date
from quayside.functions.text import is_blank, quote_name
from quayside.operators.fields import TABLE, kept_columns, filter_loadable_lines
from quayside.operators.skew import broadcast_if_small
from quayside.sources.specs import OdsColumn, OdsSpec, loadable

# The block size of SHA-256 in bytes, and the inner and outer pads of HMAC.
_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def build_hmac_sql(value_sql: str, secret_key: bytes) -> str:
    """Build SQL for the hex-encoded HMAC-SHA-256 of the expression ``value_sql``. Blank values yield null.

    The key is embedded in the query plan as a literal, so plans and event logs must also be treated as secrets.
    """
    if not secret_key:
        raise ValueError("tokens need a secret key")
    padded_key = (
        hashlib.sha256(secret_key).digest()
        if len(secret_key) > _BLOCK_BYTES
        else secret_key
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in _HMAC_PADS
    )
    return f"if(trim({value_sql}) != '', sha2(X'{outer_key}' || unhex(sha2(X'{inner_key}' || binary({value_sql}), 256)), 256), NULL)"


def filter_encrypted_specs(specs: Sequence[OdsSpec]) -> list[OdsSpec]:
    return [
        spec
        for spec in loadable(specs)
        if any(column.was_encrypted for column in spec.kept_columns)
    ]


def build_tokenized_spec(spec: OdsSpec, secret_key: bytes) -> OdsSpec:
    """Return a copy of ``spec`` that tokenizes the raw value of each formerly encrypted column."""

    def tokenize_column(column: OdsColumn) -> OdsColumn:
        value_sql = (
            f"string({column.expression})"
            if column.expression
            else quote_name(column.name)
        )
        return replace(
            column,
            declared_type="string",
            expression=build_hmac_sql(value_sql, secret_key),
        )

    return replace(
        spec,
        columns=tuple(
            tokenize_column(column) if column.was_encrypted else column
            for column in spec.columns
        ),
    )


def compute_line_tokens(
    lines_df: DataFrame, specs: Sequence[OdsSpec], secret_key: bytes
) -> DataFrame:
    """Compute a ``token`` per loadable line and formerly encrypted column, in one scan without a shuffle."""
    column_names_df = broadcast_if_small(
        kept_columns(lines_df.sparkSession, specs).select("column_id", "column_name")
    )
    encrypted_columns = inline(
        F.filter("columns", lambda column: column["was_encrypted"])
    )
    values_df = filter_loadable_lines(lines_df, specs).select(
        *TABLE, "file_id", "line_no", exec_date(), "pieces", encrypted_columns
    )
    values_df = values_df.join(column_names_df, "column_id").withColumn(
        "value", get("pieces", "index")
    )
    token_columns = is_blank("value").alias("is_blank"), expr(
        build_hmac_sql("value", secret_key)
    ).alias("token")
    return values_df.select(
        *TABLE, "file_id", "line_no", "column_name", "exec_date", *token_columns
    )
