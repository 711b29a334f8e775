"""Cast raw text to declared column types. Invalid values become null and never fail a load."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

_INTEGER = "[+-]?0*[0-9]{1,%d}"
_FIXED_POINT = "[+-]?[0-9]+(?:[.][0-9]+)?"
_FLOATING_POINT = _FIXED_POINT + "(?:[eE][+-]?[0-9]+)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted input format for each type. Spark's casts alone also accept "1e3" as a decimal and "2022" as a date,
# and they incur the cost of an exception for every rejected value.
TYPE_PATTERNS = {
    "tinyint": _INTEGER % 3,
    "smallint": _INTEGER % 5,
    "int": _INTEGER % 10,
    "integer": _INTEGER % 10,
    "bigint": _INTEGER % 19,
    "decimal": _FIXED_POINT,
    "float": _FLOATING_POINT,
    "double": _FLOATING_POINT,
    "boolean": "(?i:true|false)",
    "date": _DATE,
    "timestamp": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
MAX_PRECISION = 38
_MAX_LENGTH = 2**31 - 1
_DECLARATION = re.compile(
    r"([a-z]+)(?:\(([0-9]+)(?:,([0-9]+))?\))?", re.ASCII | re.IGNORECASE
)


@dataclass(frozen=True)
class ColumnType:
    """A declared type, such as ``varchar(16)`` or ``decimal(12,2)``."""

    name: str
    parameters: tuple[int, ...] = ()

    @classmethod
    def parse(cls, declaration: str | None) -> ColumnType | None:
        """Parse a type declaration (case-insensitive, no spaces). Return None if it is invalid or unsupported."""
        match = _DECLARATION.fullmatch(declaration or "")
        if not match:
            return None
        name = match[1].lower()
        parameters = tuple(int(number) for number in match.groups()[1:] if number)
        if name in ("varchar", "char"):
            valid = len(parameters) == 1 and parameters[0] >= 1
        elif name == "decimal" and parameters:
            valid = (
                1 <= parameters[0] <= MAX_PRECISION and parameters[-1] <= parameters[0]
            )
        else:
            valid = not parameters and (name == "string" or name in TYPE_PATTERNS)
        return cls(name, parameters) if valid else None

    @property
    def is_standard(self) -> bool:
        """Whether the type is allowed in a deployed spec. Other types are only imported from legacy scripts."""
        if self.name == "decimal":
            return len(self.parameters) == 2
        return self.name in ("string", "varchar", "int", "bigint", "date", "timestamp")

    @property
    def is_text(self) -> bool:
        return self.name not in TYPE_PATTERNS

    @property
    def max_length(self) -> int | None:
        return (
            min(self.parameters[0], _MAX_LENGTH)
            if self.is_text and self.parameters
            else None
        )

    @property
    def storage(self) -> str:
        """The Spark storage type. Text is truncated and stored as string because varchar rejects overlong values."""
        if self.is_text:
            return "string"
        if self.name == "timestamp":
            return "timestamp_ntz"
        return (
            f"{self.name}({','.join(map(str, self.parameters))})"
            if self.parameters
            else self.name
        )

    def convert(self, text: Column) -> Column:
        if self.is_text:
            return substring(text, 1, self.max_length) if self.max_length else text
        return when(
            text.rlike(rf"^ *{TYPE_PATTERNS[self.name]} *\z"),
            text.try_cast(self.storage),
        )


def cast_value(text: Column | str, declaration: str) -> Column:
    """Cast ``text`` to the declared type.

    Text types are truncated to their maximum length. Other types ignore leading and trailing spaces, round half away
    from zero, and return null for malformed, invalid or out-of-range values.
    """
    column_type = ColumnType.parse(declaration)
    if column_type is None:
        raise ValueError(f"unknown column type {declaration!r}")
    return column_type.convert(col(text) if isinstance(text, str) else text)


def cast_columns(declarations: dict[str, str]) -> list[Column]:
    """Cast each named column to its declared type."""
    return [
        cast_value(name, declaration).alias(name)
        for name, declaration in declarations.items()
    ]
