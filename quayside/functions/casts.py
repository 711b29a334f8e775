"""SQL rewrites that make the legacy engine's implicit, non-failing type coercions explicit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_repeat,
    concat,
    concat_ws,
    create_map,
    exists,
    format_string,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    when,
)

from quayside.functions.sqltext import (
    SPACE,
    keyword,
    once,
    rewrite_matches,
    mask_literals,
)
from quayside.functions.typed import TYPE_PATTERNS

# Functions that return a string, return a number for any input, require numeric input, or select one of their arguments.
_TEXT_FUNCTIONS = (
    *(
        "concat",
        "concat_ws",
        "initcap",
        "lower",
        "lpad",
        "ltrim",
        "md5",
        "regexp_extract",
        "regexp_replace",
    ),
    *(
        "replace",
        "reverse",
        "rpad",
        "rtrim",
        "string",
        "substr",
        "substring",
        "translate",
        "trim",
        "upper",
    ),
)
_COUNTING_FUNCTIONS = ("count", "instr", "length", "locate")
_NUMERIC_FUNCTIONS = (
    "abs",
    "avg",
    "ceil",
    "ceiling",
    "exp",
    "floor",
    "ln",
    "log10",
    "round",
    "sign",
    "sqrt",
    "sum",
)
_CONDITIONAL_FUNCTIONS = ("coalesce", "greatest", "if", "ifnull", "least", "nvl")
# Other keywords that can precede a parenthesis and never fail, regardless of the input value.
_SAFE_KEYWORDS = (
    *(
        "all",
        "and",
        "as",
        "between",
        "by",
        "char",
        "decimal",
        "dense_rank",
        "distinct",
        "else",
        "exists",
        "from",
    ),
    *(
        "having",
        "in",
        "join",
        "not",
        "on",
        "or",
        "over",
        "rank",
        "row_number",
        "select",
        "then",
        "try_cast",
        "union",
    ),
    *("using", "varchar", "when", "where"),
)

# Maximum nesting depths for parentheses and conditionals, respectively. Anything deeper is treated as unsafe.
_NESTING, _NESTED_CHOICES = 10, 2
_BALANCED_PARENS = reduce(
    lambda inner, _: rf"\((?:[^()]++|{inner})*+\)", range(_NESTING - 1), r"\([^()]*+\)"
)
# Appended to a conditional's first keyword to mark it as processed.
_PROCESSED_MARKER = "\x01"

_IDENTIFIER = r"(?:`\w++`|[A-Za-z_]\w*+)"
_FIELD = rf"(?<![\w.`])(?:{_IDENTIFIER}\.)?{_IDENTIFIER}(?![.(])"
_NUMBER = r"(?<![\w.])[0-9]++(?:\.[0-9]++)?(?!\w)"
_NOT_ZERO = r"[0.]*+[1-9]"
_COMPARISON = "(?:[<>!]=|<>|[<>=])"
# Avoid matching block comment delimiters as operators.
_DIVISION = r"(?:%|(?<!\*)/(?!\*))"
_ARITHMETIC = rf"(?:[-+]|(?<!/)\*(?!/)|{_DIVISION})"


def _call_pattern(*names: str) -> str:
    return f"{keyword(*names)}{SPACE}*+{_BALANCED_PARENS}"


_TEXT_CALL = _call_pattern(*_TEXT_FUNCTIONS)
# MIN(field), MAX(field) and (field) all preserve the field's type.
_WRAPPED_FIELD = rf"(?:{keyword('MIN', 'MAX')}{SPACE}*+|(?<![\w{_PROCESSED_MARKER}])(?<!\w ))\({SPACE}*+{_FIELD}{SPACE}*+\)"
_OPERAND = f"(?:{_TEXT_CALL}|{_WRAPPED_FIELD}|{_FIELD})"
_NUMERIC = rf"(?:{_NUMBER}|{keyword(*_COUNTING_FUNCTIONS, *_NUMERIC_FUNCTIONS)}\(|try_cast{_BALANCED_PARENS}(?<= AS double\)))"
_PREDICATE_OPERATOR = f"(?:{_COMPARISON}|(?:{keyword('NOT')}{SPACE}++)?(?:{keyword('BETWEEN')}|{keyword('IN')}{SPACE}*+[(]))"
_UNPROCESSED_CONDITIONAL = rf"(?:{keyword(*_CONDITIONAL_FUNCTIONS)}{SPACE}*+\(|{keyword('CASE')}(?!{_PROCESSED_MARKER}))"


def build_cast_sql(value: Column, declared_type: Column) -> Column:
    """Build SQL that casts ``value`` like :func:`quayside.functions.typed.cast_value`. The type must be lowercase."""
    type_patterns = create_map(
        *(lit(text) for pair in TYPE_PATTERNS.items() for text in pair)
    )
    pattern = try_element_at(type_patterns, regexp_extract(declared_type, "^[a-z]*", 0))
    length = regexp_extract(declared_type, r"^(?:var)?char\(([0-9]+)\)\z", 1)
    validated = format_string("regexp_substr(string(%s), '^ *%s *$')", value, pattern)
    source = when(isnull(pattern), value).otherwise(validated)
    truncated = format_string("substring(string(%s), 1, %s)", value, length)
    return when(length != "", truncated).otherwise(
        format_string("try_cast(%s AS %s)", source, declared_type)
    )


def _is_raw_field(field: Column, raw_fields: Column) -> Column:
    return array_contains(raw_fields, lower(regexp_extract(field, r"(\w++)`?\z", 1)))


def _is_text(value: Column, raw_fields: Column) -> Column:
    is_field = value.rlike(rf"^{SPACE}*+(?:{_WRAPPED_FIELD}|{_FIELD}){SPACE}*+\z")
    is_raw = is_field & _is_raw_field(regexp_replace(value, r"\W++\z", ""), raw_fields)
    return value.rlike(rf"^{SPACE}*+(?:{_TEXT_CALL}|'[^']*+'){SPACE}*+\z") | is_raw


def _coerce_branches_to_text(masked_sql: Column, raw_fields: Column) -> Column:
    """Cast all branches of a conditional to string if any is one, as the legacy engine did; Spark would parse it."""
    plain_parens = reduce(
        lambda inner, _: rf"\((?:(?!{_UNPROCESSED_CONDITIONAL})(?:\w++|[^\w()]++)|{inner})*+\)",
        range(_NESTING),
        "(?!)",
    )
    innermost_call = f"{keyword(*_CONDITIONAL_FUNCTIONS)}{SPACE}*+{plain_parens}"
    end = f"{keyword('END')}(?!{_PROCESSED_MARKER})"
    innermost_case = rf"{keyword('CASE')}(?!{_PROCESSED_MARKER})(?:(?!{_UNPROCESSED_CONDITIONAL}|{end})(?:\w++|\W++))*+{end}"
    case_keyword = keyword("WHEN", "THEN", "ELSE", "END")
    # Each part is a leading token, such as "if(", "," or "THEN", followed by its expression.
    call_part = rf"(?:^\w++{SPACE}*+\(|[,)])(?:[^,()]++|{_BALANCED_PARENS})*+"
    case_part = rf"\w++(?:(?!{case_keyword})\w++|[^\w()]++|{_BALANCED_PARENS})*+"
    token_and_expr = (
        rf"(?s)^({keyword('CASE')}|{case_keyword}|[,)]|\w++{SPACE}*+\()(.*)"
    )

    def is_branch(part: Column) -> Column:
        return ~part.rlike(rf"^(?:{keyword('IF', 'CASE', 'WHEN', 'END')}|\))")

    def cast_branch_to_string(part: Column) -> Column:
        return when(
            is_branch(part), regexp_replace(part, token_and_expr, "$1 string($2) ")
        ).otherwise(part)

    def build_conditional(parts: Column) -> Column:
        has_text = exists(
            parts,
            lambda part: is_branch(part)
            & _is_text(regexp_extract(part, token_and_expr, 2), raw_fields),
        )
        conditional = array_join(
            when(has_text, transform(parts, cast_branch_to_string)).otherwise(parts), ""
        )
        marked = regexp_replace(
            conditional, rf"^\w++|{keyword('END')}\z", f"$0{_PROCESSED_MARKER}"
        )
        return concat(when(has_text, "string(").otherwise("("), marked, lit(")"))

    def rewrite_conditional(conditional: Column) -> Column:
        part_pattern = when(
            conditional.rlike(f"^{keyword('CASE')}"), case_part
        ).otherwise(call_part)
        return once(regexp_extract_all(conditional, part_pattern, 0), build_conditional)

    def rewrite_innermost(sql: Column, _: Column) -> Column:
        return rewrite_matches(
            sql, f"{innermost_call}|{innermost_case}", rewrite_conditional
        )

    return aggregate(
        array_repeat(lit(0), _NESTED_CHOICES), masked_sql, rewrite_innermost
    )


def coerce_text_to_double(masked_sql: Column, raw_fields: Column) -> Column:
    """Cast strings in numeric operations or comparisons to double (null if invalid), as the legacy engine did."""
    padding = f"{SPACE}{{0,40}}"
    number_end = r"(?:(?<![\w.])[0-9.]{1,20}| AS double\))"
    after_comparison = (
        f"(?<=[<>=]{padding})(?<={number_end}{padding}[<>=!]{{1,2}}{padding})"
    )
    after_operator = f"(?:(?<={_ARITHMETIC}{padding})|{after_comparison})"
    before_operator = (
        f"(?={SPACE}*+(?:{_ARITHMETIC}|{_PREDICATE_OPERATOR}{SPACE}*+-?{_NUMERIC}))"
    )
    in_function = rf"(?<={keyword(*_NUMERIC_FUNCTIONS)} ?\({padding}(?i:DISTINCT )?)"
    pattern = f"(?={_OPERAND})(?:(?:{after_operator}|{in_function}){_OPERAND}|{_OPERAND}{before_operator})"

    def cast_to_double(operand: Column) -> Column:
        return when(
            _is_text(operand, raw_fields),
            concat(lit("try_cast("), operand, lit(" AS double)")),
        )

    # Later passes handle operands nested in, or compared with, those cast by an earlier pass.
    return aggregate(
        array_repeat(lit(0), 3),
        masked_sql,
        lambda sql, _: rewrite_matches(sql, pattern, cast_to_double),
    )


def _apply_lenient_rewrites(masked_sql: Column, raw_fields: Column) -> Column:
    try_cast_sql = regexp_replace(
        masked_sql, rf"{keyword('CAST')}(?={SPACE}*+\()", "try_cast"
    )
    coerced_sql = coerce_text_to_double(
        _coerce_branches_to_text(try_cast_sql, raw_fields), raw_fields
    )
    call = rf"\w*+{_BALANCED_PARENS}(?:{SPACE}*+{_call_pattern('OVER')})?"
    divisor = f"({_DIVISION}{SPACE}*+)(?!{_NOT_ZERO})(-?(?:{call}|{_FIELD}|{_NUMBER}))"
    return regexp_replace(coerced_sql, divisor, f"$1nullif{_PROCESSED_MARKER}($2, 0)")


def with_lenient_casts(masked_sql: Column, raw_fields: Column) -> Column:
    """Rewrite SQL so invalid values and division by zero yield null under strict typing, as in the legacy engine.

    Covers explicit casts, strings used as numbers, and conditionals that mix strings with other types. A value counts
    as a string if it comes from ``raw_fields`` or a string function; column types in other tables are unknown.
    """
    return replace(
        _apply_lenient_rewrites(masked_sql, raw_fields), lit(_PROCESSED_MARKER)
    )


def may_fail_strict_typing(masked_sql: Column, raw_fields: Column) -> Column:
    """Return whether the statement contains a construct that :func:`with_lenient_casts` can't guarantee is safe."""
    known_keyword = keyword(
        *_TEXT_FUNCTIONS,
        *_COUNTING_FUNCTIONS,
        *_NUMERIC_FUNCTIONS,
        *_SAFE_KEYWORDS,
        "min",
        "max",
    )
    argument = f"(?:[^,()]++|{_BALANCED_PARENS})*+"
    int_arg_function = keyword("substr", "substring", "lpad", "rpad")
    numeric_call = _call_pattern(*_COUNTING_FUNCTIONS, *_NUMERIC_FUNCTIONS, "try_cast")
    unsafe_patterns = (
        rf"(?<!\w)(?!{known_keyword})\w++{SPACE}*+\(",
        _UNPROCESSED_CONDITIONAL,
        rf"{_DIVISION}{SPACE}*+(?!nullif{_PROCESSED_MARKER}|{_NOT_ZERO})|{keyword('DIV')}|\[",
        rf"{keyword(*_TEXT_FUNCTIONS)}{SPACE}*+(?!{_BALANCED_PARENS})\(",
        rf"{int_arg_function}\({argument}(?:,{argument})?,{SPACE}*+(?!{_NUMERIC})[`A-Za-z_]",
        f"{numeric_call}{SPACE}*+{_COMPARISON}{SPACE}*+(?:{_OPERAND}|')",
        rf"{_OPERAND}{SPACE}*+{_COMPARISON}{SPACE}*+(?:try_cast)?\(",
    )
    return regexp_replace(
        _apply_lenient_rewrites(masked_sql, raw_fields), "'[^']*+'", "''"
    ).rlike("|".join(unsafe_patterns))


def with_lenient_join_keys(masked_sql: Column, raw_fields: Column) -> Column:
    """Compare a raw join key with another table's column as numbers if that column is numeric, otherwise as strings.

    The other table's schema is unknown here. Spark resolves ``typeof`` at planning time, so equi-joins are preserved.
    """
    qualified_column = rf"(?<![\w.`]){_IDENTIFIER}\.{_IDENTIFIER}(?![.(])"

    def coerce_join_keys(match: Column) -> Column:
        operands = regexp_extract(match, qualified_column, 0), regexp_extract(
            match, rf"{qualified_column}\z", 0
        )
        is_numeric = format_string(
            "typeof(%s) || typeof(%s) RLIKE 'int|decimal|float|double'", *operands
        )
        key_template = "if(%1$s, string(try_cast(%2$s AS decimal(38,9))), string(%2$s))"
        join_keys = (
            format_string(key_template, is_numeric, operand) for operand in operands
        )
        return when(
            _is_raw_field(operands[0], raw_fields)
            | _is_raw_field(operands[1], raw_fields),
            mask_literals(concat_ws(" = ", *join_keys)),
        )

    return rewrite_matches(
        masked_sql,
        f"{qualified_column}{SPACE}*+={SPACE}*+{qualified_column}",
        coerce_join_keys,
    )
