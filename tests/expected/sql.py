"""Character-level parsing helpers for legacy SQL."""

import re
from types import SimpleNamespace

from tests.expected.data import lower

WHITESPACE = " \t\r\n"
WORD_PATTERN = re.compile("[A-Za-z0-9_]+")


def statements(body):
    segments = [""]
    in_quotes = False
    in_comment = False
    for index, char in enumerate(body or ""):
        in_comment = char != "\n" and (
            in_comment or (not in_quotes and body.startswith("--", index))
        )
        if in_comment:
            continue
        in_quotes ^= char == "'"
        if char == ";" and not in_quotes:
            segments.append("")
        else:
            segments[-1] += char
    return [
        segment.strip(WHITESPACE) for segment in segments if segment.strip(WHITESPACE)
    ]


def mask_quoted(text):
    """Replace every character inside a single-quoted literal with a single quote."""
    return "'".join(
        "'" * len(segment) if index % 2 else segment
        for index, segment in enumerate(text.split("'"))
    )


def mask_nested(text):
    """Mask both single-quoted literals and parenthesized expressions."""
    depth, result = 0, ""
    for char in mask_quoted(text):
        depth += char == "("
        result += "'" if depth else char
        depth -= char == ")" and depth > 0
    return result


def words(text):
    return list(WORD_PATTERN.finditer(mask_quoted(text)))


def find_keywords(masked_sql, *keywords):
    return [
        token
        for token in WORD_PATTERN.finditer(masked_sql)
        if token[0].upper() in keywords
    ]


def find_phrase_end(text, *keywords):
    """Return the end offset of the first whitespace-separated occurrence of the keyword sequence, or None."""
    tokens = words(text)
    for start in range(len(tokens) - len(keywords) + 1):
        window = tokens[start : start + len(keywords)]
        separators = [
            text[left.end() : right.start()] for left, right in zip(window, window[1:])
        ]
        if tuple(token[0].upper() for token in window) == keywords and not "".join(
            separators
        ).strip(WHITESPACE):
            return window[-1].end()
    return None


def find_closing_paren(masked_sql, open_index):
    depth = 0
    for index in range(open_index, len(masked_sql)):
        depth += (masked_sql[index] == "(") - (masked_sql[index] == ")")
        if not depth:
            return index
    return None


def split_at_separators(text, start, end, separator_spans):
    bounds = [
        start,
        *(
            offset
            for span in separator_spans
            if start <= span[0] < end
            for offset in span
        ),
        end,
    ]
    items = (
        text[item_start:item_end].strip(WHITESPACE)
        for item_start, item_end in zip(bounds[::2], bounds[1::2])
    )
    return [item for item in items if item]


def find_top_level_commas(text):
    return [
        (index, index + 1)
        for index, char in enumerate(mask_nested(text))
        if char == ","
    ]


def parse_declared_columns(create_sql):
    open_index = mask_quoted(create_sql).find("(")
    close_index = (
        find_closing_paren(mask_quoted(create_sql), open_index)
        if open_index >= 0
        else None
    )
    body = create_sql[open_index + 1 : close_index] if close_index else ""
    columns = []
    for definition in split_at_separators(
        body, 0, len(body), find_top_level_commas(body)
    ):
        name = re.match(f"[^{WHITESPACE}]*", definition)[0]
        comment_offsets = [
            token.start()
            for token in find_keywords(mask_quoted(definition), "COMMENT")
            if token.start() >= len(name)
        ]
        data_type = definition[len(name) : min(comment_offsets, default=None)]
        columns.append(
            SimpleNamespace(
                name=name.replace("`", ""),
                type=re.sub(f"[{WHITESPACE}]", "", data_type),
            )
        )
    return columns


def ods_columns(create_sql):
    return [
        column
        for column in parse_declared_columns(create_sql)
        if lower(column.name) != "periodid"
    ]


def field_delimiter(create_sql):
    end = find_phrase_end(create_sql, "FIELDS", "TERMINATED", "BY")
    remainder = create_sql[end:].lstrip(WHITESPACE) if end else ""
    return remainder.split("'")[1] if remainder.startswith("'") else None


def header_lines(create_sql):
    match = re.search(
        rf"'skip\.header\.line\.count'[{WHITESPACE}]*=[{WHITESPACE}]*'([0-9]{{1,9}})'",
        create_sql,
    )
    return int(match[1]) if match else 0


def storage_format(create_sql):
    end = find_phrase_end(create_sql, "STORED", "AS")
    token = end and WORD_PATTERN.match(create_sql[end:].lstrip(WHITESPACE))
    return token[0].upper() if token else None


def select_items(insert_sql):
    select_tokens = find_keywords(mask_quoted(insert_sql), "SELECT")
    if not select_tokens:
        return []
    start = select_tokens[0].end()
    end_offsets = [
        token.start()
        for token in find_keywords(mask_nested(insert_sql), "FROM")
        if token.start() >= start
    ]
    return split_at_separators(
        insert_sql,
        start,
        min(end_offsets, default=len(insert_sql)),
        find_top_level_commas(insert_sql),
    )


def items_after_period(insert_sql):
    first_keyword = find_keywords(mask_quoted(insert_sql), "PARTITION", "SELECT")[:1]
    return select_items(insert_sql)[
        bool(first_keyword and first_keyword[0][0].upper() == "PARTITION") :
    ]


def column_items(insert_sql):
    return [expr for expr in items_after_period(insert_sql) if lower(expr) != "`date`"]


def conditions(insert_sql):
    masked_sql = mask_nested(insert_sql)
    where_tokens = find_keywords(masked_sql, "WHERE")
    if not where_tokens:
        return []
    start = where_tokens[0].end()
    end_offsets = [
        token.start()
        for token in find_keywords(masked_sql, "GROUP", "ORDER", "UNION", "LIMIT")
        if token.start() >= start
    ]
    predicates = split_at_separators(
        insert_sql,
        start,
        min(end_offsets, default=len(insert_sql)),
        [token.span() for token in find_keywords(masked_sql, "AND")],
    )
    return [predicate for predicate in predicates if "`date`" not in lower(predicate)]


def find_table_after(text, token):
    match = re.match(f"[{WHITESPACE}]+([A-Za-z0-9_.]+)", text[token.end() :])
    return match and match[1].lower()


def target(insert_sql):
    table_tokens = find_keywords(mask_quoted(insert_sql), "TABLE")
    return find_table_after(insert_sql, table_tokens[0]) if table_tokens else None


def sources(insert_sql):
    return sorted(
        {
            find_table_after(insert_sql, token)
            for token in find_keywords(mask_quoted(insert_sql), "FROM", "JOIN")
        }
        - {None}
    )


def extract_encrypt_arguments(text):
    masked_sql = mask_quoted(text)
    return [
        text[call.end() : find_closing_paren(masked_sql, call.end() - 1)]
        for call in re.finditer(r"encrypt\(", lower(masked_sql))
    ]


def without_encrypt(text):
    masked_sql, indices_to_drop = mask_quoted(text), set()
    for token in find_keywords(masked_sql, "ENCRYPT"):
        if masked_sql.startswith("(", token.end()) and (
            close_index := find_closing_paren(masked_sql, token.end())
        ):
            indices_to_drop |= {*range(token.start(), token.end() + 1), close_index}
    return "".join(
        char for index, char in enumerate(text) if index not in indices_to_drop
    )


def normalize_whitespace(text):
    result = ""
    for char, masked_char in zip(text, mask_quoted(text)):
        if masked_char not in WHITESPACE:
            result += char
        elif not result.endswith(" "):
            result += " "
    return result.strip(" ")
