"""Format-preserving pseudonymization of personal identifiers, dates and the local part of email addresses.

A value is replaced only if it is valid for its format. It is ranked among all valid values of the same shape, the rank
is encrypted with a keyed Feistel permutation (with cycle walking: Black and Rogaway, 2002), and the result is formatted
with the original separators and recomputed check digits. Pseudonyms are therefore valid, consistent across documents
and notations, and collision-free. Length is preserved, except for dates with a month name or without leading zeros.
No lookup table or shuffle is needed. Anyone with the key can recover the original values.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from quayside.llm.frames import doc_id, valid_text
from quayside.llm.texts import map_texts, to_list

FEISTEL_ROUNDS = 10
# Dates outside this range are treated as false positives and left unchanged.
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
# Check letters for Spanish ID numbers, indexed by the number modulo 23.
_SPANISH_ID_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SOCIAL_SECURITY_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid and invalid area and exchange codes under the North American Numbering Plan.
_DIALLED_CODES = range(200, 1000)
_OTHER_CODES = range(200)
# Code point ranges for accented Latin, Greek and Cyrillic letters, which may appear in email addresses.
_UNICODE_SCRIPTS = (range(0xC0, 0x180), range(0x386, 0x3CF), range(0x400, 0x460))
# Unicode space variants used to separate digit groups.
_TYPESET_SPACE = re.compile(
    "[\N{NO-BREAK SPACE}\N{FIGURE SPACE}\N{THIN SPACE}\N{NARROW NO-BREAK SPACE}]"
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _uppercase_letters(script: range) -> str:
    """Return the uppercase letters in ``script`` that have a one-to-one lowercase mapping."""
    return "".join(
        char
        for char in map(chr, script)
        if char.isupper() and char.lower().upper() == char
    )


# Maps each digit and letter, in either case, to its replacement alphabet. All other characters are preserved.
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet
    for alphabet in (
        string.digits,
        string.ascii_uppercase,
        *map(_uppercase_letters, _UNICODE_SCRIPTS),
    )
    for symbol in (*alphabet, *map(str.lower, alphabet))
}


@dataclass(frozen=True)
class Cipher:
    """Keyed permutations over domains of any size. Set ``direction`` to -1 to invert them."""

    key: bytes
    direction: int = 1

    def permute(self, rank: int, size: int, tweak: str) -> int:
        """Map ``rank`` to its successor in the Feistel ordering of ``range(size)``, which avoids fixed points."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(
            f"{tweak}:{size}:".encode(), key=hashlib.sha256(self.key).digest()
        )

        def round_function(step: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{step}:{half}".encode())
            return int.from_bytes(state.digest())

        def cycle_walk(value: int, forward: bool) -> int:
            while True:
                left, right = divmod(value, modulus)
                for step in range(FEISTEL_ROUNDS):
                    if forward:
                        left, right = (
                            right,
                            (left + round_function(step, right)) % modulus,
                        )
                    else:
                        left, right = (
                            right - round_function(FEISTEL_ROUNDS - 1 - step, left)
                        ) % modulus, left
                if (value := left * modulus + right) < size:
                    return value

        return cycle_walk((cycle_walk(rank, True) + self.direction) % size, False)

    def permute_parts(
        self, parts: Iterable, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``parts`` as a single mixed-radix number. Raise ValueError if a part is outside its domain."""
        rank = 0
        for part, domain in zip(parts, domains, strict=True):
            rank = rank * len(domain) + domain.index(part)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def permute_symbols(self, symbols: str, tweak: str) -> str:
        """Permute a string of digits and uppercase letters, keeping each symbol within its own alphabet."""
        return "".join(
            self.permute_parts(
                symbols, [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols], tweak
            )
        )


Rewrite = Callable[[str, Cipher], str]


def _extract_symbols(value: str) -> str:
    return "".join(char for char in value if char in _ALPHABET_BY_SYMBOL).upper()


def _preserve_format(new_symbols: Rewrite) -> Rewrite:
    """Wrap ``new_symbols`` so that its output keeps the separators and letter case of the original value."""

    @wraps(new_symbols)
    def rewrite(value: str, cipher: Cipher) -> str:
        replacements = iter(new_symbols(value, cipher))
        pairs = (
            (old, next(replacements) if old in _ALPHABET_BY_SYMBOL else old)
            for old in value
        )
        return "".join(
            symbol.lower() if old.islower() else symbol for old, symbol in pairs
        )

    return rewrite


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("not valid in this format")


def luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02}"


@_preserve_format
def _rewrite_card(value: str, cipher: Cipher) -> str:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network.

    Travel, fuel and national cards have different leading digits from the major networks. They are only accepted at
    the common lengths, to avoid false positives on millisecond timestamps and product codes.
    """
    digits = _extract_symbols(value)
    _require(
        (digits[0] in "23456" or len(digits) in (15, 16))
        and luhn_check_digit(digits[:-1]) == digits[-1]
    )
    payload = digits[0] + cipher.permute_symbols(digits[1:-1], f"card {digits[0]}")
    return payload + luhn_check_digit(payload)


@_preserve_format
def _rewrite_iban(value: str, cipher: Cipher) -> str:
    symbols = _extract_symbols(value)
    country, account = symbols[:2], symbols[4:]
    _require(
        15 <= len(symbols) <= 34 and iban_check_digits(country, account) == symbols[2:4]
    )
    account = cipher.permute_symbols(account, f"iban {country}")
    return country + iban_check_digits(country, account) + account


@_preserve_format
def _rewrite_social_security(value: str, cipher: Cipher) -> str:
    return "{:03}{:02}{:04}".format(
        *cipher.permute_parts(map(int, value.split("-")), _SOCIAL_SECURITY_PARTS, "ssn")
    )


@_preserve_format
def _rewrite_spanish_id(value: str, cipher: Cipher) -> str:
    """Pseudonymize a DNI or NIE (foreigner ID). The NIE prefix is preserved and counts as a digit in the checksum."""

    def append_check_letter(number: str) -> str:
        return (
            number
            + _SPANISH_ID_LETTERS[
                int(number.translate(str.maketrans("XYZ", "012"))) % 23
            ]
        )

    symbols = _extract_symbols(value)
    _require(append_check_letter(symbols[:-1]) == symbols)
    prefix = symbols[0] if symbols[0].isalpha() else ""
    return append_check_letter(
        prefix
        + cipher.permute_symbols(symbols[len(prefix) : -1], f"spanish id {prefix}")
    )


@_preserve_format
def _rewrite_phone(value: str, cipher: Cipher) -> str:
    """Pseudonymize a phone number, keeping the leading country digits. Numbers without ``+`` must be North American."""
    digits = _extract_symbols(value)
    if value.startswith("+") and digits[0] != "1":
        _require(8 <= len(digits) <= 15)
        return digits[:2] + cipher.permute_symbols(digits[2:], f"phone {digits[:2]}")
    codes = int(digits[-10:-7]), int(digits[-7:-4])
    domains = [
        (
            _OTHER_CODES
            if code in _OTHER_CODES and value.startswith("+")
            else _DIALLED_CODES
        )
        for code in codes
    ]
    parts = cipher.permute_parts(
        [*codes, int(digits[-4:])], [*domains, range(10_000)], "phone 1"
    )
    return digits[:-10] + "{:03}{:03}{:04}".format(*parts)


@_preserve_format
def _rewrite_ip_address(value: str, cipher: Cipher) -> str:
    octets = value.split(".")
    return "".join(
        map(
            str,
            cipher.permute_parts(
                map(int, octets), [_OCTETS[len(octet)] for octet in octets], "ip"
            ),
        )
    )


def _format_month_like(original: str, month: int, width: int, hyphenated: bool) -> str:
    """Format ``month`` like ``original``. "May" is a full name except in hyphenated dates, which usually abbreviate."""
    if original.isdigit():
        return f"{month:0{width}}"
    is_abbreviated = len(original) == 3 and (
        hyphenated or original.title() not in _MONTHS
    )
    name = _MONTHS[month - 1][:3] if is_abbreviated else _MONTHS[month - 1]
    return name.upper() if original.isupper() else name


def _format_day_like(original: str, day: int, width: int) -> str:
    if original.isdigit():
        return f"{day:0{width}}"
    return str(day) + (
        "th" if day // 10 == 1 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
    )


def _date(order: str, least_day: int = 1) -> Rewrite:
    """Build a date rewriter for the given field ``order``. Days below ``least_day`` are skipped by cycle walking."""

    def rewrite(value: str, cipher: Cipher) -> str:
        tokens = re.split(r"(\w+)", value)
        year, month, day = (tokens[1::2][order.index(part)] for part in "ymd")
        month_number = (
            int(month)
            if month.isdigit()
            else [name[:3] for name in _MONTHS].index(month[:3].title()) + 1
        )
        dt = date(int(year), month_number, int(day.rstrip(string.ascii_letters)))
        _require(dt.day >= least_day)
        while (
            dt := date.fromordinal(
                *cipher.permute_parts([dt.toordinal()], [_DAYS], "date")
            )
        ).day < least_day:
            pass
        width = 2 if day.startswith("0") or len(day) == len(month) == 2 else 1
        parts = (
            str(dt.year),
            _format_month_like(month, dt.month, width, "-" in value),
            _format_day_like(day, dt.day, width),
        )
        tokens[1::2] = (parts["ymd".index(part)] for part in order)
        return "".join(tokens)

    return rewrite


@_preserve_format
def _rewrite_email(value: str, cipher: Cipher) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, domain = value.split("@")
    return cipher.permute_symbols(
        _extract_symbols(local_part), f"email {domain.lower()}"
    ) + _extract_symbols(domain)


@dataclass(frozen=True)
class Format:
    """A PII format. ``rewrite`` returns the pseudonym for a ``pattern`` match, or raises ValueError if invalid."""

    kind: str
    pattern: str
    rewrite: Rewrite


def standard_formats(day_first: bool = False) -> tuple[Format, ...]:
    """Return the built-in formats in order of precedence.

    ``day_first`` controls how ambiguous dates like 01/02/2020 and 01-02-2020 are parsed. A date that only parses in the
    opposite order gets a pseudonym that also only parses in that order. The pseudonym is therefore reversible and
    consistent across dates written in that order, but not always across other notations.
    """
    primary_order, fallback_order = ("dmy", "mdy") if day_first else ("mdy", "dmy")
    year_last = r"\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}"
    month_names = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
    month = f"(?:{month_names}|{month_names.upper()})"
    day = r"\d\d?(?:st|nd|rd|th)?"
    north_american = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{10}"
    )
    international = (
        r"\+[2-9]\d{7,14}|\+[2-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ .-]\d{1,10}){1,5}"
    )
    letters = "A-Za-z" + "".join(
        char
        for script in _UNICODE_SCRIPTS
        for char in map(chr, script)
        if char.isalpha()
    )
    local_part = rf"[{letters}\d][{letters}\d_.%+-]{{0,63}}"
    domain = rf"(?:[{letters}\d-]{{1,63}}\.){{1,8}}"
    return (
        Format("email", f"{local_part}@{domain}[{letters}]{{2,24}}", _rewrite_email),
        Format(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
            _rewrite_iban,
        ),
        Format("phone", f"{north_american}|{international}", _rewrite_phone),
        Format(
            "card",
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            _rewrite_card,
        ),
        Format("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_social_security),
        Format("spanish_id", r"(?:\d|[XYZ]-?)\d{7}-?[A-Z]", _rewrite_spanish_id),
        Format("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
        Format("date", r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?", _date("ymd")),
        Format("date", r"\d\d?\.\d\d?\.\d{4}", _date("dmy")),
        Format("date", year_last, _date(primary_order)),
        Format("date", year_last, _date(fallback_order, least_day=13)),
        Format("date", rf"{day}(?: {month},? |-{month}-)\d{{4}}", _date("dmy")),
        Format("date", rf"{month}\.? {day},? \d{{4}}", _date("mdy")),
    )


def _candidate_spans(match: re.Match | None) -> Iterator[tuple[int, int]]:
    """Yield the full match span, then shorter spans without its trailing groups, which may be unrelated words."""
    while match:
        yield match.span()
        match = match.re.match(
            match.string, match.start(), match.string.rfind(" ", *match.span())
        )


def _build_rewriter(
    cipher: Cipher, formats: Sequence[Format]
) -> Callable[[str], tuple[str, list]]:
    # Don't match inside a longer word or decimal number. Only a time may follow directly, as in 2020-01-31T08:00.
    patterns = [
        re.compile(
            rf"(?<![^\W_])(?<!\d\.)(?:{fmt.pattern})(?!\.\d|(?!T\d\d:)[^\W_])", re.A
        )
        for fmt in formats
    ]
    prefilter = re.compile("[0-9@]")

    def find_replacements(line: str) -> list[tuple[int, int, str, str]]:
        is_replaced = bytearray(len(line))
        replacements = []
        normalized = _TYPESET_SPACE.sub(" ", line)
        for fmt, pattern in zip(formats, patterns, strict=True):
            position = 0
            while match := pattern.search(normalized, position):
                position = match.start() + 1
                for start, end in _candidate_spans(match):
                    try:
                        _require(not any(is_replaced[start:end]))
                        replacements.append(
                            (start, end, fmt.kind, fmt.rewrite(line[start:end], cipher))
                        )
                    except ValueError:
                        continue
                    is_replaced[start:end], position = b"\1" * (end - start), end
                    break
        return sorted(replacements)

    def rewrite(text: str) -> tuple[str, list]:
        chunks = []
        spans = []
        offset = 0
        last_end = 0
        length_delta = 0
        for line in text.split("\n"):
            for start, end, kind, pseudonym in (
                find_replacements(line) if prefilter.search(line) else ()
            ):
                chunks += text[last_end : offset + start], pseudonym
                new_start = offset + start + length_delta
                spans.append((kind, new_start, new_start + len(pseudonym)))
                last_end = offset + end
                length_delta = length_delta + len(pseudonym) - (end - start)
            offset += len(line) + 1
        return "".join(chunks) + text[last_end:], spans

    return rewrite


def _rewrite_text(cipher: Cipher, formats: Sequence[Format]) -> Column:
    """Return a struct of the rewritten ``text`` and its ``spans``, or null if nothing is replaced.

    Assumes that every value to replace contains a digit or ``@``.
    """
    if not cipher.key:
        raise ValueError("pseudonyms need a secret key")

    def init_task() -> Callable[[pa.Array], pa.Array]:
        rewrite = _build_rewriter(cipher, formats)

        def rewrite_batch(texts: pa.Array) -> pa.Array:
            candidates = pc.if_else(
                pc.match_substring_regex(texts, "[0-9@]"), texts, ""
            )
            results = map(rewrite, to_list(candidates))
            return pa.array(
                [(text, spans) if spans else None for text, spans in results],
                _RESULT_TYPE,
            )

        return rewrite_batch

    result_type = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"
    return map_texts(init_task, result_type, valid_text())


def pseudonymize_text(
    key: bytes, formats: Sequence[Format] = standard_formats()
) -> Column:
    """Return the pseudonymized ``text`` column, preserving nulls."""
    return coalesce(_rewrite_text(Cipher(key), formats)["text"], col("text"))


def depseudonymize_text(
    key: bytes, formats: Sequence[Format] = standard_formats()
) -> Column:
    """Reverse :func:`pseudonymize_text` on the ``text`` column.

    Where digit groups are adjacent, as in a numeric table, a pseudonym can accidentally form a valid value with its
    neighbours and is then not restored. Dates always round-trip to the same day, but a pseudonym such as 10/25/1999 or
    12 May 1999 does not record whether the original had leading zeros or an abbreviated month.
    """
    return coalesce(_rewrite_text(Cipher(key, -1), formats)["text"], col("text"))


def pseudonymize(
    docs: DataFrame, key: bytes, formats: Sequence[Format] = standard_formats()
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and replacement ``spans`` (``kind``, ``start``, ``end``).

    Spans are half-open, zero-based character ranges in the new text. Where matches overlap, the earlier format takes
    precedence. Null texts and texts without valid values are returned unchanged, with no spans. Each row is processed
    independently and in full, so null ids and duplicate rows are allowed. Empty input produces empty output.
    """
    result = _rewrite_text(Cipher(key), formats).alias("result")
    return docs.select(doc_id(), "text", result).select(
        "doc_id",
        coalesce("result.text", "text").alias("text"),
        coalesce("result.spans", array()).alias("spans"),
    )
