"""Test that pseudonyms are valid, consistent, key-dependent and reversible. All PII values and keys are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from quayside.llm.pseudonyms import (
    Cipher,
    iban_check_digits,
    luhn_check_digit,
    pseudonymize,
    pseudonymize_text,
    depseudonymize_text,
)
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, documents

KEY = b"made up for the test"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9792000000000003": "card",
    "100000000000009": "card",
    "4111 1111 1111 1111".replace(" ", "\N{NO-BREAK SPACE}"): "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "(212)-555-0142": "phone",
    "+1-2125550142": "phone",
    "+1 (112) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "12345678Z": "spanish_id",
    "X-1234567-L": "spanish_id",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "02-29-1984": "date",
    "Jo.Doe_7@example.com": "email",
}
INVALID_PII = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "112-555-0142",
        "666-05-1120",
        "192.0.2.256",
        "1.2.3.4.5",
    ),
    *(
        "1983-02-29",
        "1492-10-12",
        "version 2.0",
        "x4111111111111111",
        "3.4111111111111111",
        "@example.com",
    ),
    *(
        "12345678A",
        "Y1234567L",
        "13/13/1984",
        "February 30, 1984",
        "May 1984",
        "3 Marches 1984",
    ),
    *("9792000000000004", "1700000000004"),
]


@pytest.fixture(scope="module")
def rewritten(spark):
    values = [*VALID_PII, *INVALID_PII]
    rows = pseudonymize(
        documents(spark, [(i, f"é\n({value}).") for i, value in enumerate(values)]), KEY
    ).collect()
    return {values[row.doc_id]: (row.text[3:-2], row.spans) for row in rows}


def shape(value):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def test_replaces_only_valid_pii_and_preserves_format(rewritten):
    for value, pii_type in VALID_PII.items():
        pseudonym, spans = rewritten[value]
        assert (pseudonym != value, shape(pseudonym), spans) == (
            True,
            shape(value),
            [(pii_type, 3, 3 + len(value))],
        )
    assert [rewritten[value] for value in INVALID_PII] == [
        (value, []) for value in INVALID_PII
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(rewritten):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in rewritten.items()}
    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["GB82WEST12345698765432"]
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (luhn_check_digit(card[:-1]), iban_check_digits("GB", iban[4:])) == (
        card[-1],
        iban[2:4],
    )
    assert pseudonyms["4111 1111 1111 1111"].replace(" ", "") == card
    assert pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "") == iban
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (212) 555-0142"]) == "1" + pseudonyms[
        "212.555.0142"
    ].replace(".", "")


def test_detects_pii_followed_by_short_tokens(spark):
    suffixes_by_value = {
        "BE68 5390 0754 7034": ("", " EUR", " 2024"),
        "+44 20 7946 0958": ("", " 2024", " 2024 12"),
    }
    for value, suffixes in suffixes_by_value.items():
        rows = pseudonymize(
            documents(spark, list(enumerate(value + suffix for suffix in suffixes))),
            KEY,
        ).collect()
        texts = [row.text for row in sorted(rows)]
        assert texts[0] != value
        assert texts == [texts[0] + suffix for suffix in suffixes]


def test_non_ascii_emails_are_matched_in_full_and_round_trip(spark):
    emails = [
        "josé.garcía@example.com",
        "JOSÉ.GARCÍA@example.com",
        "иван@example.org",
        "groß.ann@müller.example",
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, [(i, f"東京{email} ") for i, email in enumerate(emails)]), KEY
    )
    rows = sorted(
        pseudonymized_df.withColumn("revealed", depseudonymize_text(KEY)).collect()
    )
    for email, row in zip(emails, rows, strict=True):
        assert email.split("@")[0] not in row.text
        assert (row.spans, row.revealed) == (
            [("email", 2, 2 + len(email))],
            f"東京{email} ",
        )
    assert rows[0].text == rows[1].text.lower()


DATE_FORMATS = {
    "%Y-%m-%d": "{0:%Y-%m-%d}",
    "%m/%d/%Y": "{0.month}/{0.day}/{0.year}",
    "%d.%m.%Y": "{0.day}.{0.month}.{0.year}",
    "%B %d, %Y": "{0:%B} {0.day}, {0.year}",
    "%d %B %Y": "{0.day}th {0:%B %Y}",
    "%d-%b-%Y": "{0:%d-%b-%Y}",
}


def parse_dates(values):
    normalized = (re.sub(r"(?<=\d)(st|nd|rd|th)", "", value) for value in values)
    return {
        datetime.strptime(value, fmt).date()
        for value, fmt in zip(normalized, DATE_FORMATS, strict=True)
    }


def test_date_pseudonyms_are_consistent_across_variable_length_formats(spark):
    days = [date(1984, 6, 4) + timedelta(offset) for offset in range(0, 320, 7)]
    rows = [
        (i, " é\nor ".join(template.format(day) for template in DATE_FORMATS.values()))
        for i, day in enumerate(days)
    ]
    results = (
        pseudonymize(documents(spark, rows), KEY)
        .withColumn("revealed", depseudonymize_text(KEY))
        .collect()
    )
    assert len({row.text for row in results}) == len(days)
    for row in results:
        values = row.text.split(" é\nor ")
        assert [row.text[span.start : span.end] for span in row.spans] == values
        (pseudonym,) = parse_dates(values)
        assert pseudonym != days[row.doc_id]
        assert parse_dates(row.revealed.split(" é\nor ")) == {days[row.doc_id]}


def test_day_first_and_month_first_dates_round_trip_without_collisions(spark):
    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    values = sorted(
        {f"{day:{fmt}}" for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    pseudonymized_df = documents(spark, [(1, "; ".join(values))]).withColumn(
        "text", pseudonymize_text(KEY)
    )
    pseudonyms, restored = (
        text.split("; ")
        for text in pseudonymized_df.select("text", depseudonymize_text(KEY)).first()
    )
    assert (len(set(pseudonyms)), restored) == (len(values), values)
    assert all(pseudonym != value for pseudonym, value in zip(pseudonyms, values))


def test_only_correct_key_restores_text(spark):
    text = f"{LONG_TEXT} {' '.join(value for value, pii_type in VALID_PII.items() if ' ' not in value)}, {', '.join(VALID_PII)}"
    pseudonymized_df = documents(spark, [(1, text)]).withColumn(
        "text", pseudonymize_text(KEY)
    )
    row = pseudonymized_df.select(
        "text", depseudonymize_text(KEY), depseudonymize_text(b"another")
    ).first()
    assert not any(value in row[0] or value in row[2] for value in VALID_PII)
    assert row[1] == text


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    assert bag(pseudonymize(documents(spark, rows), KEY).collect()) == bag(
        (*row, []) for row in rows
    )


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_a_permutation_without_fixed_points(size):
    ciphertexts = [Cipher(KEY).permute(rank, size, "test") for rank in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert all(ciphertext != rank for rank, ciphertext in enumerate(ciphertexts))
    assert [
        Cipher(KEY, -1).permute(ciphertext, size, "test") for ciphertext in ciphertexts
    ] == list(range(size))


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize(documents(spark, []), b"")
