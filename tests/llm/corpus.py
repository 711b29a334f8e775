"""Small synthetic test corpora, with text generated from syllables."""

import random

from pyspark.sql.functions import lit

from quayside.workspace import create_local_df

SYLLABLES = (
    "an",
    "ble",
    "cor",
    "de",
    "é",
    "fi",
    "gu",
    "her",
    "in",
    "jo",
    "ka",
    "lum",
    "mo",
    "ñe",
    "or",
    "st",
    "ti",
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CLASHING_COLUMNS = (
    *(
        "count",
        "document",
        "fingerprint",
        "first",
        "held_out",
        "key",
        "length",
        "matches",
        "place",
        "result",
        "row",
    ),
    *("score", "sets", "spans", "toxic", "turn", "_salt", "with.dot"),
)


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "ÉCOLE  École\técole 東京 \N{NO-BREAK SPACE} \U0001f600 \x00 it's"),
    (9006, LONG_TEXT),
    (9007, generate_text("twice", 60)),
    (9007, generate_text("twice", 60)),
    (9008, generate_text("one id", 50)),
    (9008, generate_text("two texts", 50)),
    (None, generate_text("no id", 50)),
    (None, None),
    (-5, "1234 ... !!"),
]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )
