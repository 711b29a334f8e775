"""Licence detection by the Dice coefficient of word bigrams, using native Spark expressions and no shuffle.

A licence is usually a small part of a document, so each line, each paragraph and the full text are matched as separate
*passages*. Words are lower-cased runs of letters and digits, with "licence" normalised to "license". A passage's bigram
set A matches a template's set B if 2 * |intersection(A, B)| / (|A| + |B|) meets the threshold. The intersection is no
larger than B or the subset of A that occurs in any template, so size checks prune nearly all templates before any sets
are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_zip,
    concat,
    expr,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.llm.frames import doc_id, valid_text
from quayside.llm.license_templates import STANDARD_TEMPLATES

# Templates become literals in the query plan, which is sent to every task. This fits several hundred full licences.
MAX_TEMPLATE_CHARACTERS = 4 << 20


def _with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_bigrams(words: Column) -> Column:
    """Return the distinct bigrams in an array of at least two words."""
    left_words, right_words = (
        F.slice(words, start, F.size(words) - 1) for start in (1, 2)
    )
    return array_distinct(
        zip_with(
            left_words, right_words, lambda left, right: concat(left, lit(" "), right)
        )
    )


def _extract_passages(text: Column) -> Column:
    """Return a word array for each line, each multi-line paragraph, and the full text if it has several paragraphs."""

    def tokenize_lines(paragraph: Column) -> Column:
        return transform(split(paragraph, "\n"), lambda line: _extract_words(line))

    def flatten_multipart(groups: Column) -> Column:
        return transform(
            F.filter(groups, lambda parts: F.size(parts) > 1),
            lambda parts: flatten(parts),
        )

    def build_passages(paragraphs: Column) -> Column:
        document = array(transform(paragraphs, lambda paragraph: flatten(paragraph)))
        return concat(
            flatten(paragraphs),
            flatten_multipart(paragraphs),
            flatten_multipart(document),
        )

    # A line without words, such as a bare comment marker, ends a paragraph.
    return _with_value(
        transform(
            split(_normalize_text(text), r"\n[^\p{L}\p{N}\n]*\n"), tokenize_lines
        ),
        build_passages,
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[list[str]]:
    """Return each template's bigrams, using the same tokenization expressions as for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all; scan for them in parts"
        )
    texts = lit([text for _, text in templates]).cast("array<string>")
    tokenized = transform(texts, lambda text: _extract_words(_normalize_text(text)))
    bigram_sets = (
        spark.range(1)
        .select(
            transform(
                tokenized,
                lambda words: when(F.size(words) > 1, _extract_bigrams(words)),
            )
        )
        .first()[0]
    )
    if not bigram_sets or None in bigram_sets:
        raise ValueError("there must be templates, each of at least two words")
    return bigram_sets


def _quote_bigrams(bigrams: Sequence[str]) -> str:
    """Format bigrams as SQL string literals. They contain only letters, digits and a space, so need no escaping."""
    return ", ".join(f"'{bigram}'" for bigram in bigrams)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``license``, its ``dice`` score, and all detected ``licenses``.

    ``templates`` holds (licence, text) pairs. Each passage matches only its best template, with ties broken
    alphabetically by licence. Unmatched texts, including null or empty ones, get a null licence, a null score and an
    empty list. Rows are scanned independently and in full, so null ids and duplicate rows are allowed. Empty input
    produces an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_sets = _template_bigrams(docs.sparkSession, templates)
    license_names = lit([name for name, _ in templates]).alias("license")
    template_structs = arrays_zip(
        license_names,
        expr(
            f"array({', '.join(f'array({_quote_bigrams(bigrams)})' for bigrams in template_sets)})"
        ).alias("set"),
    )
    max_template_size = max(map(len, template_sets))

    def dice(overlap: Column, left_size: Column, right_size: Column | int) -> Column:
        return 2 * overlap / (left_size + right_size)

    def find_best_match(size: Column, shared: Column) -> Column:
        def could_match(template: Column) -> Column:
            return (
                dice(
                    least(F.size(shared), F.size(template["set"])),
                    size,
                    F.size(template["set"]),
                )
                >= min_dice
            )

        def score_template(template: Column) -> Column:
            coefficient = dice(
                F.size(array_intersect(shared, template["set"])),
                size,
                F.size(template["set"]),
            )
            return struct(
                (-coefficient).alias("minus_dice"), template["license"].alias("license")
            )

        is_candidate = dice(F.size(shared), size, F.size(shared)) >= min_dice
        return when(
            is_candidate,
            array_min(
                transform(F.filter(template_structs, could_match), score_template)
            ),
        )

    passages = F.filter(
        _extract_passages(valid_text()), lambda words: F.size(words) > 1
    )
    passage_sets = transform(passages, lambda words: _extract_bigrams(words))
    candidate_sets = F.filter(
        passage_sets,
        lambda bigrams: dice(lit(max_template_size), F.size(bigrams), max_template_size)
        >= min_dice,
    )
    shared_bigrams_sql = f"transform(sets, own -> filter(own, one -> one IN ({_quote_bigrams(sorted(set().union(*template_sets)))})))"
    best_matches = zip_with(
        "sets",
        expr(shared_bigrams_sql),
        lambda bigrams, shared: find_best_match(F.size(bigrams), shared),
    )
    matches = F.filter(best_matches, lambda match: -match["minus_dice"] >= min_dice)
    return (
        docs.select(doc_id(), candidate_sets.alias("sets"))
        .select("doc_id", matches.alias("matches"))
        .select(
            "doc_id",
            array_min("matches")["license"].alias("license"),
            (-array_min("matches")["minus_dice"]).alias("dice"),
            sort_array(array_distinct("matches.license")).alias("licenses"),
        )
    )
