"""Test license scanning against a brute-force comparison of every passage with every template."""

import re
import textwrap
from itertools import pairwise

import pytest

from quayside.llm.license_templates import STANDARD_TEMPLATES
from quayside.llm.licenses import scan_licenses
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, documents, generate_text

LICENSE_TEXTS = dict(STANDARD_TEMPLATES)
LICENSE_DECLARATIONS = {
    f"{generate_text(1, 50)}\nReleased under the MIT License.\n{generate_text(2, 50)}": "MIT",
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0\r\nAll rights reserved.": "Apache-2.0",
    "This code is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    f"# Copyright\n#\n{textwrap.indent(textwrap.fill(LICENSE_TEXTS['MIT']), '# ')}\n#\n{generate_text(3, 300)}": "MIT",
    re.sub(r" (\d\.) ", r"\n\n\1 ", LICENSE_TEXTS["BSD-3-Clause"]): "BSD-3-Clause",
    f"{LONG_TEXT}\nAll rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the old oak tree.": None,
    "the MIT License": None,
}


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def brute_force_license_match(doc_id, text, min_dice):
    templates, matches = [
        (name, bigrams(template_text)) for name, template_text in STANDARD_TEMPLATES
    ], []
    for passage in map(
        bigrams,
        (
            {text, *text.split("\n"), *re.split(r"\n(?:[^\w\n]|_)*\n", text)}
            if text
            else ()
        ),
    ):
        best = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in templates
        )
        matches += [best] if -best[0] >= min_dice else []
    best = (min(matches)[1], -min(matches)[0]) if matches else (None, None)
    return doc_id, *best, sorted({name for _, name in matches})


@pytest.mark.parametrize("min_dice", [0.8, 0.3])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rows = [*enumerate(LICENSE_DECLARATIONS), *EDGE_CASE_ROWS]
    actual = scan_licenses(documents(spark, rows), min_dice=min_dice).collect()
    assert bag(actual) == bag(brute_force_license_match(*row, min_dice) for row in rows)


def test_identifies_licenses_without_python_udf_or_shuffle(spark, capsys):
    result_df = scan_licenses(
        spark.createDataFrame(
            enumerate(LICENSE_DECLARATIONS), "doc_id bigint, text string"
        )
    )
    assert [row.license for row in result_df.collect()] == list(
        LICENSE_DECLARATIONS.values()
    )
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow|Join", capsys.readouterr().out)


def test_custom_templates_tie_breaking_and_empty_input(spark):
    templates = [("second", "it's ours alone"), ("first", "It's ours, alone!")]
    result_df = scan_licenses(documents(spark, [(1, "it's ours alone")]), templates)
    assert result_df.collect() == [(1, "first", 1.0, ["first"])]
    assert scan_licenses(documents(spark, []), templates).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("short", "word")])
