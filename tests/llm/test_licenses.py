import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marquee.llm import queries, sql
from marquee.llm.license_templates import TEMPLATES, Template
from marquee.llm.licenses import find_licenses, get_license_labels
from marquee.llm.template_automaton import Automaton
from marquee.llm.texts import plain_words
from tests.llm.corpus import documents, generate_text
from tests.support import assert_matches_sql, values

# The copyright holder is fictional.
ISC_LICENSE_TEXT = """/* Copyright (c) 2024 Example Widgets Ltd
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * The software is provided "as is" and Example Widgets disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall the author be liable for
 * any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,
 * data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
 * connection with the use or performance of this software. */"""


def labels_of(spark, texts, templates=TEMPLATES):
    scanned_df = documents(spark, dict(enumerate(texts))).withColumn(
        "scan", find_licenses("text", templates)
    )
    labels_df = scanned_df.select(
        "doc_id", get_license_labels(col("scan.matches")).alias("labels")
    )
    return [labels for _, labels in values(labels_df)]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(st.text("abcd", max_size=14))
def test_automaton_agrees_with_equivalent_regex(letters):
    automaton = Automaton(
        "a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>> "
        '<<var;name="one";match="d|b c">> <<var;name="any";original="a > b";match=".{1,3}">> a'
    )
    pattern = re.compile("a(bc?)?(d|bc).{1,2}a")
    spans = automaton.matches([letter.encode() for letter in letters])
    assert bool(spans) == bool(pattern.search(letters))
    assert all(pattern.fullmatch(letters, start, end) for start, end in spans)


def test_only_marked_regions_may_differ_from_template(spark):
    texts = [
        ISC_LICENSE_TEXT,
        ISC_LICENSE_TEXT.replace("and distribute", "and/or distribute").partition("\n")[
            2
        ],
        ISC_LICENSE_TEXT.replace("with or without fee", "without fee"),
        ISC_LICENSE_TEXT.replace("hereby", "hereby not"),
        ISC_LICENSE_TEXT.replace("the author", generate_text(1, 60)),
    ]
    assert labels_of(spark, texts) == [["isc"], ["isc"], [], [], []]


def test_distinguishes_license_versions_and_terms_in_notices(spark):
    notices = {
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License": ["gpl", "gpl-2.0"],
        "Licensed under the GNU Lesser General Public License, version 2.1": [
            "gpl",
            "lgpl-2.1",
        ],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": [
            "cc-by-nc-sa-4.0"
        ],
        "Licensed under CC BY 4.0": ["cc-by-4.0"],
        "A permit licenses nothing under the general public": [],
    }
    assert labels_of(spark, notices) == list(notices.values())


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.label} {template.kind}"
)
def test_every_template_matches_its_own_text(template):
    var_tag_pattern = r'<<var;[^>]*match="([^"|]*)[^>]*>>'
    rendered = re.sub(
        var_tag_pattern,
        lambda tag: tag[1].replace(".{1,80}", "Someone"),
        template.markup,
    )
    words = plain_words(re.sub(r"<<\w+>>", " ", rendered).encode())
    assert (0, len(words)) in Automaton(template.markup).matches(words)


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_malformed_template(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_custom_templates_replace_defaults(spark):
    custom_templates = [
        Template(
            "house",
            "notice",
            'property of <<var;name="owner";match=".+">> do not share',
        )
    ]
    assert labels_of(
        spark, ["Property of the lab. Do not share!", "MIT License"], custom_templates
    ) == [["house"], []]


def test_license_mentions_match_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "mit-LICENSE; mit mit license, émit license"),
        (3, "apache\nlicense"),
    ] * 2
    edge_cases.append((4, f"{generate_text(1, 200_000)} General Public License"))
    for name, rows in {"odd": edge_cases, "empty": []}.items():
        documents(spark, rows).withColumn("scan", lit(1)).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    for data_dir in (sample_dir, f"{tmp_path}/odd", f"{tmp_path}/empty"):
        result_df = queries.document_licenses(spark, data_dir)
        assert_matches_sql(
            result_df.drop("labels", "score"), sql.LICENSE_MENTIONS, data_dir
        )
