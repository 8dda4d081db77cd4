"""Test license detection against regex and SQL references. Copyright holders and modified licenses are fictional."""

import itertools
import re
from random import Random
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_multiset,
    records,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import templates
from tillhouse.llm.arrays import Words
from tillhouse.llm.license_templates import (
    TEMPLATES,
    free,
    one_of,
    optional,
    read_templates,
)
from tillhouse.llm.licenses import drop_licensed, find_licenses
from tillhouse.llm.queries import LICENSE_NAMES_SQL, document_licenses
from tillhouse.llm.templates import WORD_BYTES, TemplateAutomaton

ISC_HEADER = """/*
 * Copyright (c) 2031 Zoë Example <zoe@example.org>
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and the Example Guild disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall the Example Guild be liable for
 * any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data
 * or profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection
 * with the use or performance of this software.
 */"""


BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
a) Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
b) Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
This software is provided by the Example Guild ``as is'' and any express or implied warranties, including, but not
limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
shall the Guild be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including
negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such
damage."""


def matches(
    markups: list[str], texts: list[str], free_words: int = 3
) -> list[list[int]]:
    return (
        TemplateAutomaton(markups, free_words)
        .matches(Words.of(pa.array(texts), WORD_BYTES))
        .tolist()
    )


def detect_license_labels(spark, texts: list[str]) -> list[dict[str, float]]:
    rows = records(find_licenses(documents(spark, texts)))
    matches_by_doc = (
        sorted(row["licenses"], key=lambda match: match["confidence"]) for row in rows
    )
    return [
        {match["label"]: match["confidence"] for match in doc_matches}
        for doc_matches in matches_by_doc
    ]


def generate_template_region(rng: Random, depth: int = 0) -> tuple[str, str]:
    """Return random template markup over single-letter words and the equivalent regex for text without spaces."""
    kind = rng.choice(["word", "word", "choice", "free", "optional"][: 5 - (depth > 1)])
    if kind == "word":
        return (rng.choice("abc"),) * 2
    if kind == "free":
        return rng.choice([(free("any"), ".{1,3}"), ('<<var;match=".*">>', ".{0,3}")])
    if kind == "choice":
        alternatives = [
            "".join(rng.choices("abc", k=rng.randint(0, 2))) for _ in range(2)
        ]
        return one_of(*map(" ".join, alternatives)), f"(?:{'|'.join(alternatives)})"
    markups, patterns = zip(
        *(generate_template_region(rng, depth + 1) for _ in range(2))
    )
    return optional(" ".join(markups)), f"(?:{''.join(patterns)})?"


def test_random_templates_match_equivalent_regexes():
    rng = Random(12)
    for _ in range(30):
        template_regions = [
            [("a", "a"), *(generate_template_region(rng) for _ in range(3)), ("b", "b")]
            for _ in range(4)
        ]
        texts = ["".join(rng.choices("abcx", k=rng.randint(0, 30))) for _ in range(6)]
        expected, offset = [], 0
        for text in texts:
            for template_id, regions in enumerate(template_regions):
                pattern = re.compile("".join(pattern for _, pattern in regions))
                spans = [
                    (i, j)
                    for j in range(len(text) + 1)
                    for i in range(j)
                    if pattern.fullmatch(text, i, j)
                ]
                outermost = [
                    (i, j)
                    for i, j in spans
                    if sum(k <= i and j <= m for k, m in spans) == 1
                ]
                expected += [
                    [offset + i, template_id, offset + j] for i, j in outermost
                ]
            offset += len(text)
        markups = [
            " ".join(markup for markup, _ in regions) for regions in template_regions
        ]
        with patch.object(templates, "STARTS_AT_ONCE", 7):
            assert matches(markups, [" ".join(text) for text in texts]) == sorted(
                expected
            )


def test_leading_and_trailing_wildcards_consume_no_words():
    markup = f'<<var;name="c";original="a >> b";match=".{{0,50}}">> {optional("x")} a b {optional("y")} {free("tail")}'
    assert matches([markup], ["q a b q", "x a b y"]) == [[1, 0, 3], [4, 0, 8]]


@pytest.mark.parametrize(
    "expression",
    ["ab?", "a(b|c)?c", "(?:a|b(c|a b)?)|cc", "(a )?b( c?)?", "(|a)b", "a?"],
)
def test_enumerated_region_accepts_only_regex_matches(expression):
    candidates = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("abc ", repeat=size)
    ]
    allowed = {
        tuple(candidate.split())
        for candidate in candidates
        if re.fullmatch(expression, candidate)
    }
    automaton = TemplateAutomaton([f'x <<var;match="{expression}">> y'])
    for candidate in candidates:
        actual = automaton.matches(Words.of(pa.array([f"x {candidate} y"]), WORD_BYTES))
        assert len(actual) == (tuple(candidate.split()) in allowed), candidate


def test_short_wildcard_limits_word_count():
    markup = 'x <<var;name="bullet";match=".{0,5}">> y'
    assert [
        len(matches([markup], [f"x {'a ' * n}y"], free_words=30)) for n in range(5)
    ] == [1, 1, 1, 1, 0]


def test_templates_loaded_from_directory_match_long_texts_exactly(spark, tmp_path):
    terms = " ".join(f"term{n}" for n in range(6000))
    (tmp_path / "Long-1.0.template.txt").write_text(
        f"{optional('The Long License')} By {free('holder')}: {terms}"
    )
    (tmp_path / "Short.txt").write_text("Do as you please.")
    texts = [
        f"By the Example Guild: {terms}. Do as you please!",
        f"By me: {terms.replace('term5000', 'never')}",
    ]
    rows = records(
        find_licenses(documents(spark, texts), read_templates(str(tmp_path)))
    )
    assert [[match["label"] for match in row["licenses"]] for row in rows] == [
        ["long-1.0", "short"],
        [],
    ]
    with pytest.raises(FileNotFoundError):
        read_templates(f"{tmp_path}/absent")


@pytest.mark.parametrize(
    "markup",
    ["", free("all"), optional("a"), "a <<beginOptional>> b", "a <<endOptional>>"],
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError, match="optional region"):
        TemplateAutomaton([markup])


def test_builtin_templates_match_their_rendered_text():
    def render_template(markup: str) -> str:
        markup = re.sub(r'<<var;name="\w+";match="\.\+">>', " some body ", markup)
        return re.sub(
            r'<<var;match="([^|"]*)[^"]*">>|<<\w+Optional>>', r" \1 ", markup
        ).lower()

    for template in TEMPLATES:
        assert (
            len(matches([template.markup], [render_template(template.markup)])) == 1
        ), template.label


def test_license_matches_custom_holder_but_not_modified_terms(spark):
    modified_texts = [
        ISC_HEADER.replace("any purpose", "any peaceful purpose"),
        ISC_HEADER.replace("or without ", ""),
        ISC_HEADER.replace("modify", "admire"),
    ]
    assert detect_license_labels(spark, [ISC_HEADER, *modified_texts]) == [
        {"isc": 1.0},
        {},
        {},
        {},
    ]
    text = f"Ünï \U0001f600 {ISC_HEADER} int main()"
    (match,) = records(find_licenses(documents(spark, ["é", text]).coalesce(1)))[1][
        "licenses"
    ]
    matched_text = text[match["start"] : match["end"]]
    assert matched_text.startswith("Copyright (c) 2031") and matched_text.endswith(
        "performance of this software"
    )


def test_distinguishes_license_variants_by_clause(spark):
    endorsement = "c) The name of the author may not be used to endorse or promote products derived from this "
    endorsement += "software without specific prior written permission."
    advertising = "3. All advertising materials mentioning features or use of this software must display the following "
    advertising += "acknowledgement: This product includes software developed by the Example Guild. "
    alt_endorsement = endorsement.replace(
        "c) The name of the author may not", "4. Neither the Guild nor its members may"
    )
    grant = "This is free software; you can redistribute it and/or modify it under the terms of the GNU"
    published = "as published by the Free Software Foundation"
    cases = {
        BSD_TEXT.format(""): {"bsd-2-clause": 1.0},
        BSD_TEXT.format(endorsement): {"bsd-3-clause": 1.0},
        BSD_TEXT.format(alt_endorsement): {"bsd-3-clause": 1.0},
        BSD_TEXT.format(advertising + alt_endorsement): {"bsd-4-clause": 1.0},
        BSD_TEXT.format(endorsement.replace("may not", "may")): {},
        BSD_TEXT.format("c) It must not be sold."): {},
        re.sub(", provided that .* all copies", "", ISC_HEADER): {"0bsd": 1.0},
        f"{grant} General Public License version 2 {published}.": {
            "gpl": 0.4,
            "gpl-2.0": 1.0,
        },
        f"{grant} Library General Public License {published}; either version 2": {
            "gpl": 0.4,
            "lgpl-2.0": 1.0,
        },
        "Licensed under the LGPL 2.1": {"lgpl-2.1": 0.8},
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": {
            "gpl": 0.4,
            "lgpl-3.0": 0.8,
        },
    }
    assert detect_license_labels(spark, list(cases)) == list(cases.values())


def test_license_statements_identify_version_and_score_higher_than_mentions(spark):
    cases = {
        "We weighed the MIT license against others.": {"mit": 0.4},
        "Released under the MIT License.": {"mit": 0.8},
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": {
            "apache": 0.4,
            "apache-2.0": 0.8,
        },
        "licensed under the GNU General Public License, version 3.": {
            "gpl": 0.4,
            "gpl-3.0": 0.8,
        },
        "distributed under the terms of the GNU Lesser General Public License v2.1": {
            "gpl": 0.4,
            "lgpl-2.1": 0.8,
        },
        "Licensed under CC BY-NC 4.0. All rights reserved.": {
            "cc-by-nc-4.0": 0.8,
            "all-rights-reserved": 0.4,
        },
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause": 1.0},
        "permit license, mit licenses, general public, licensed under the sun": {},
    }
    assert detect_license_labels(spark, list(cases)) == list(cases.values())


def test_returns_one_result_per_edge_case_row(spark):
    texts = [*EDGE_CASE_TEXTS, "mit", "license", "copyright " * 100_000 + "MIT_license"]
    df = with_conflicting_columns(
        table(spark, "doc_id long, text string", [(None, text) for text in texts] * 2)
    )
    result_df = find_licenses(df).selectExpr(
        "n_words", "array_max(licenses.first_word)", "row"
    )
    word_counts = [
        len(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )
        for text in texts
    ]
    assert sorted(collect_multiset(result_df).elements(), key=str) == sorted(
        [(n, 100_000 if n > 100_000 else None, "extra") for n in word_counts] * 2,
        key=str,
    )
    assert find_licenses(df.limit(0)).isEmpty()


def test_drop_licensed_filters_by_label_and_confidence(spark):
    texts = [
        "Licensed under CC BY-NC 4.0",
        "What is CC BY-NC 4.0?",
        "Released under the MIT License",
        None,
    ]
    df = with_conflicting_columns(documents(spark, texts))
    assert records(drop_licensed(df, ["cc-by-nc-4.0"])) == records(df)[1:]
    assert records(drop_licensed(df, [])) == records(df)
    with pytest.raises(ValueError, match="cc-by-nc"):
        drop_licensed(df, ["cc-by-nc"])


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = (
            pa.table(connection.sql(LICENSE_NAMES_SQL)).sort_by("doc_id").to_pylist()
        )
    rows = records(document_licenses(spark, sample))
    assert [
        {name: row[name] for name in expected[0]} for row in rows
    ] == expected and any(r["n_base"] for r in rows)
    for row in rows:
        assert {"", *row["labels"].split(",")} >= set(row["base_labels"].split(","))
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])
