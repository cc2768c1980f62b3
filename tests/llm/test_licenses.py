"""Test license phrase matching against a naive search, and SPDX expressions against known results."""

import pytest

from cabgrid.llm.license_expressions import evaluate, to_postfix
from cabgrid.llm.licenses import BASE_PHRASES, license_report
from cabgrid.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ALNUM_TOKEN_PATTERN,
    ascii_lower,
    random_text,
    table,
    sort_rows,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_scan(doc_id, text):
    words = ALNUM_TOKEN_PATTERN.findall(ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_base_phrases_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License MIT_license, mit\n * LICENSE",
        "submit license; mit licenses; émit license; mit\u00a0license",
        "GNU Lesser General Public License or apache-license",
        random_text(1, 90_000) + " general public license",
    ]
    rows = [*enumerate(texts), *[(None, "mit license")] * 2]
    assert sort_rows(
        license_report(table(spark, rows)).select(BASE_COLUMNS)
    ) == sort_rows([reference_scan(*row) for row in rows])
    assert license_report(table(spark, [])).count() == 0


def test_base_phrases_match_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    report = license_scan(spark, sample_dir)
    assert sort_rows(report.select(BASE_COLUMNS)) == sort_rows(
        [reference_scan(*row) for row in sample_docs]
    )
    for row in report.collect():
        assert (
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_labels_and_scores(spark):
    cases = [
        (None, "", 0.5, []),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc", 0.2, []),
        ("All rights reserved.", "proprietary", 0.0, []),
        ("All rights reserved. Under the MIT License.", "mit,proprietary", 1.0, []),
        ("the GNU Lesser General Public License", "gpl,lgpl", 0.7, []),
        ("MIT License, General Public License", "gpl,mit", 0.4, []),
        (
            "é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */ General Public License",
            "gpl,mit",
            1.0,
            ["GPL-2.0+ OR MIT"],
        ),
        (
            "<!-- SPDX-License-Identifier: 0BSD -->\n# SPDX-License-Identifier: MPL-2.0",
            "bsd,mpl",
            0.7,
            ["0BSD", "MPL-2.0"],
        ),
        ("SPDX-License-Identifier: (MIT OR\nApache-2.0)", "unknown", 0.5, []),
        ("An SPDX license identifier is short.", "", 0.5, []),
    ]
    report = license_report(
        table(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert (
        sort_rows(report.select("doc_id", "labels", "score", "expressions")) == expected
    )


@pytest.mark.parametrize(
    ("expression", "postfix", "openness"),
    [
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", "mit gpl-2.0 cc-by-nc-4.0 and or", 1.0),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", "mit gpl-2.0 or cc-by-nc-4.0 and", 0.2),
        (
            "MIT and GPL-2.0 with Classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.7,
        ),
        ("GPL-3.0 WITH Other-exception", "gpl-3.0 other-exception with", 0.4),
        (
            "((LicenseRef-own)) OR Mitchell OR AGPL-3.0",
            "licenseref-own mitchell or agpl-3.0 or",
            0.5,
        ),
    ],
)
def test_operator_precedence(expression, postfix, openness):
    assert (" ".join(to_postfix(expression)), evaluate(expression)[0]) == (
        postfix,
        openness,
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT OR",
        "OR MIT",
        "MIT BSD",
        "(MIT",
        "MIT)",
        "a (b)",
        "a WITH (b)",
        "(a OR b) WITH c",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert evaluate("(" * 5000 + "MIT" + ")" * 5000) == (1.0, {"mit"})
