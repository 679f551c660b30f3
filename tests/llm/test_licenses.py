"""Tests for license scanning against a word-by-word search. All notices and tags here are synthetic."""

import pytest

from driftgauge.llm.license_terms import evaluate_postfix, to_postfix
from driftgauge.llm.licenses import scan_licenses
from driftgauge.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    split_plain_words,
    generate_text,
    sample_rows,
)

BASE_LABELS = {
    (b"mit", b"license"): "mit",
    (b"apache", b"license"): "apache",
    (b"general", b"public", b"license"): "gpl",
}


def expected_license_report(rows) -> list[tuple]:
    results = []
    for doc_id, words in (
        (doc_id, tuple(split_plain_words(text))) for doc_id, text in rows
    ):
        matches = {
            start: label
            for start in range(len(words))
            for phrase, label in BASE_LABELS.items()
            if words[start : start + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        results.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    return sort_rows(results)


def test_finds_base_phrases_in_sample_documents_and_edge_case_rows(
    spark, sample_tables, tmp_path
):
    texts = [
        "MIT\n-- License;mit_license",
        "ends with mit",
        "license follows",
        "submit license",
        "mit licenseé",
    ]
    texts += [
        "GNU Lesser General Public License",
        f"{generate_text(50_000, 1)} Apache License",
    ]
    rows = [*sample_rows(sample_tables), *EDGE_CASE_ROWS, *enumerate(texts)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in report) == expected_license_report(rows)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_most_restrictive_grant_determines_score(spark):
    expected = {
        None: ([], 0.0),
        "All rights reserved.": (["proprietary"], 0.0),
        "All rights reserved. Released under the MIT License.": (
            ["proprietary", "mit"],
            0.9,
        ),
        "MIT licence, pictures CC BY-NC 4.0": (["mit", "cc-by-nc"], 0.1),
        "GNU Lesser General Public License": (["lgpl", "gpl"], 0.6),
        "/* SPDX-License-Identifier: GPL-2.0+ OR MIT */ and so on": (
            ["gpl", "mit"],
            0.9,
        ),
        "SPDX-License-Identifier: MIT\nAND the next line": (["mit"], 0.9),
        "SPDX-License-Identifier: (MIT": (["unknown"], 0.0),
        "SPDX-License-Identifier": (["unknown"], 0.0),
    }
    rows = scan_licenses(make_documents(spark, list(enumerate(expected)))).collect()
    actual = {
        row.text: (
            [label for mention in row.mentions for label in mention.labels],
            row.reuse_score,
        )
        for row in rows
    }
    assert actual == expected


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "expression, freedom",
    [
        ("mit or gpl-3.0 and cc-by-nc-4.0", 0.9),
        ("(mit or gpl-3.0) and cc-by-nc-sa-4.0", 0.1),
        ("gpl-3.0 and cc-by-nc-4.0 or mpl-2.0", 0.6),
        ("mit and gpl-2.0-only with classpath-exception-2.0", 0.6),
        ("gpl-2.0 with unheard-of-exception", 0.4),
        ("licenseref-ours or bsd-3-clause.", 0.9),
        ("mitten", 0.0),
        pytest.param("(" * 5000 + "cc0-1.0" + ")" * 5000, 1.0, id="deeply nested"),
    ],
)
def test_expressions_follow_operator_precedence(expression, freedom):
    assert evaluate_postfix(to_postfix(expression.encode())).freedom == freedom


@pytest.mark.parametrize(
    "expression", ["", "or mit", "mit and", "(mit", "()", "mit with (a or b)"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_postfix(to_postfix(expression.encode()))
