"""Test repetition coverage metrics against a pure-Python reference implementation."""

import random
from collections import Counter

from cabgrid.llm.queries import repetition_quality
from cabgrid.llm.repetition import filter_by_quality, quality_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    random_text,
    read_sample_rows,
    table,
    sort_rows,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
COUNT_COLUMNS += ["n_lines", "dup_line_chars", "dup_5gram_chars", "dup_10gram_chars"]


def reference_counts(doc_id, text):
    text = text or ""
    words = WHITESPACE_TOKEN_PATTERN.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if WHITESPACE_TOKEN_PATTERN.search(line)
    )

    def find_repeated_positions(n, include_first):
        starts_by_ngram = {}
        for i in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[i : i + n]), []).append(i)
        repeats = (
            starts[not include_first :]
            for starts in starts_by_ngram.values()
            if len(starts) > 1
        )
        return {i + offset for starts in repeats for i in starts for offset in range(n)}

    n_repeated = len(find_repeated_positions(3, include_first=True))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        line_counts.total() - len(line_counts),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
        line_counts.total(),
        sum(
            (count - 1) * len("".join(WHITESPACE_TOKEN_PATTERN.findall(line)))
            for line, count in line_counts.items()
        ),
        *(
            sum(len(words[i]) for i in find_repeated_positions(n, include_first=False))
            for n in (5, 10)
        ),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "longer-than-sixteen-bytes-1",
        "longer-than-sixteen-bytes-2",
        "#|",
        "\n",
        "\n",
        "\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 80_000) + "\n" + random_text(1, 30),
        "x" * 700_000,
        "a " * 5000,
    ]
    texts += [
        " ".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)
    ]
    rows = [*enumerate(texts), (None, "no id here"), (7, "same id"), (7, "same id")]
    assert sort_rows(
        quality_report(table(spark, rows)).select(COUNT_COLUMNS)
    ) == sort_rows([reference_counts(*row) for row in rows])


def test_counts_and_filter_accuracy_on_sample_corpus(spark, sample_dir, sample_docs):
    report = repetition_quality(spark, sample_dir)
    assert sort_rows(report.select(COUNT_COLUMNS)) == sort_rows(
        [reference_counts(*row) for row in sample_docs]
    )
    quality_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in report.filter("n_words >= 50").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_reports_failed_rules_and_accepts_values_at_threshold(spark):
    texts = [
        random_text(1, 50),
        random_text(1, 49),
        " ".join([random_text(2, 13), random_text(3, 26), random_text(2, 13)]),
        " ".join([random_text(2, 13), random_text(3, 25), random_text(2, 13)]),
        "\n".join([random_text(4, 200), *[random_text(5, 30)] * 4]),
        random_text(6, 100).replace(" ", " # ", 30),
    ]
    report = {
        row.doc_id: row
        for row in quality_report(table(spark, list(enumerate(texts)))).collect()
    }
    assert [report[doc_id].kept for doc_id in range(6)] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert [report[doc_id].failed_rules for doc_id in (1, 3, 5)] == [
        ["too_short"],
        ["repeated_words"],
        ["symbols"],
    ]
    assert not report[4].base_failed
    assert report[4].failed_rules[:3] == [
        "duplicate_lines",
        "duplicate_line_chars",
        "duplicate_5grams",
    ]


def test_filter_keeps_all_columns(spark):
    docs = table(
        spark, [(1, random_text(1, 60)), (None, random_text(2, 60)), (3, None)]
    )
    assert sort_rows(filter_by_quality(docs)) == [
        (1, random_text(1, 60), *CONFLICTING_COLUMNS),
        (None, random_text(2, 60), *CONFLICTING_COLUMNS),
    ]
    assert filter_by_quality(docs).columns == docs.columns


def test_empty_table_and_null_text(spark):
    assert quality_report(table(spark, [])).count() == 0
    assert sort_rows(
        quality_report(table(spark, [(1, None)])).select(COUNT_COLUMNS)
    ) == [reference_counts(1, None)]
