"""Test template-based line deduplication against a reference implementation and known results."""

import math
import random
import re
from collections import Counter, defaultdict

from cabgrid.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    line_report,
    recurring_templates,
)
from cabgrid.llm.queries import template_line_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    random_text,
    table,
    sort_rows,
)


def reference_report(rows, tree):
    texts_by_line = defaultdict(set)
    field_counts = Counter()
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for line in filter(WHITESPACE_TOKEN_PATTERN.search, (text or "").split("\n")):
            texts_by_line[line].add(text)

    def extract_fields(line):
        tokens = WHITESPACE_TOKEN_PATTERN.findall(line)
        path = tuple(
            "<*>" if re.search("[0-9@/]", token) else token
            for token in tokens[: tree.leading_tokens]
        )
        return [(len(tokens), path, i, token) for i, token in enumerate(tokens)]

    def build_template(line):
        counts = [
            field_counts[field] * (field_counts[field] >= tree.min_texts)
            for field in extract_fields(line)
        ]
        support = sorted(counts, reverse=True)[
            math.ceil(tree.similarity * len(counts)) - 1
        ]
        return support and tuple(
            field[3] if 2 * count > support else "<*>"
            for field, count in zip(extract_fields(line), counts)
        )

    for line, texts in texts_by_line.items():
        field_counts.update(dict.fromkeys(extract_fields(line), len(texts)))
    templates = {line: build_template(line) for line in texts_by_line}
    for line, texts in texts_by_line.items():
        texts_by_template[templates[line]] |= texts
    recurring_lines = {
        line
        for line, template in templates.items()
        if template and len(texts_by_template[template]) >= tree.min_texts
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [line for line in lines if line not in recurring_lines]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def make_posts(count):
    """Generate synthetic posts that share a footer template with variable fields."""
    footer = "{}/05 posted by {} in the news section with {} comments"
    return [
        (
            i,
            f"{random_text(i, 20)}\n\n{footer.format(i, random_text(100 + i, 1), 3 * i)}",
        )
        for i in range(count)
    ]


def test_masks_variable_fields_and_drops_template_lines(spark):
    docs = table(spark, make_posts(5))
    assert sort_rows(recurring_templates(docs)) == [
        ("<*> posted by <*> in the news section with <*> comments", 5, 5)
    ]
    assert sort_rows(line_report(docs)) == [
        (i, 3, 1, f"{random_text(i, 20)}\n") for i in range(5)
    ]


def test_ignores_duplicate_docs_intra_doc_repeats_and_shared_prefixes(spark):
    rows = [
        *make_posts(4) * 3,
        (9, "again and again\n" * 9),
        *((20 + i, f"It was a {random_text(i, 4)}") for i in range(9)),
    ]
    assert line_report(table(spark, rows)).where("n_dropped > 0").count() == 0


def test_keep_first_retains_first_occurrence_and_drops_emptied_docs(spark):
    rows = [
        *make_posts(5),
        (50, make_posts(1)[0][1]),
        (None, make_posts(7)[6][1]),
        (60, make_posts(9)[8][1].split("\n", 1)[1]),
        (70, None),
    ]
    docs = table(spark, rows)
    cleaned = drop_recurring_lines(docs, keep_first=True)
    stripped = [
        (doc_id, text.rsplit("\n", 1)[0]) for doc_id, text in [*rows[1:5], rows[6]]
    ]
    assert sort_rows(cleaned) == sort_rows(
        [(*row, *CONFLICTING_COLUMNS) for row in [rows[0], rows[5], rows[8], *stripped]]
    )
    assert cleaned.columns == docs.columns


def test_report_matches_reference_on_edge_cases(spark):
    rng = random.Random(7)
    tree = TemplateTree(leading_tokens=1, similarity=0.75, min_texts=3)
    tokens = [
        "a",
        "a",
        "a",
        "b",
        "é",
        "7",
        "x@y",
        "<*>",
        "\t",
        "c\r",
        "\n",
        "\n",
        *random_text(1, 12).split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(tokens, k=rng.randint(1, 60))) for _ in range(200)),
    ]
    texts += [f"{random_text(2, 9000)} {i}" + "\nshort" * 30_000 for i in range(3)]
    rows = [*enumerate(texts), *[(None, texts[20])] * 2, (3, texts[21])]
    assert sort_rows(line_report(table(spark, rows), tree)) == sort_rows(
        list(reference_report(rows, tree))
    )


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, record, sample_dir, sample_docs
):
    with record() as execution:
        report = sort_rows(template_line_dedup(spark, sample_dir))
    assert not [
        step
        for step in execution.step_names()
        if re.search("Python|Pandas|Arrow|RDD", step)
    ]
    assert report == sort_rows(list(reference_report(sample_docs, TemplateTree())))
    assert 0 < sum(row[2] for row in report) < 0.2 * sum(row[1] for row in report)


def test_empty_table(spark):
    assert line_report(table(spark, [])).count() == 0
