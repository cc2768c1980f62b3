"""Test Jaccard similarity groups against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from cabgrid.llm import jaccard_join
from cabgrid.llm.components import merge_components
from cabgrid.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    count_similar_docs,
    similarity_groups,
)
from cabgrid.llm.queries import near_duplicate_groups
from cabgrid.sources.tables import empty_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    ascii_lower,
    random_text,
    table,
    sort_rows,
)


def reference_groups(rows, n, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    tokenized = [
        WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        small, large = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        overlap = (
            len(small & large)
            if denominator * len(small) >= numerator * len(large)
            else 0
        )
        if overlap and denominator * overlap >= numerator * (
            len(small) + len(large) - overlap
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    member_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min(member_ids[i], default=None),
            len(groups[i]),
        )
        for i in range(len(rows))
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "one\ttwo",
        "two one",
        "a a a",
        "a a a a a",
        "É x y",
        "é x y",
    ]
    texts += [
        random_text(1, 11),
        random_text(1, 12),
        random_text(2, 10),
        random_text(2, 11),
        random_text(3, 60_000),
        random_text(3, 55_000),
    ]
    texts += [random_text(4, n_words) for n_words in range(100, 200, 7)]
    rows = [
        *enumerate(texts),
        (None, random_text(1, 12)),
        (None, random_text(5, 30)),
        (3, random_text(6, 30)),
        (3, random_text(6, 30)),
    ]
    groups = similarity_groups(table(spark, rows), JaccardJoin(n=3, threshold=0.9))
    assert sort_rows(groups) == sort_rows(reference_groups(rows, 3, 0.9))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(1, 0.75, fragments=3, block_bytes=2000),
        JaccardJoin(2, 0.5, fragments=1),
    ],
)
def test_long_posting_lists_with_many_small_groups(spark, join):
    rng = random.Random(8)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnopqrstuvwx"[:: join.n**2], k=12)))
        for i in range(500)
    ]
    assert sort_rows(similarity_groups(table(spark, rows), join)) == sort_rows(
        reference_groups(rows, join.n, join.threshold)
    )


def test_groups_match_reference_with_multi_hop_frequency_aggregation(spark):
    rows = [(i, random_text(i % 70, 60 + i // 70 * 5)) for i in range(200)] + list(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    groups = similarity_groups(
        table(spark, rows), JaccardJoin(block_bytes=3000, fan_out=3)
    )
    assert sort_rows(groups) == sort_rows(reference_groups(rows, 5, 0.8))


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(9)
    pair_counts = []
    original_similar = jaccard_join._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_similar", spy_similar)
    rows = [
        (i, apply_random_edits(random_text(1, 150), rng, i % 2)) for i in range(4000)
    ]
    groups = similarity_groups(table(spark, rows))
    assert sort_rows(groups.select("component_id", "component_size").distinct()) == [
        (0, 4000)
    ]
    assert sum(pair_counts) < 10 * len(rows)


def test_groups_match_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    assert sort_rows(near_duplicate_groups(spark, sample_dir)) == sort_rows(
        reference_groups(sample_docs, 3, 0.9)
    )


def test_counts_similar_docs_per_row(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.sample("abcdefghi", rng.randint(0, 9)))) for i in range(200)
    ]
    rows += [(None, None), *rows[:3]]
    word_sets = [set((text or "").split()) for _, text in rows]
    neighbor_counts = [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in word_sets)
            - 1
            if left
            else 0
        )
        for left in word_sets
    ]
    expected = [(doc_id, count) for (doc_id, _), count in zip(rows, neighbor_counts)]
    assert sort_rows(
        count_similar_docs(table(spark, rows), JaccardJoin(n=1))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, random_text(1, 100)),
        (2, random_text(1, 95)),
        (None, random_text(1, 99)),
        (7, None),
        (8, ""),
        *[(9, random_text(2, 9))] * 3,
    ]
    docs = table(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert sort_rows(deduplicated) == [
        (*rows[i], *CONFLICTING_COLUMNS) for i in (1, 3, 4, 5)
    ]
    assert deduplicated.columns == docs.columns


def test_empty_table(spark):
    assert similarity_groups(table(spark, [])).count() == 0


def test_long_shuffled_chain_merges_into_one_component(spark, tmp_path):
    nodes = random.Random(1).sample(range(60), 60)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "one long, other long")
    roots = merge_components(
        empty_table(spark, {"node": "long", "root": "long"}), edges, str(tmp_path)
    )
    assert sort_rows(roots) == sort_rows([(node, 0) for node in range(1, 60)])
