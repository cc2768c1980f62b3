"""An exact n-gram Jaccard self-join by vertical partitioning, based on Rong et al., FS-Join (2017).

The global n-gram ordering is range-partitioned into equally weighted fragments, and each set is split
into one segment per fragment. A candidate pair's overlap is computed per fragment and summed.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, struct

from cabgrid.llm.components import merge_components, with_root
from cabgrid.llm.ngram_sets import HASH_BITS, SKETCH_WORDS, build_ordered_sets
from cabgrid.llm.tables import (
    transform_preserving_columns,
    materialize,
    hash_join_metadata,
)
from cabgrid.sources.scratch import temporary_folder
from cabgrid.sources.tables import empty_table

# Number of probes per posting list in the first pass, and the growth factor for each later pass.
_PROBES = 32
# Number of postings for one n-gram that a task compares a probe against.
_POSTINGS_PER_TASK = 512
_DIGEST = "unhex(md5(coalesce(text, '')))"


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: words per n-gram and minimum similarity. The other three only affect partitioning."""

    n: int = 5
    threshold: float = 0.8
    fragments: int = 8
    block_bytes: int = 8 * 2**20
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.n < 1 or self.fragments < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "n and fragments must be at least 1, and the threshold above 0 and at most 1"
            )
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding never excludes a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)


def similarity_groups(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct word n-grams, or its whole word sequence if it has fewer than `n` words; n-grams are
    compared by hash. Two documents are linked if their Jaccard similarity meets the threshold.
    Returns `doc_id`, `n_shingles`, `component_id` (the minimum `doc_id`) and `component_size`.

    Exact duplicates are collapsed before the join, and texts already known to share a component are not
    compared, so the cost of a large cluster of exact or near-duplicates is linear in its size.

    A null, empty or blank text has an empty set and forms its own component. Texts are never truncated,
    and the threshold is inclusive. There is one output row per input row, including duplicates. Null
    ids sort last, so `component_id` is null only if every `doc_id` in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    return _build_similarity_groups(docs, join).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one row with the minimum `doc_id` per similarity group, preserving all columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical = (
            _build_similarity_groups(df, join)
            .filter("is_first")
            .groupBy(struct("doc_id", "digest").alias("row"))
        )
        canonical = materialize(
            canonical.agg(expr("count_if(n_shingles > 0) > 1 AS repeated"))
        )
        keyed = df.withColumn("row", expr(f"struct(doc_id, {_DIGEST} AS digest)"))
        unique_rows = hash_join_metadata(
            keyed, canonical.filter("NOT repeated"), "row", "left_semi"
        )
        if canonical.filter("repeated").isEmpty():
            return unique_rows
        return unique_rows.union(
            hash_join_metadata(
                keyed, canonical.filter("repeated"), "row", "left_semi"
            ).dropDuplicates(["row"])
        )

    return transform_preserving_columns(docs, deduplicate)


def count_similar_docs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of other rows linked to each (see `similarity_groups`).

    Exact duplicates are counted without generating pairs. Every link between distinct texts must still
    be found, so a large cluster of near-duplicates costs far more than in `similarity_groups`.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        sizes, sets = _build_sizes_and_sets(docs, join, temp_dir)
        candidate_sets = sets.filter("unshared IS NOT NULL")
        postings = candidate_sets.selectExpr(
            "*", "node AS root", "true AS is_probe", "explode(prefix) AS rank"
        )
        posting_counts = materialize(
            postings.groupBy("rank").agg(expr("count(*) AS holders")), temp_dir
        )
        pairs = materialize(
            _generate_candidate_pairs(
                postings.join(posting_counts, "rank"), join.ratio
            ).distinct(),
            temp_dir,
        )
        edges = _similar(
            pairs,
            materialize(_compute_segments(candidate_sets, join.fragments), temp_dir),
            join,
        )

        text_counts = materialize(
            sizes.groupBy("digest")
            .count()
            .join(sets.select("digest", "node", "size"), "digest"),
            temp_dir,
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, one, other, other, one) AS (partner, node)"
        ).join(text_counts, "node")
        neighbor_counts = (
            symmetric_edges.groupBy("partner").sum("count").toDF("node", "partners")
        )
        docs_with_counts = sizes.join(
            text_counts.join(neighbor_counts, "node", "left"), "digest"
        )
        return materialize(
            docs_with_counts.selectExpr(
                "doc_id", "if(size = 0, 0, count - 1 + zeroifnull(partners)) AS n_links"
            )
        )


def _build_sizes_and_sets(
    docs: DataFrame, join: JaccardJoin, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id`, `digest` and `bytes`, and the ordered n-gram sets of the distinct texts."""
    texts = docs.selectExpr(
        "doc_id", f"{_DIGEST} AS digest", "cast(coalesce(text, '') AS binary) AS text"
    )
    sizes = materialize(
        texts.selectExpr("doc_id", "digest", "length(digest) + length(text) AS bytes"),
        temp_dir,
    )
    sets = build_ordered_sets(
        texts, sizes, join.n, join.ratio, join.block_bytes, join.fan_out, temp_dir
    )
    return sizes, materialize(sets, temp_dir)


def _build_similarity_groups(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        sizes, sets = _build_sizes_and_sets(docs, join, temp_dir)
        roots = _cluster_sets(sets.filter("unshared IS NOT NULL"), join, temp_dir)
        sets_with_roots = with_root(
            sets.select("digest", "node", "size"), "node", roots, "root"
        )
        members = materialize(
            sizes.join(sets_with_roots, "digest").select(
                "doc_id", "digest", "size", "root"
            )
        )
    groups = members.groupBy("root").agg(
        expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first"),
        expr("count(*) AS members"),
    )
    return members.join(materialize(groups), "root").selectExpr(
        "doc_id",
        "digest",
        "size AS n_shingles",
        "if(size = 0, doc_id, first.doc_id) AS component_id",
        "if(size = 0, 1, members) AS component_size",
        "size = 0 OR doc_id <=> first.doc_id AND digest = first.digest AS is_first",
    )


def _cluster_sets(sets: DataFrame, join: JaccardJoin, temp_dir: str) -> DataFrame:
    """Return the `root` of each linked `node`. Only sets whose prefixes share an n-gram are candidates.

    The sets in each n-gram's posting list are first compared with a single leader, which merges most
    near-duplicates. If a list still spans several components, some sets outside the largest become
    probes: they are compared with all postings in other components, then removed from the list. Each
    pass uses more probes, until no list spans two components.
    """
    segments = materialize(_compute_segments(sets, join.fragments), temp_dir)
    roots = empty_table(sets.sparkSession, {"node": "long", "root": "long"})
    postings = sets.selectExpr("node", "explode(prefix) AS rank")
    leaders = materialize(
        postings.groupBy("rank").agg(F.min("node").alias("leader")), temp_dir
    )
    postings = materialize(
        postings.join(leaders, "rank").filter("node != leader"), temp_dir
    )
    pairs = postings.selectExpr("leader AS one", "node AS other")
    num_probes = _PROBES
    while True:
        pairs = materialize(pairs.distinct(), temp_dir)
        if not pairs.isEmpty():
            roots = merge_components(roots, _similar(pairs, segments, join), temp_dir)
        postings = with_root(postings.select("rank", "node"), "node", roots, "root")
        unresolved_lists = materialize(
            _find_unresolved_posting_lists(postings), temp_dir
        )
        if unresolved_lists.isEmpty():
            return roots
        postings = materialize(
            _with_probes(postings.join(unresolved_lists, "rank"), num_probes), temp_dir
        )
        pairs = _generate_candidate_pairs(
            postings.join(sets.select("node", "size", "unshared", "sketch"), "node"),
            join.ratio,
        )
        postings = postings.filter(f"outsiders > {num_probes} AND NOT is_probe")
        num_probes = num_probes * _PROBES


def _compute_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Range-partition the sets' n-grams into balanced fragments, using a histogram of at most 8192 bins."""
    shift = HASH_BITS - 6
    histogram = (
        sets.selectExpr("explode(ranks) AS rank")
        .groupBy(shiftright("rank", shift))
        .count()
    )
    bins, counts = np.array(sorted(histogram.collect()) or [(0, 0)]).T
    split_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, fragments) * counts.sum() / fragments
    )
    bounds = [0, *(bins[split_indices] << shift).tolist(), 2**63]
    segment_exprs = ", ".join(
        f"filter(ranks, r -> r BETWEEN {low} AND {high - 1})"
        for low, high in zip(bounds, bounds[1:])
    )
    segments = sets.selectExpr(
        "node", "size", f"posexplode(array({segment_exprs})) AS (fragment, segment)"
    )
    return segments.filter("size(segment) > 0")


def _similar(pairs: DataFrame, segments: DataFrame, join: JaccardJoin) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
    left_segments = segments.toDF("one", "one_size", "fragment", "one_segment")
    right_segments = segments.toDF("other", "other_size", "fragment", "other_segment")
    partial_overlaps = pairs.join(right_segments, "other").join(
        left_segments, ["one", "fragment"]
    )
    overlaps = partial_overlaps.groupBy("one", "other", "one_size", "other_size").agg(
        expr("sum(size(array_intersect(one_segment, other_segment))) AS overlap")
    )
    numerator, denominator = join.ratio.as_integer_ratio()
    return overlaps.filter(
        f"{denominator} * overlap >= {numerator} * (one_size + other_size - overlap)"
    ).select("one", "other")


def _find_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Find the n-grams whose posting lists span multiple components.

    `holders` is the list's length, `largest` is the root with the most postings, and `outsiders` counts
    the remaining postings.
    """
    component_counts = postings.groupBy("rank", "root").count()
    list_stats = component_counts.groupBy("rank").agg(
        expr("sum(count) AS holders"),
        expr("sum(count) - max(count) AS outsiders"),
        expr("max(struct(count, root)).root AS largest"),
    )
    return list_stats.filter("outsiders > 0")


def _with_probes(postings: DataFrame, num_probes: int) -> DataFrame:
    """Flag about `num_probes` postings outside each list's largest component, or all if there are no more.

    Sampling is by node hash, which is the same in every list, so the lists generate the same pairs.
    """
    sample_expr = f"pmod(xxhash64(node), {2**52}) / {2**52}"
    return postings.selectExpr(
        "*",
        f"root != largest AND {sample_expr} * outsiders <= {num_probes} AS is_probe",
    )


def _generate_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair probes with postings in other components, pruning pairs that cannot meet the threshold.

    The symmetric difference is at least the number of n-grams unique to a single text, plus the Hamming
    distance between the sketches. Long posting lists are salted to spread them across tasks.
    """
    num_salts = f"ceil(holders / {_POSTINGS_PER_TASK})"
    probes = (
        postings.filter("is_probe")
        .selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS salt")
        .alias("p")
    )
    salted_postings = postings.selectExpr(
        "*", f"pmod(hash(node), {num_salts}) AS salt"
    ).alias("h")
    hamming_distance = " + ".join(
        f"bit_count(p.sketch[{word}] ^ h.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    min_difference = (
        f"greatest(abs(p.size - h.size), p.unshared + h.unshared + {hamming_distance})"
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        probes.join(salted_postings, ["rank", "salt"])
        .filter("p.root != h.root AND (p.node < h.node OR NOT h.is_probe)")
        .filter(
            f"{denominator + numerator} * {min_difference} <= {denominator - numerator} * (p.size + h.size)"
        )
        .selectExpr("least(p.node, h.node) AS one", "greatest(p.node, h.node) AS other")
    )
