"""Remove boilerplate lines by template mining, using only built-in DataFrame functions.

As in the Drain log parser (He et al., 2017), a fixed-depth tree routes each line to a leaf by its
token count and leading tokens. Drain then merges a leaf's lines one at a time. This implementation
aggregates token counts by position instead, so templates do not depend on line order and no leaf has
to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    when,
    zeroifnull,
)

from cabgrid.llm.tables import (
    transform_preserving_columns,
    materialize,
    hash_join_metadata,
)
from cabgrid.sources.scratch import temporary_folder

WILDCARD = "<*>"

_WHITE_SPACE = " \t\x0b\f\r"
# Leading tokens that contain a digit or look like an email, URL or path take the wildcard branch.
_VARIABLE_TOKEN_PATTERN = "[0-9@/]"
_ROW_KEY = (
    "named_struct('no_id', doc_id IS NULL, 'id', doc_id, 'content', xxhash64(text))"
)


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template mining and boilerplate detection.

    `leading_tokens` is the tree depth below the token count level. `similarity` is the minimum fraction
    of a line's tokens that must be constant. A template is recurring if it appears in at least
    `min_texts` distinct texts.
    """

    leading_tokens: int = 3
    similarity: float = 0.5
    min_texts: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or self.min_texts < 2
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "leading_tokens must be at least 0, min_texts 2, and similarity in (0, 1]"
            )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` that `line_report` drops, with its `n_texts` and `n_lines` counts."""
    with temporary_folder(docs.sparkSession, "templates") as temp_dir:
        lines, templates = _assign_templates(docs, tree, temp_dir)
        recurring = _find_recurring_templates(lines, tree).join(
            templates.select("template_id", "template").distinct(), "template_id"
        )
        return materialize(recurring.select("template", "n_texts", "n_lines"))


def line_report(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Drop lines with a recurring template. Return `doc_id`, `n_lines`, `n_dropped` and the cleaned `text`.

    Lines are split on line feeds and tokens on ASCII whitespace. Within a leaf, a line's support is the
    highest frequency reached by at least a `similarity` fraction of its tokens. A token is constant if
    its frequency is at least `min_texts` and over half that support; other tokens become wildcards.

    Exact duplicates count as one text, so neither duplicating a document nor repeating a line within it
    makes its lines boilerplate. With `keep_first`, a template's lines are kept in the text with the
    minimum `doc_id` and in that text's duplicates, so that no template is removed entirely.

    A null text stays null and has no lines. Blank lines are never dropped, and a text whose lines are
    all dropped becomes empty. Texts and lines are never truncated. There is one output row per input
    row, even if its `doc_id` is null or duplicated. Other columns are ignored, and empty input produces
    empty output. The `min_texts` threshold is inclusive, and `doc_id` ties are broken by content hash.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), tree, keep_first)
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Clean `text` as in `line_report`, preserving all columns. Drop rows that cleaning makes blank."""
    has_content = r"n_dropped = 0 OR text RLIKE '\\S'"
    return transform_preserving_columns(
        docs, lambda df: _clean_documents(df, tree, keep_first).filter(has_content)
    )


def _clean_documents(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    with temporary_folder(docs.sparkSession, "templates") as temp_dir:
        lines, _ = _assign_templates(docs, tree, temp_dir)
        lines_to_drop = lines.join(
            materialize(_find_recurring_templates(lines, tree), temp_dir), "template_id"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter("row.content != first.content")
        dropped_by_row = materialize(
            lines_to_drop.groupBy("row").agg(collect_set("number").alias("dropped"))
        )
    docs_with_lines = hash_join_metadata(
        docs.withColumn("row", expr(_ROW_KEY)), dropped_by_row, "row"
    ).withColumn("lines", split("text", "\n"))
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    )
    return docs_with_lines.withColumns(
        {
            "n_lines": zeroifnull(array_size("lines")).cast("long"),
            "n_dropped": zeroifnull(array_size("dropped")).cast("long"),
            "text": when(isnull("dropped"), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
        }
    )


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    template_stats = lines.groupBy("template_id").agg(
        expr("count(DISTINCT row.content) AS n_texts"),
        expr("count(*) AS n_lines"),
        expr("min(row) AS first"),
    )
    return template_stats.filter(col("n_texts") >= tree.min_texts)


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add a `tokens` column and filter out blank lines."""
    tokens = regexp_extract_all("line", lit(f"[^{_WHITE_SPACE}]+"), 0)
    return lines.filter(col("line").rlike(f"[^{_WHITE_SPACE}]")).withColumn(
        "tokens", tokens
    )


def _assign_templates(
    docs: DataFrame, tree: TemplateTree, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `template_id` of each line (`row`, `number`) that has a template, and the templates.

    Lines are shuffled as hashes. Their text is fetched once per distinct line, and only for leaves with
    at least `min_texts` distinct texts.
    """
    texts = docs.select(expr(_ROW_KEY).alias("row"), "text")
    lines = _with_tokens(
        texts.select("row", posexplode(split("text", "\n")).alias("number", "line"))
    )
    branch_lambda = (
        f"token -> if(token RLIKE '{_VARIABLE_TOKEN_PATTERN}', '{WILDCARD}', token)"
    )
    path_expr = f"transform(slice(tokens, 1, {tree.leading_tokens}), {branch_lambda})"
    hashed_lines = lines.selectExpr(
        "row",
        "number",
        f"xxhash64(size(tokens), {path_expr}) AS leaf",
        "xxhash64(line) AS wording",
    )
    hashed_lines = materialize(hashed_lines, temp_dir)
    leaf_counts = hashed_lines.groupBy("leaf").agg(
        expr("count(DISTINCT row.content) AS texts")
    )
    frequent_leaves = materialize(
        leaf_counts.filter(col("texts") >= tree.min_texts), temp_dir
    )
    hashed_lines = materialize(
        hashed_lines.join(frequent_leaves, "leaf", "left_semi"), temp_dir
    )

    distinct_lines = hashed_lines.groupBy("leaf", "wording").agg(
        expr("count(DISTINCT row.content) AS texts"),
        expr("min(struct(row, number)) AS place"),
    )
    lookups_by_row = distinct_lines.groupBy("place.row").agg(
        expr("collect_list(struct(leaf, wording, texts, place.number)) AS wanted")
    )
    source_docs = hash_join_metadata(texts, lookups_by_row, "row", "inner").select(
        "wanted", array(split("text", "\n")).alias("split")
    )
    # Bind the split text to a lambda variable so that Spark does not split it again for each line.
    lookup_lambda = "lines -> transform(wanted, w -> struct(w.leaf, w.wording, w.texts, lines[w.number] AS line))"
    line_texts = source_docs.selectExpr(
        f"inline(transform(split, {lookup_lambda})[0])"
    ).distinct()
    templates = materialize(
        _mine_templates(
            _with_tokens(materialize(line_texts, temp_dir)), tree, temp_dir
        ),
        temp_dir,
    )
    assignments = hashed_lines.join(
        templates.drop("template").dropna(), ["leaf", "wording"]
    )
    return (
        materialize(assignments.select("row", "number", "template_id"), temp_dir),
        templates,
    )


def _mine_templates(lines: DataFrame, tree: TemplateTree, temp_dir: str) -> DataFrame:
    """Derive templates from each leaf's distinct lines, weighted by document frequency (`texts`)."""
    tokens = lines.select(
        "leaf", "wording", "texts", posexplode("tokens").alias("position", "token")
    )
    token_counts = tokens.groupBy("leaf", "position", "token").agg(
        F.sum("texts").alias("uses")
    )
    frequent_tokens = materialize(
        token_counts.filter(col("uses") >= tree.min_texts), temp_dir
    )
    tokens_with_counts = tokens.join(
        frequent_tokens, ["leaf", "position", "token"], "left"
    )
    line_fields = tokens_with_counts.groupBy("leaf", "wording").agg(
        expr(
            "sort_array(collect_list(struct(position, token, zeroifnull(uses) AS uses))) AS fields"
        )
    )
    support_expr = f"sort_array(fields.uses, false)[cast(ceil({tree.similarity} * size(fields)) AS int) - 1]"
    lines_with_support = line_fields.withColumn("support", expr(support_expr))
    masked_tokens_expr = (
        f"transform(fields, f -> if(2 * f.uses > support, f.token, '{WILDCARD}'))"
    )
    templates = lines_with_support.selectExpr(
        "leaf",
        "wording",
        f"if(support > 0, array_join({masked_tokens_expr}, ' '), NULL) AS template",
    )
    return templates.selectExpr("*", "unhex(md5(template)) AS template_id")
