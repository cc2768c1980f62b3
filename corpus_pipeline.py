"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, including extra ones, and empty input produces
empty output. Null IDs and nulls in other columns are passed through, and every stage handles
text of any length without truncation.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabgrid.llm.decontamination import decontaminate
from cabgrid.llm.jaccard_join import drop_near_duplicates
from cabgrid.llm.line_templates import drop_recurring_lines
from cabgrid.llm.packing import join_sequences, pack_documents
from cabgrid.llm.queries import read_corpus_table
from cabgrid.llm.repetition import filter_by_quality
from cabgrid.llm.tables import load_or_materialize
from cabgrid.session import build_session
from cabgrid.sources.scratch import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive or symbol-heavy.

    Documents exactly at a threshold pass. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and recompute `n_chars`.

    A document is dropped only if it consists entirely of such lines. Null and empty texts are unchanged.
    Duplicate rows count as one document and get the same edits; ties on ID are broken by hash.
    """
    deduplicated_df = drop_recurring_lines(docs, keep_first=True)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are kept once, and ties on ID are broken by hash. A row with a null ID is kept only
    if every ID in its cluster is null. Documents with no words never match, so they are all kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept.

    Shorter benchmark items match only if they appear in full. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the segments with their token IDs.

    Null or empty text yields only the end-of-document token. Duplicate rows are each packed separately.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Outputs go to `work_dir`, which defaults to a new shared scratch path. Reusing an interrupted run's
    `work_dir` resumes after its last completed stage, so use a new one whenever the input tables change.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus as padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the documents and the benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    parser.add_argument(
        "--work", help="folder for each stage's result; give it again to resume a run"
    )
    args = parser.parse_args(argv)
    join_sequences(run(build_session(), args.data, args.work)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
