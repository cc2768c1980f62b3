"""Predefined corpus queries. Each takes a SparkSession and a directory with the Parquet tables below.

| table | columns |
| --- | --- |
| `documents` | `doc_id`, `text` |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cabgrid.llm.decontamination import find_benchmark_hits
from cabgrid.llm.jaccard_join import JaccardJoin, similarity_groups
from cabgrid.llm.licenses import license_report
from cabgrid.llm.line_templates import line_report
from cabgrid.llm.packing import pack_documents
from cabgrid.llm.repeated_spans import remove_repeated_spans
from cabgrid.llm.repetition import quality_report
from cabgrid.llm.token_files import count_tokens, write_token_files
from cabgrid.llm.url_rules import apply_url_rules
from cabgrid.llm.warc import extract_page_id, read_warc, write_warc
from cabgrid.sources.scratch import new_scratch_path

# Allowlist and blocklist entries for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return quality_report(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as flat token files, and count each document's tokens from those files."""
    output_dir = new_scratch_path(spark, "tokens")
    manifest = write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )
    counts = count_tokens(spark, output_dir).join(
        manifest, ["file", "document"], "full"
    )
    return counts.select("doc_id", "n_tokens", "terminated")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_hits(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result for each document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "cast(size(span_starts) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and how permissive they are."""
    return license_report(read_corpus_table(spark, data_dir, "documents")).drop(
        "expressions"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page, along with the matching URL rule."""
    values_sql = ", ".join(map(str, URL_RULES))
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(host, path, verdict)"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), JaccardJoin(n=3, threshold=0.9)
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across the corpus."""
    return line_report(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir, payloads=False).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


ALL_QUERIES = (
    repetition_quality,
    token_counts,
    benchmark_contamination,
    repeated_spans,
    license_scan,
    url_verdicts,
    packed_pieces,
    near_duplicate_groups,
    template_line_dedup,
    warc_round_trip,
)
