"""Integration tests for the five-stage pipeline: each stage removes only the data it targets."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from cabgrid.llm.tables import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, sort_rows

LONG = (20, random_text(20, 40_000))
NAMELESS = (None, random_text(21, 60))
REPEATED = (22, random_text(22, 60))
DUPLICATE_ID_ROW = (22, random_text(23, 60))
CONTAMINATED_ROW = (24, f"{random_text(24, 60)} {random_text(99, 10)}")
VALID_ROWS = [LONG, NAMELESS, REPEATED, DUPLICATE_ID_ROW]
SHORT_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]
EDGE_CASE_ROWS = [*VALID_ROWS, REPEATED, CONTAMINATED_ROW, *SHORT_ROWS]


def write_tables(spark, data_dir, rows):
    table(spark, rows).withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, random_text(99, 30))], ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer):
    clean_texts = {i: random_text(i, 900) for i in range(6)}
    rows = [
        (doc_id, f"{text}\nPage {doc_id} of our little web site")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (10, "buy now " * 90),
        (11, clean_texts[3]),
        (12, random_text(4, 850)),
        (13, f"{random_text(13, 60)} {random_text(99, 10)}"),
    ]
    docs = input_docs = write_tables(
        spark, tmp_path, rows + [rows[2], *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    expected_ids_by_stage = [
        [*clean_texts, 2, 11, 12, 13],
        [*clean_texts, 2, 11, 12, 13],
        [*clean_texts, 13],
        [*clean_texts],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(expected_ids)
        assert docs.filter("n_chars != length(text)").isEmpty()

    ids_by_doc = {}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == {**clean_texts, 0: rows[0][1]}


def test_output_is_empty_when_first_stage_drops_all_rows(spark, tmp_path):
    write_tables(spark, tmp_path, list(enumerate(EDGE_CASE_TEXTS)))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.quality_rules, [*VALID_ROWS, REPEATED, CONTAMINATED_ROW]),
        (corpus_pipeline.line_dedup, EDGE_CASE_ROWS),
        (corpus_pipeline.near_duplicates, [*VALID_ROWS, CONTAMINATED_ROW, *SHORT_ROWS]),
        (corpus_pipeline.decontamination, [*VALID_ROWS, REPEATED, *SHORT_ROWS]),
    ],
)
def test_each_filter_handles_edge_cases_in_isolation(spark, tmp_path, stage, survivors):
    docs = write_tables(spark, tmp_path, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    rows_by_key = {row[:2]: row for row in docs.collect()}
    filtered = stage(spark, docs, str(tmp_path))
    assert filtered.dtypes == docs.dtypes
    assert sort_rows(filtered) == sort_rows([rows_by_key[key] for key in survivors])


def test_packing_handles_edge_cases_in_isolation(spark, tmp_path, tokenizer):
    pieces = corpus_pipeline.packing(
        spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        [(piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0]
    ) == sort_rows(token_counts)
    assert sum(piece.length for piece in pieces) == sum(
        count for _, count in token_counts
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, tokenizer
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error("stopped by the test").cast("string")
        )

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        corpus_pipeline.main(
            [
                f"--data={tmp_path}",
                f"--work={tmp_path}/work",
                f"--output={tmp_path}/out",
            ]
        )

    write_tables(spark, tmp_path, [REPEATED, *SHORT_ROWS])
    with pytest.raises(Exception, match="stopped by the test"):
        run_pipeline(corpus_pipeline.quality_rules, failing_stage)
    run_pipeline(failing_stage, corpus_pipeline.packing)
    (sequence,) = pq.read_table(tmp_path / "out").to_pylist()
    ids = np.frombuffer(sequence["ids"], "<u4")
    assert (
        len(ids) == 2048
        and tokenizer.decode(ids[: sequence["n_tokens"] - 1].tolist()) == REPEATED[1]
    )
