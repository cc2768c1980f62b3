"""Test running a corpus query from the command line."""

import pyarrow.parquet as pq

from cabgrid.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, sample_dir, sample_docs, tmp_path):
    main(["license_scan", "--data", sample_dir, "--output", str(tmp_path / "licenses")])
    assert pq.read_table(tmp_path / "licenses").num_rows == len(sample_docs)
