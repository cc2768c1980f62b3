"""Test that corpus queries match their reference SQL, where available."""

import pytest

from cabgrid.llm import queries
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "url_verdicts", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(
        sample_dir, queries.get_reference_sql(name), ["documents", "benchmark", "pages"]
    )
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
