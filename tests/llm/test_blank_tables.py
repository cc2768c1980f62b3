"""Test that operators return one well-defined output row for each all-null input row."""

import pytest

from cabgrid.llm.jaccard_join import similarity_groups
from cabgrid.llm.line_templates import line_report
from cabgrid.llm.packing import pack_documents
from cabgrid.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import table, sort_rows


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (similarity_groups, [(None, 0, None, 1)] * 2),
        (line_report, [(None, 0, 0, None)] * 2),
        (remove_repeated_spans, [(None, 0, 0, [], [], b"")] * 2),
        (
            lambda docs: pack_documents(docs).select("doc_id", "offset", "length"),
            [(None, 0, 1), (None, 1, 1)],
        ),
    ],
)
def test_handles_all_null_rows(spark, operator, expected):
    assert sort_rows(operator(table(spark, [(None, None)] * 2))) == expected
