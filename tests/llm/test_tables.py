"""Tests for how the documents table is partitioned on read."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftbook.llm.tables import read_documents
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "file", ["documents.parquet", "documents.parquet/part-0.parquet"]
)
def test_repartitions_only_single_file_input_and_preserves_rows(spark, tmp_path, file):
    table = pa.table({"doc_id": [1, 1, None, 2], "text": ["a", "a", "b", None]})
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(table, tmp_path / file)
    docs_df = read_documents(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plan(docs_df)) == (file == "documents.parquet")
    assert collect_sorted_rows(docs_df) == collect_sorted_rows(table)
