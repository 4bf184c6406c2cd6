"""Test that reports with reference SQL match it exactly, including on edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedgauge.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
}


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, sample, tmp_path, report):
    with duckdb.connect() as connection:
        for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
            table = pq.read_table(f"{sample}/{name}.parquet")
            edge_case_rows = [
                {id_column: -1 - n, "text": text}
                for n, text in enumerate(EDGE_CASE_TEXTS * 2)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = pa.table(connection.sql(REFERENCE_SQL[report]))
    actual = report(spark, str(tmp_path)).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)
