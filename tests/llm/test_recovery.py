"""Test that results are unchanged when recomputed after executor data loss."""

import pytest

from feedgauge.llm import queries
from tests.llm.corpora import to_sorted_tuples
from tests.support import simulate_executor_data_loss, get_sample_source_path

REPORTS = [queries.packed_pieces, queries.repeated_passages, queries.near_duplicates]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_lost_stages_are_recomputed_deterministically(spark, report):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = report(session, get_sample_source_path("sf0.001"))
    rows_before_loss = to_sorted_tuples(result_df)
    simulate_executor_data_loss(spark)
    assert rows_before_loss and to_sorted_tuples(result_df) == rows_before_loss
