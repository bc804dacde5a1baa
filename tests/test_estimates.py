"""Test that approximate jobs match exact results within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import run_sql, query_unit_vectors
from tillsight.plans.reports.reach import approx_active_merchants
from tillsight.plans.search.saved_searches import approx_related_cases
from tillsight.plans.workload.latency import approx_latency_percentiles


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_merchant_counts_are_within_five_percent(
    spark, data_dir, warehouse, warehouse_dir
):
    _, rows = run_sql(
        data_dir,
        """
        SELECT grain, start::DATE, acquiring_region, count(DISTINCT merchant_id)
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                unnest([auth_timestamp, date_trunc('month', auth_timestamp), NULL]) AS start
            FROM authorisations JOIN merchants USING (merchant_id)
        ) GROUP BY ALL""",
    )
    exact = {row[:3]: row[3] for row in rows}
    estimates = approx_active_merchants(spark, data_dir, warehouse_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert abs(row.active_merchants - exact[row[:3]]) <= max(
            2, 0.05 * exact[row[:3]]
        )
    sketches = warehouse.table("active_merchant_sketches").read().collect()
    assert len(sketches) == sum(grain == "day" for grain, _, _ in exact)
    assert max(len(row.sketch) for row in sketches) < 17_000


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT warehouse_name, date_trunc('week', start_time)::DATE, list_sort(list(execution_time))
        FROM (SELECT DISTINCT * FROM query_history) WHERE execution_time IS NOT NULL
        GROUP BY ALL""",
    )
    latencies_by_group = {row[:2]: row[2] for row in rows}
    estimates = approx_latency_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(latencies_by_group)
    for row in estimates:
        latencies = latencies_by_group[row[:2]]
        count = len(latencies)
        assert (row.query_count, row.exec_max) == (count, latencies[-1])
        for quantile, estimate in (
            (0.5, row.exec_p50),
            (0.95, row.exec_p95),
            (0.99, row.exec_p99),
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_related_cases_have_high_recall_against_brute_force(spark, data_dir):
    feedback_vectors = query_unit_vectors(
        data_dir,
        "SELECT feedback_id, text_vector FROM merchant_feedback WHERE rating < 3",
    )
    case_vectors = query_unit_vectors(
        data_dir, "SELECT case_id, text_vector FROM support_cases"
    )
    case_matrix = np.array(list(case_vectors.values()))
    neighbours = defaultdict(list)
    for row in approx_related_cases(spark, data_dir).orderBy("position").collect():
        neighbours[row.feedback_id].append(row)

    assert set(neighbours) == set(feedback_vectors)
    hits = 0
    for feedback_id, rows in neighbours.items():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert len({row.case_id for row in rows}) == len(rows) <= 15
        assert rows == sorted(rows, key=lambda row: (-row.similarity, row.case_id))
        exact = (
            np.array([case_vectors[row.case_id] for row in rows])
            @ feedback_vectors[feedback_id]
        )
        assert np.allclose([row.similarity for row in rows], exact, rtol=0, atol=1e-12)
        hits += (
            exact >= np.sort(case_matrix @ feedback_vectors[feedback_id])[-15] - 1e-6
        ).sum()
    assert hits >= 0.9 * 15 * len(feedback_vectors)
