"""Run every job on sample, edge-case and empty tables and compare with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan, watching_writes
from tillsight.catalogue import discover_jobs, get_reference_sql

JOBS = discover_jobs()
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("cluster_like", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def refuse_slow_steps(frame):
    plan = get_physical_plan(frame)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def outcomes(request):
    """Run the selected jobs concurrently and yield the data directory and a future per job.

    Physical plans are checked for every DataFrame a job writes as well as the one it returns.
    """
    session, data_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])

    def run_job(name):
        result_df = JOBS[name](session, data_dir)
        refuse_slow_steps(result_df)
        return result_df.collect()

    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    names = [
        c.params["name"]
        for c in callspecs
        if c and c.params.get("outcomes") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with watching_writes(refuse_slow_steps):
        yield data_dir, {name: pool.submit(run_job, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(outcomes, name):
    data_dir, futures = outcomes
    rows = futures[name].result()
    if sql := get_reference_sql(JOBS[name]):
        assert_matches_sql(rows, data_dir, sql)
