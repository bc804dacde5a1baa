"""Test operator correctness and task balance under skew, with one key in a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.operators.assertions import unique
from tillsight.operators.changes import point_lookup
from tillsight.operators.joins import detect_hot_keys, lookup_join
from tillsight.operators.percentiles import values_at_ranks
from tillsight.operators.ranking import number_rows, running_totals, top_n_per_group
from tillsight.operators.reshape import repeat_rows
from tillsight.sources.layouts import cluster_by_key
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def unassisted(spark):
    """Return a session with auto-broadcast and AQE disabled, so only the operator handles skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def create_skewed_facts(session, hot_key="7"):
    return session.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )


def max_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_lookup_join_matches_unsalted_join(unassisted, how, hot_key):
    fact_df = create_skewed_facts(unassisted, hot_key)
    dim_df = unassisted.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(fact_df, dim_df, "key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        fact_df.join(dim_df, "key", how).collect()
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_reduces_partition_skew(unassisted, hot_key):
    fact_df = create_skewed_facts(unassisted, hot_key)
    dim_df = unassisted.range(5000).toDF("key")
    assert max_partition_share(fact_df.join(dim_df, "key", "left")) > 0.33
    salted_df = lookup_join(fact_df, dim_df, "key", spread_by="id", how="left")
    assert max_partition_share(salted_df) < 0.2


def test_only_hot_keys_of_large_joins_are_salted(spark, unassisted):
    assert len(detect_hot_keys(create_skewed_facts(unassisted), "key")) == 1
    assert detect_hot_keys(create_skewed_facts(unassisted), "id") == []
    joined_df = lookup_join(
        create_skewed_facts(spark), spark.range(9).toDF("key"), "key", spread_by="id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "_salt" not in get_physical_plan(joined_df)
    with pytest.raises(ValueError, match="lookup join"):
        lookup_join(joined_df, joined_df, "key", spread_by="id", how="full")


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_running_totals_match_python_reference(unassisted, size):
    rng = random.Random(size)
    groups = ["hot", "hot", None, "", "é", '"']
    words = [None, "", "a", "Z", "～", "🙂"]
    rows = [
        (rng.choice(groups), rng.choice(words), row_id, rng.choice([None, 0, 5, -2]))
        for row_id in range(size)
    ]
    expected, counts, sums = {}, Counter(), Counter()
    for group, _, row_id, weight in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or "", r[2])
    ):
        counts[group] += 1
        sums[group] += weight or 0
        expected[row_id] = (counts[group], sums[group])
    df = create_local_dataframe(
        unassisted, rows, "team string, word string, no long, weight long"
    )
    measures = {"n": lit(1), "sum": col("weight")}
    totals_df = running_totals(df, ["team"], ["word", "no"], measures)
    assert {row.no: (row.n, row.sum) for row in totals_df.collect()} == expected


def test_number_rows_distributes_large_group_across_tasks(unassisted):
    numbered_df = number_rows(unassisted.range(20_000), [], ["id"], "place")
    assert numbered_df.filter("place <> id + 1").count() == 0
    assert max_partition_share(numbered_df) < 0.3


def test_top_n_applies_partial_limit_before_shuffle(unassisted):
    top_df = top_n_per_group(create_skewed_facts(unassisted), ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df.filter("key = 7"), "position", "id") == [
        (1, 29_997),
        (2, 29_994),
    ]


def test_values_at_ranks_match_sorted_values(unassisted):
    rng = random.Random(1)
    values = sorted([rng.randrange(10**9) for _ in range(2000)] + [5 * 10**8] * 1000)
    histogram_df = create_local_dataframe(
        unassisted, Counter(values).items(), "value long, times long"
    )
    ranks = {
        "first": lambda n: lit(1),
        "tenth": lambda n: n / 10,
        "middle": lambda n: n / 2,
    }
    null_group_df = histogram_df.withColumn("all", lit(None))
    actual_df = values_at_ranks(null_group_df, ["all"], "value", "times", ranks)
    assert collect_sorted_rows(actual_df) == [
        (None, values[0], values[299], values[1499])
    ]


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    layout = cluster_by_key("key", df, unique=False)
    table = Warehouse(session, warehouse_dir).table("facts").replace(df, layout)
    hot_key_df = point_lookup(table, "key", [7])
    assert len(hot_key_df.inputFiles()) > 2 and hot_key_df.count() == 10_001


def test_repeat_rows_distributes_large_count_across_tasks(unassisted):
    counts_df = create_local_dataframe(
        unassisted, [(200_001,), (2,), (0,), (-3,), (None,)], "times long"
    )
    repeated_df = repeat_rows(counts_df, col("times"), "no")
    summary_df = repeated_df.groupBy("times").agg(
        count("*"), count_distinct("no"), F.max("no")
    )
    assert collect_sorted_rows(summary_df) == [(2,) * 4, (200_001,) * 4]
    if unassisted.sparkContext.defaultParallelism > 1:
        assert max_partition_share(repeated_df) < 0.8


@pytest.mark.parametrize("size, tasks", [(15_000, 12), (30_000, 24)])
def test_uniqueness_check_scales_partitions_with_input_size(
    unassisted, monkeypatch, size, tasks
):
    monkeypatch.setattr("tillsight.sources.sizing.TASK_INPUT_BYTES", 10_000)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id = 1 THEN 2 WHEN id % 7 > 0 THEN id END AS key"
    check = unique(unassisted.range(size).selectExpr(key_expr), "key")
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(check.findings)
    assert check.findings.count() == 2
    assert collect_sorted_rows(check.offending_rows.groupBy("key").count()) == [
        (0, size // 3),
        (2, 2),
    ]
