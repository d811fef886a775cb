"""Test that stored rows are prefiltered when the join keys are too large to broadcast."""

import pytest
from pyspark.sql.functions import lit, struct

from shiftbook.operators.merge import detect_changes, draft_changes
from shiftbook.operators.sieve import KeyFilter
from shiftbook.plans.queries import upsert_worktimes
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.scratch import materialize
from shiftbook.statements import statement
from tests.support import (
    assert_matches_sql,
    frame,
    on_every_action,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def no_keys_are_few(monkeypatch):
    monkeypatch.setattr("shiftbook.operators.sieve.FEW_BYTES", -1)


def count_shuffled_rows(plan_node):
    metric = plan_node.metrics().get("shuffleRecordsWritten")
    children = plan_node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("wanted, most_lines", [(0, 1), (900, 1), (900, 100)])
def test_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, wanted, most_lines
):
    monkeypatch.setattr("shiftbook.operators.sieve._MOST_LINES", most_lines)
    keys = [None, 5, 5, -(2**63), 2**63 - 1, *range(0, 64 * 3000, 64)]
    left_df = frame(spark, enumerate(keys), "number long, id long")
    right_df = frame(spark, enumerate([7, *keys][:wanted]), "other long, id long")
    key_filter = KeyFilter(right_df, "id")
    expected_matches = (
        right_df.select("id").distinct().join(left_df, "id").select(*left_df.columns)
    )
    assert collect_sorted_rows(key_filter.matching(left_df)) == collect_sorted_rows(
        expected_matches
    )
    for how in ("left", "left_anti"):
        assert collect_sorted_rows(
            key_filter.join(left_df, how)
        ) == collect_sorted_rows(left_df.join(right_df, "id", how))


def test_sparse_updates_avoid_shuffling_most_stored_rows(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).employees
    employees = spark.range(50_000).toDF("employee_id")
    table.replace(employees.withColumn("full_name", lit("Ewa")))
    updates = employees.filter("employee_id % 100 = 0").withColumn(
        "full_name", lit("Jan")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        changes = detect_changes(table.read(), updates, table.key)
        assert [row.action for row in changes.collect()] == ["updated"] * 500
        assert count_shuffled_rows(changes._jdf.queryExecution().executedPlan()) < 5000
        draft_changes(table, materialize(changes)).publish()
    assert collect_sorted_rows(table.read().groupBy("full_name").count()) == [
        ("Ewa", 49_500),
        ("Jan", 500),
    ]


def test_rows_above_max_stored_key_are_not_shuffled(spark):
    employees = spark.range(20_000).withColumn("name", lit("Ewa"))
    stored = materialize(employees.filter("id < 100"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        changes = detect_changes(stored, employees, "id").select("action")
        assert (
            sorted(changes.collect())
            == [("inserted",)] * 19_900 + [("unchanged",)] * 100
        )
        assert count_shuffled_rows(changes._jdf.queryExecution().executedPlan()) <= 300


@pytest.mark.parametrize("stored_keys", [[], [None, -3, 5, 5], [-(2**63), 2**63 - 1]])
def test_change_detection_for_large_batch_is_exact_for_any_key_range(
    spark, stored_keys
):
    keys = [None, -(2**63), -3, 4, 5, 5, 6, 2**63 - 1]
    schema = "number long, id long"
    stored = frame(spark, enumerate(stored_keys), schema)
    incoming = frame(spark, enumerate(keys), schema)
    previous = stored.select("id", struct("number", "id").alias("previous"))
    result = detect_changes(stored, incoming, "id").drop("action").collect()
    expected = incoming.join(previous, "id", "left").collect()
    assert sorted(map(str, result)) == sorted(map(str, expected))


def test_materialized_input_is_not_materialized_again(spark):
    employees = materialize(spark.range(10).withColumn("name", lit("Ewa")))
    written_columns = []
    with on_every_action(spark, lambda df: written_columns.extend(df.columns)):
        changes = detect_changes(
            employees.filter("id < 4"), employees, "id", is_materialized=True
        )
    assert "name" not in written_columns
    assert collect_sorted_rows(changes.groupBy("action").count()) == [
        ("inserted", 6),
        ("unchanged", 4),
    ]


def test_upsert_with_key_filter_matches_reference_sql(spark, folders):
    folder = folders["awkward"]
    assert_matches_sql(
        upsert_worktimes(spark, folder), folder, statement("upsert_worktimes")
    )
