"""Fact tables on their way to the store: right rows, shuffled once. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from receiptwise.plans import drops, load, removals
from receiptwise.sources import store

from .test_plans import plan_of

COLUMNS = "receipt_id string, brand_id string, description string"
ROWS = [("r1", "b1", "x"), ("r1", "b1", "x"), ("r2", None, "y"), (None, "b1", "z"), (None, "b1", "z")]


@pytest.fixture
def large_tables(spark):
    """Join as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df) -> list[str]:
    return [line for line in plan_of(df).splitlines() if line.startswith("Arguments: hashpartitioning(")]


def by_text(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_receipts_taken_out(spark, large_tables):
    ids = spark.createDataFrame([("r1",)], "receipt_id string")
    left = store.laid_out("fact_receipt_item", removals.without_receipts(spark.createDataFrame(ROWS, COLUMNS), ids))
    # One for the table and one for the ids.
    assert len(shuffles(left)) == 2
    assert by_text(left) == sorted(ROWS[2:], key=repr)


def test_receipts_replaced(spark, large_tables):
    ids = spark.createDataFrame([("r1",), ("r3",)], "receipt_id string")
    new = [("r1", "b2", "new"), ("r3", "b2", "new"), ("r3", "b2", "new")]
    merged = load.replaced_in_place("fact_receipt_item", spark.createDataFrame(ROWS, COLUMNS), ids, spark.createDataFrame(new, COLUMNS))
    stored = store.laid_out("fact_receipt_item", merged)
    assert len(shuffles(stored)) == 2
    assert by_text(stored) == sorted(ROWS[2:] + new, key=repr)


def test_changed_ids(spark):
    before = [("same", "b", "x"), ("same", None, "y"), ("moved", "x", None), ("fewer", "b", "x"), ("fewer", "b", "x"), ("gone", "b", "x"), (None, "b", "x")]
    after = [("same", None, "y"), ("same", "b", "x"), ("moved", None, "x"), ("fewer", "b", "x"), ("come", "b", "x")]
    changed = drops._changed_ids(spark.createDataFrame(before, COLUMNS), spark.createDataFrame(after, COLUMNS), "receipt_id")
    assert changed.collect() == [(1, 3)]
    assert all("description" not in line for line in shuffles(changed))
