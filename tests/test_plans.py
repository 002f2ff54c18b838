"""Physical plans: pushdown and pruning reach the scan, no Python evaluation,
no all-pairs joins."""

from __future__ import annotations

from conftest import data_dir
from fraudframe.functions.columns import FEATURES
from fraudframe.operators import neighbors, splits
from fraudframe.plans import preparation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(preparation.signed_label(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(class)]" in text
    assert "ReadSchema: struct<txn_id:bigint,class:double>" in text


def test_neighbour_search_never_pairs_everything(spark):
    rows = preparation.usable_transactions(spark, data_dir("sf0.001"))
    keyed = rows.withColumn("split", splits.train_test())
    train = keyed.where("split = 'train'")
    queries = keyed.where("split = 'test'")
    nb = neighbors.exact_knn(train, queries, FEATURES, 5)
    text = plan(nb)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "WindowGroupLimit" in text or "Window" in text


def test_exact_split_never_uses_a_single_partition(spark):
    text = plan(preparation.split_exact(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in text
    assert "Window" in text
