"""Test the physical plan properties and shared storage handling that large jobs depend on."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tillsight.operators.joins import Lookup
from tillsight.operators.kmeans import fit_kmeans
from tillsight.queries import anomalies, features, inputs, sales
from tillsight.runtime import (
    CHECKPOINT_DIR_KEY,
    cached,
    collect_bounded,
    get_checkpoint_dir,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_operator_tree(df, capsys) -> str:
    """Return the physical plan's operator tree without the per-operator details."""
    return get_query_plan(df, capsys).split("\n\n")[0]


def test_cleaning_filters_are_pushed_down_and_columns_are_pruned(
    spark, data_dir, capsys
):
    plan = get_query_plan(sales.top_customers(spark, data_dir), capsys)
    assert "GreaterThan(quantity,0)" in plan and "LessThan(unit_price,Infinity)" in plan
    assert "stock_code" not in plan and "TakeOrderedAndProject" in plan


def test_customer_features_scan_invoice_lines_once(spark, data_dir, capsys):
    operator_tree = get_operator_tree(
        features.customer_features(spark, data_dir), capsys
    )
    assert operator_tree.count("Scan parquet") == 1 and "Join" not in operator_tree


def test_filtering_predictions_evaluates_udf_once_without_shuffle(
    spark, data_dir, capsys
):
    scored_df = inputs.load_modelled_records(
        spark, data_dir, "centroids", "forest", "personas"
    )
    operator_tree = get_operator_tree(
        scored_df.where("cluster_id = 4 AND pc1 < 0 AND anomaly_score < 0"), capsys
    )
    assert (
        operator_tree.count("ArrowEvalPython") == 1 and "Exchange" not in operator_tree
    )


def test_top_anomalies_applies_group_limit_before_shuffle(spark, data_dir, capsys):
    assert (
        get_operator_tree(anomalies.top_anomalies(spark, data_dir), capsys).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_lookup_broadcasts_when_small_and_salts_hot_keys_when_large(
    spark, set_limits, capsys
):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, 0, id) AS account")
    totals_df = skewed_df.groupBy("account").agg(
        F.count("*").alias("matches"), F.sum("id").alias("total")
    )
    broadcast_join_df = Lookup(totals_df, "account", matches="matches").attach(
        skewed_df, "id"
    )
    assert "SortMergeJoin" not in get_operator_tree(broadcast_join_df, capsys)

    set_limits(broadcast_bytes=1000, group_rows=500)
    salted_join_df = Lookup(totals_df, "account", matches="matches").attach(
        skewed_df, "id"
    )
    assert "SortMergeJoin" in get_operator_tree(salted_join_df, capsys)
    assert sorted(salted_join_df.collect()) == sorted(broadcast_join_df.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert (
            max(
                size
                for _, size in salted_join_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 8000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_bounded(spark.range(1000), 10, "the model")


def test_cached_unpersists_only_what_it_persisted(spark):
    df = spark.range(5)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_cluster_session({}))
