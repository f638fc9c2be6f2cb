"""Tests for batch job outputs, dependencies between jobs, and failure recovery."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    make_clustered_points,
    collect_column,
    make_lines_df,
    make_points_df,
    make_dirty_lines,
)
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_features
from tillsight.plans.clustering import (
    run_cluster_count_search,
    run_clustering,
    run_evaluation,
    run_hierarchy,
    run_hierarchy_cut,
)
from tillsight.plans.detection import merge_columns
from tillsight.plans.loading import VersionedLineStore, run_load
from tillsight.plans.preparation import run_cleaning, run_exploration, run_features
from tillsight.plans.scoring import run_line_scoring
from tillsight.runtime import create_local_dataframe
from tillsight.sources.exports import HEADER
from tillsight.sources.tables import read_table, write_table
from tillsight.sources.workspace import Workspace


def report(job_dir: Path, name: str) -> pd.DataFrame:
    (csv_path,) = (job_dir / "reports" / name).glob("*.csv")
    return pd.read_csv(csv_path, keep_default_na=False)


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()}


def test_exports_use_per_file_headers_across_input_splits(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    columns = HEADER.split(",")
    exports_dir.mkdir()
    sale = dict(
        zip(
            columns,
            [
                "A1",
                "007",
                '"mug, blue"',
                "6",
                "2024-01-05 10:00:00",
                "1.5",
                "17850",
                "Ostrania",
            ],
        )
    )
    swapped_columns = [columns[i] for i in (0, 1, 2, 6, 4, 5, 3, 7)]
    headers = {
        "plain": columns,
        "reversed": ["Depot", *columns[::-1]],
        "swapped": swapped_columns,
    }
    for name, header in headers.items():
        line = ",".join(sale.get(column, "North") for column in header)
        (exports_dir / f"{name}.csv").write_text(
            "\n".join([",".join(header), *[line] * 100, f"{line},surplus"])
        )
    (exports_dir / "headless.csv").write_text(",".join(sale.values()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        cleaned_df = run_cleaning(spark, str(exports_dir), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert cleaned_df.groupBy(
        "description", "quantity", "customer_id"
    ).count().collect() == [("mug, blue", 6, 17850, 301)]
    assert read_table(spark, str(tmp_path / "tables" / "quarantine")).count() == 3

    (exports_dir / "short.csv").write_text(HEADER.replace("UnitPrice", "unitprice"))
    with pytest.raises(
        ValueError, match="short.csv lacks the required columns: UnitPrice"
    ):
        run_cleaning(spark, str(exports_dir), str(tmp_path))


def test_exploration_writes_reports(spark, tmp_path):
    lines = (
        run_exploration(spark, make_lines_df(spark, make_dirty_lines()), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    job_dir = tmp_path / "exploration"
    stats = report(job_dir, "price_box_stats").iloc[0]
    assert [stats.line_count, stats.q1, stats.q2, stats.q3] == [
        len(lines),
        *lines.unit_price.quantile([0.25, 0.5, 0.75]),
    ]
    assert report(job_dir, "quantity_price_histograms").line_count.sum() == 2 * len(
        lines
    )
    expected = (
        lines[["quantity", "unit_price", "total_price"]].corr().to_numpy().ravel()
    )
    assert list(report(job_dir, "line_correlations").correlation) == pytest.approx(
        list(expected)
    )
    dated_lines = lines.dropna(subset="invoice_date")
    assert report(job_dir, "monthly_revenue").revenue.sum() == pytest.approx(
        dated_lines.total_price.sum()
    )
    assert len(list_file_names(job_dir / "reports")) == 11


def test_job_error_lists_missing_input_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="unit_price"):
        run_features(spark, make_lines_df(spark, []).drop("unit_price"), str(tmp_path))


def test_out_of_order_incremental_loads_match_full_recompute(spark, tmp_path):
    rows = make_dirty_lines()
    for batch in (rows[250:], rows[:100], [], rows[80:250], rows[:100]):
        run_load(spark, make_lines_df(spark, batch), str(tmp_path))
    assert_same_rows(
        VersionedLineStore(spark, str(tmp_path)).read(),
        add_features(clean_lines(make_lines_df(spark, rows))),
    )


def test_interrupted_load_is_not_visible_until_next_load_completes_it(spark, tmp_path):
    store = VersionedLineStore(spark, str(tmp_path))
    first_df, second_df, third_df = (
        clean_lines(make_lines_df(spark, make_dirty_lines()[start::3]))
        for start in range(3)
    )
    store.insert(first_df)
    store.lines.add(second_df)
    assert_same_rows(store.read(), add_features(first_df))
    store.insert(third_df)
    assert_same_rows(
        store.read(), add_features(first_df.union(second_df).union(third_df))
    )


def test_merge_columns_does_not_insert_or_delete_rows(spark, tmp_path, caplog):
    table = Workspace(spark, str(tmp_path)).versioned("clustered")

    def merge_scores(*rows) -> None:
        merge_columns(
            table,
            create_local_dataframe(spark, rows, "point_id long, score double"),
            "point_id",
        )

    merge_scores((0, 0.5))
    assert "were not merged" in caplog.text and not table.exists()
    table.replace(make_points_df(spark, [1.0, 1.0, 2.0]))
    merge_scores((0, 0.5), (1, 0.5), (9, 0.5))
    merge_scores((1, -0.25))
    assert sorted(table.read().collect()) == [
        (0, 1.0, 0.5),
        (1, 1.0, -0.25),
        (2, 2.0, None),
    ]


def test_saved_hierarchy_can_be_cut_at_different_cluster_counts(spark, tmp_path):
    points_df = make_points_df(spark, [0, 1, 4, 7, 7])
    run_hierarchy(spark, points_df, str(tmp_path), "point_id")
    for num_clusters, expected in ((2, [0, 0, 1, 1, 1]), (3, [0, 0, 1, 2, 2])):
        labels_df = run_hierarchy_cut(
            spark, points_df, str(tmp_path), "point_id", num_clusters
        )
        assert list(collect_column(labels_df, "cluster_id")) == expected


def test_noise_can_be_excluded_from_clustering_metrics(spark, tmp_path):
    points_df = make_points_df(spark, [0, 1, 4, 5, 50])
    metrics_df = run_evaluation(
        spark,
        points_df,
        str(tmp_path),
        "point_id",
        clusters=2,
        min_points=2,
        score_noise=False,
    )
    assert metrics_df.collect()[1][1:] == pytest.approx(
        (2, 4, 1, (7 / 9 + 5 / 7) / 2, 0.25, 32)
    )


def test_degenerate_clusterings_have_null_metrics(spark, tmp_path):
    metrics_df = run_evaluation(
        spark, make_points_df(spark, [0, 10, 20, 30]), str(tmp_path), "point_id"
    )
    assert metrics_df.collect() == [
        ("K-Means", 4, 4, 0, None, None, None),
        ("DBSCAN", 0, 4, 4, None, None, None),
        ("Hierarchical", 4, 4, 0, None, None, None),
    ]
    assert set(
        report(tmp_path / "evaluation", "clustering_metrics_display").silhouette
    ) == {"N/A"}


def test_cluster_count_search_metrics_match_saved_labels(spark, tmp_path):
    vectors = np.repeat(np.unique(make_clustered_points(), axis=0)[::60], 3, axis=0)
    comparison = run_cluster_count_search(
        spark, make_points_df(spark, vectors), str(tmp_path), "point_id"
    ).collect()
    labels_df = spark.read.parquet(f"{tmp_path}/cluster_count_search/tables/labels")
    assert sorted(row.cluster_count for row in comparison) == list(
        range(2, len(vectors) // 3)
    )
    for num_clusters, *metrics in comparison:
        labels = collect_column(
            labels_df.where(f"cluster_count = {num_clusters}"), "cluster_id"
        )
        metric_fns = (
            brute_force.within_ss,
            brute_force.davies_bouldin,
            brute_force.calinski_harabasz,
        )
        assert metrics == pytest.approx(
            [metric_fn(vectors, labels) for metric_fn in metric_fns]
        )
