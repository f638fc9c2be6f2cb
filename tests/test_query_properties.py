"""Tests that check queries with no SQL equivalent against brute-force results or error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tillsight.queries import (
    anomalies,
    clustering,
    distributions,
    embedding,
    features,
    ingestion,
    inputs,
    sales,
    segments,
)
from tillsight.queries.inputs import statement
from tillsight.schema import CUSTOMER_FEATURES, FEATURES


def to_sorted_pandas(table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by its first column."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pandas()


def is_between_quantiles(
    values, lower_quantile: float, upper_quantile: float, estimate: float
) -> bool:
    values, last_index = np.sort(values), len(values) - 1
    return (
        values[math.floor(lower_quantile * last_index)]
        <= estimate
        <= values[math.ceil(upper_quantile * last_index)]
    )


def expected_embedding(records: pd.DataFrame) -> np.ndarray:
    scaled = brute_force.standardise(records[list(FEATURES)].to_numpy(float))
    return scaled @ brute_force.principal_axes(scaled)[1]


@pytest.fixture(scope="module")
def points(larger_data_dir):
    """Return the invoice line embeddings, sorted by point ID."""
    return (
        to_sorted_pandas(run_sql("FROM behavior_points", larger_data_dir))
        .drop(columns="point_id")
        .to_numpy()
    )


@pytest.fixture(scope="module")
def ward_labels(points):
    return brute_force.ward_labels(points, 5)


@pytest.fixture(scope="module")
def records(data_dir):
    return to_sorted_pandas(run_sql("FROM feature_records", data_dir))


@pytest.fixture(scope="module")
def modelled(larger_data_dir):
    """Return each feature record's embedding, cluster and anomaly score from the saved model."""
    ctes = (inputs.RECORD_POINT_CTES, inputs.CLUSTER_CTE, inputs.SCORE_CTES)
    return to_sorted_pandas(
        run_sql(
            statement(*ctes, "FROM clusters JOIN scores USING (id)"), larger_data_dir
        )
    )


def test_sample_has_exact_size_preserves_rows_and_is_uniform(spark, larger_data_dir):
    cleaned = to_sorted_pandas(
        run_sql(ingestion.CLEAN_TRANSACTIONS_SQL, larger_data_dir)
    )
    sample = to_sorted_pandas(ingestion.sample_exact(spark, larger_data_dir))
    assert len(sample) == 10_000
    pd.testing.assert_frame_equal(
        sample, cleaned[cleaned.txn_id.isin(sample.txn_id)].reset_index(drop=True)
    )
    for group_key in (
        lambda lines: lines.country,
        lambda lines: lines.txn_id // 10_000,
        lambda lines: lines.txn_id % 2,
    ):
        freq_diffs = group_key(sample).value_counts(normalize=True) - group_key(
            cleaned
        ).value_counts(normalize=True)
        assert freq_diffs.abs().max() < 0.025


def test_embedding_sample_matches_saved_model_predictions(
    spark, larger_data_dir, modelled
):
    sample = to_sorted_pandas(segments.embedding_sample(spark, larger_data_dir))
    expected = modelled[modelled.id.isin(sample.record_id)]
    assert len(sample) == len(expected) == 5000
    np.testing.assert_allclose(
        sample[["pc1", "pc2", "pc3"]], np.stack(expected.v)[:, :3], atol=1e-9
    )
    assert list(sample.cluster_label) == list(expected.cluster_id.astype(str))
    assert list(sample.status) == list(expected.status)


def test_approx_entity_counts_are_within_tolerance(spark, larger_data_dir):
    (exact,) = run_sql(sales.ENTITY_COUNTS_SQL, larger_data_dir).to_pylist()
    estimate = sales.entity_counts_approx(spark, larger_data_dir).first().asDict()
    assert estimate.pop("line_count") == len(
        run_sql(ingestion.CLEAN_TRANSACTIONS_SQL, larger_data_dir)
    )
    assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quartiles_are_within_tolerance(spark, larger_data_dir):
    records = to_sorted_pandas(run_sql("FROM feature_records", larger_data_dir))
    estimates = distributions.feature_quartiles_approx(spark, larger_data_dir).collect()
    assert tuple(row.feature_name for row in estimates) == FEATURES
    for feature, count, *quartiles in estimates:
        values = records[feature][np.isfinite(records[feature])]
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert is_between_quantiles(
                values, quantile - 0.001, quantile + 0.001, estimate
            )


def test_approx_anomaly_threshold_is_within_tolerance(spark, larger_data_dir, modelled):
    flagged = to_sorted_pandas(
        anomalies.flag_by_contamination_approx(spark, larger_data_dir)
    )
    np.testing.assert_allclose(flagged.raw_score, modelled.raw_score)
    assert is_between_quantiles(
        flagged.raw_score, 0.009, 0.011, *flagged.new_offset.unique()
    )
    assert list(flagged.anomaly_label == -1) == list(
        flagged.raw_score < flagged.new_offset
    )


def test_approx_silhouette_is_within_tolerance(spark, larger_data_dir, modelled):
    exact = pd.Series(
        brute_force.silhouette_scores(
            np.stack(modelled.v), modelled.cluster_id.to_numpy()
        )
    )
    estimate = to_sorted_pandas(clustering.silhouette_approx(spark, larger_data_dir))
    assert list(estimate.point_count) == list(modelled.groupby("cluster_id").size())
    np.testing.assert_allclose(
        estimate.cluster_silhouette,
        exact.groupby(modelled.cluster_id).mean(),
        atol=0.01,
    )
    np.testing.assert_allclose(estimate.overall_silhouette, exact.mean(), atol=0.005)


def test_approx_local_outlier_factors_are_within_tolerance(
    spark, larger_data_dir, modelled
):
    exact = brute_force.local_outlier_factors(np.stack(modelled.v))
    estimate = to_sorted_pandas(
        anomalies.local_outlier_factor_approx(spark, larger_data_dir)
    )
    assert np.mean(np.abs(estimate.lof / exact - 1) <= 0.05) >= 0.98
    assert (
        np.mean(estimate.anomaly_label[exact > np.quantile(exact, 0.99)] == -1) >= 0.9
    )


def test_pca_matches_brute_force(spark, data_dir, records):
    ratios, axes = brute_force.principal_axes(
        brute_force.standardise(records[list(FEATURES)].to_numpy())
    )
    explained = to_sorted_pandas(embedding.pca_explained_variance(spark, data_dir))
    np.testing.assert_allclose(
        explained[["variance_ratio", "cumulative_ratio"]].T, [ratios, np.cumsum(ratios)]
    )
    assert list(explained.is_kept) == list(explained.component_no <= axes.shape[1])
    loadings = to_sorted_pandas(embedding.pca_loadings(spark, data_dir)).pivot(
        index="feature_name", columns="component_no"
    )
    np.testing.assert_allclose(loadings.loc[list(FEATURES)], axes, atol=1e-9)
    embedded = to_sorted_pandas(embedding.embed_features(spark, data_dir))
    np.testing.assert_allclose(
        np.stack(embedded.embedding), expected_embedding(records), atol=1e-9
    )


def test_kmeans_fit_converges_and_is_deterministic(spark, larger_data_dir, points):
    result_df = clustering.kmeans_fit(spark, larger_data_dir)
    fit = to_sorted_pandas(result_df)
    distances = brute_force.distance_matrix(points, np.stack(fit.centroid))
    labels = distances.argmin(axis=1)
    assert list(map(tuple, fit.centroid)) == sorted(map(tuple, fit.centroid))
    assert list(fit.point_count) == list(np.bincount(labels)) and len(fit) == 5
    np.testing.assert_allclose(
        fit.inertia, np.bincount(labels, np.square(distances.min(axis=1)))
    )
    assert brute_force.within_ss(points, labels) >= 0.999 * fit.inertia.sum()
    assert_same_rows(result_df, clustering.kmeans_fit(spark, larger_data_dir))


def test_kmeans_refresh_matches_lloyds_algorithm(spark, larger_data_dir, points):
    saved_centroids = (
        to_sorted_pandas(run_sql("FROM saved_centroids", larger_data_dir))
        .drop(columns="cluster_id")
        .to_numpy()
    )
    centroids, iterations = brute_force.run_lloyd(points, saved_centroids)
    refreshed = to_sorted_pandas(clustering.kmeans_refresh(spark, larger_data_dir))
    np.testing.assert_allclose(np.stack(refreshed.centroid), centroids, atol=1e-9)
    assert set(refreshed.round_count) == {iterations}
    assert list(refreshed.point_count) == list(
        np.bincount(brute_force.distance_matrix(points, centroids).argmin(1))
    )


def test_customer_clusters_converge_and_are_numbered_by_first_customer(spark, data_dir):
    customers = to_sorted_pandas(run_sql(features.CUSTOMER_FEATURES_SQL, data_dir))
    result = to_sorted_pandas(clustering.kmeans_customers(spark, data_dir))
    scaled = brute_force.standardise(customers[list(CUSTOMER_FEATURES)].to_numpy(float))
    np.testing.assert_allclose(np.stack(result.scaled_features), scaled, atol=1e-9)
    assert list(result.cluster_id.unique()) == [0, 1, 2, 3, 4]
    assert brute_force.reassignment_gain(scaled, result.cluster_id.to_numpy()) <= 0.001


def test_kmeans_choose_k_evaluates_two_to_ten_clusters(spark, data_dir):
    comparison = to_sorted_pandas(clustering.kmeans_choose_k(spark, data_dir))
    assert list(comparison.cluster_count) == list(range(2, 11))
    assert comparison.inertia.iloc[-1] < comparison.inertia.iloc[0] / 2


def test_clustering_labels_and_metrics_match_brute_force(
    spark, larger_data_dir, points, ward_labels
):
    labels = to_sorted_pandas(clustering.cluster_embedding(spark, larger_data_dir))
    assert list(labels.dbscan_cluster) == list(brute_force.dbscan(points, 1.0, 15)[0])
    assert list(labels.ward_cluster) == list(ward_labels)
    assert set(labels.kmeans_cluster) == set(range(5))
    assert (
        brute_force.reassignment_gain(points, labels.kmeans_cluster.to_numpy()) <= 0.001
    )

    metrics = to_sorted_pandas(
        clustering.compare_clusterings(spark, larger_data_dir)
    ).set_index("model")
    for model, column in (
        ("K-Means", "kmeans_cluster"),
        ("DBSCAN", "dbscan_cluster"),
        ("Hierarchical", "ward_cluster"),
    ):
        row = metrics.loc[model]
        model_labels = labels[column].to_numpy()
        assert row.valid_clusters == model_labels.max() + 1
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, model_labels).mean(), abs=0.005
        )
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(points, model_labels)
        )
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(points, model_labels)
        )


def test_ward_merge_tree_is_complete_and_labels_match_brute_force(
    spark, larger_data_dir, points, ward_labels
):
    merges = to_sorted_pandas(clustering.ward_merge_tree(spark, larger_data_dir))
    assert len(merges) == len(np.unique(points, axis=0)) - 1
    assert merges.merge_cost.sum() == pytest.approx(
        points.var(axis=0).sum() * len(points)
    )
    assert list(
        to_sorted_pandas(clustering.ward_clusters(spark, larger_data_dir)).cluster_id
    ) == list(ward_labels)


def test_approx_ward_clusters_are_within_tolerance(
    spark, larger_data_dir, points, ward_labels
):
    result = to_sorted_pandas(clustering.ward_clusters_approx(spark, larger_data_dir))
    assert result.group_id.nunique() >= 100
    assert result.groupby("group_id").point_id.transform("min").equals(result.group_id)
    assert list(result.cluster_id) == list(
        brute_force.ward_labels(points, 5, result.group_id.to_numpy())
    )
    exact_inertia = brute_force.within_ss(points, ward_labels)
    assert (
        brute_force.within_ss(points, result.cluster_id.to_numpy())
        <= 1.15 * exact_inertia
    )


def test_approx_dbscan_is_bounded_by_inner_and_outer_radius_results(
    spark, larger_data_dir, points
):
    result = to_sorted_pandas(clustering.dbscan_approx(spark, larger_data_dir))
    labels = result.cluster_id.to_numpy()
    is_core = result.is_core.to_numpy()
    distances = brute_force.distance_matrix(points)
    assert (
        is_core[(distances <= 1.0).sum(axis=1) >= 15].all()
        and not is_core[(distances <= 1.1).sum(axis=1) < 15].any()
    )
    inner_labels, outer_labels = (
        brute_force.expand_dbscan_clusters(distances <= radius, is_core)
        for radius in (1.0, 1.1)
    )
    assert (
        pd.Series(labels[is_core]).groupby(inner_labels[is_core]).nunique().max() == 1
    )
    assert (
        pd.Series(outer_labels[is_core]).groupby(labels[is_core]).nunique().max() == 1
    )
    assert (labels[inner_labels >= 0] >= 0).all() and (
        labels[outer_labels < 0] < 0
    ).all()
    assert list(pd.unique(labels[is_core])) == list(range(labels.max() + 1))


def test_isolation_forest_and_lof_predictions_match_reference(spark, data_dir):
    points = (
        to_sorted_pandas(run_sql("FROM behavior_points", data_dir))
        .drop(columns="point_id")
        .to_numpy()
    )
    nodes = anomalies.isolation_forest_fit(spark, data_dir).toArrow().to_pylist()
    raw_scores = brute_force.forest_scores(nodes, points)
    assert {node["tree_no"] for node in nodes} == set(range(100))
    assert nodes[0]["score_offset"] == pytest.approx(np.quantile(raw_scores, 0.01))

    predictions = to_sorted_pandas(anomalies.detect_anomalies(spark, data_dir))
    np.testing.assert_allclose(
        predictions.forest_score, raw_scores - nodes[0]["score_offset"], atol=1e-9
    )
    assert list(predictions.forest_label == -1) == list(predictions.forest_score < 0)
    assert list(predictions.lof_label) == list(
        to_sorted_pandas(
            run_sql(anomalies.LOCAL_OUTLIER_FACTOR_SQL, data_dir)
        ).anomaly_label
    )
    assert list(predictions.cluster_id) == list(
        to_sorted_pandas(run_sql(clustering.KMEANS_ASSIGN_SQL, data_dir)).cluster_id
    )


def assert_trained_on(result: pd.DataFrame, training_data: pd.DataFrame) -> None:
    vectors = np.stack(result.embedding)
    labels = result.cluster_id.to_numpy()
    assert list(result.iloc[:, 0]) == list(training_data.txn_id) and set(labels) == set(
        range(5)
    )
    np.testing.assert_allclose(vectors, expected_embedding(training_data), atol=1e-8)
    assert list(result.cluster_profile) == list(
        result.cluster_id.map(brute_force.segment_names(training_data, labels))
    )
    assert brute_force.reassignment_gain(vectors, labels) <= 0.001
    assert result.anomaly_score.quantile(0.01) == pytest.approx(0, abs=1e-12)
    assert list(result.anomaly_label == -1) == list(result.anomaly_score < 0)


def expected_processed_features(lines_sql: str, data_dir: str) -> pd.DataFrame:
    """Compute the expected features using only the invoice lines returned by ``lines_sql``."""
    return to_sorted_pandas(
        run_sql(
            features.BUILD_FEATURES_SQL.replace(
                "FROM invoice_lines", f"FROM ({lines_sql})"
            ),
            data_dir,
        )
    )


def test_ward_recut_matches_brute_force_for_each_cluster_count(
    spark, larger_data_dir, points
):
    result = to_sorted_pandas(
        clustering.ward_recut(spark, larger_data_dir)
    ).sort_values("point_id")
    for k in (3, 8):
        assert list(result[result.segment_count == k].cluster_id) == list(
            brute_force.ward_labels(points, k)
        )


def test_scatter_tables_and_metrics_excluding_noise_match_brute_force(
    spark, larger_data_dir, points, ward_labels
):
    scatter = to_sorted_pandas(clustering.label_scatter_tables(spark, larger_data_dir))
    dbscan_labels = brute_force.dbscan(points, 1.0, 15)[0]
    lof_scores = brute_force.local_outlier_factors(points)
    assert (scatter[["pc1", "pc2"]].to_numpy() == points[:, :2]).all()
    assert list(scatter.dbscan_cluster) == list(dbscan_labels) and list(
        scatter.ward_cluster
    ) == list(ward_labels)
    assert list(scatter.lof_status == "Anomaly") == list(
        lof_scores > np.quantile(lof_scores, 0.99) + 1e-12
    )

    row = (
        to_sorted_pandas(
            clustering.compare_clusterings_without_noise(spark, larger_data_dir)
        )
        .set_index("model")
        .loc["DBSCAN"]
    )
    non_noise = points[dbscan_labels >= 0], dbscan_labels[dbscan_labels >= 0]
    assert (row.valid_clusters, row.scored_count, row.noise_count) == (
        dbscan_labels.max() + 1,
        sum(dbscan_labels >= 0),
        sum(dbscan_labels < 0),
    )
    assert row.silhouette == pytest.approx(
        brute_force.silhouette_scores(*non_noise).mean(), abs=0.005
    )
    assert row.calinski_harabasz == pytest.approx(
        brute_force.calinski_harabasz(*non_noise)
    )
