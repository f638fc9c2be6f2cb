"""Tests for quantiles, scaling, PCA, profiling and sampling."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import collect_column, make_points_df
from tillsight.operators import profiling, quantiles
from tillsight.operators.pca import PrincipalAxes, fit_scaler_and_pca
from tillsight.operators.ranking import add_row_numbers
from tillsight.operators.sampling import sample_exact
from tillsight.operators.scaling import (
    fit_scaler,
    fit_scaler_with_moments,
    select_features,
)
from tillsight.runtime import create_local_dataframe

NAN, INF = float("nan"), float("inf")
QUANTILES = [0, 0.01, 0.25, 0.5, 0.99, 1]


@pytest.mark.parametrize("buckets", [32, quantiles.BUCKETS])
def test_quantiles_are_exact_for_extreme_distributions(spark, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    rng, num_rows = np.random.default_rng(0), 5000
    matrix = np.column_stack(
        [
            rng.standard_cauchy(num_rows),
            1e12 + rng.random(num_rows),
            -1e-200 * rng.random(num_rows),
            np.where(rng.random(num_rows) < 0.4, 0.3, rng.random(num_rows)),
            rng.choice([-1e308, -0.0, 0.0, 1e308], num_rows),
        ]
    )
    points_df = make_points_df(spark, matrix)
    actual = quantiles.compute_exact_quantiles(
        points_df, points_df.columns[1:], QUANTILES
    )
    np.testing.assert_allclose(
        list(actual.values()), np.quantile(matrix, QUANTILES, axis=0).T, rtol=1e-15
    )


def test_scaler_imputes_interpolated_median_and_scales_constants_to_zero(spark):
    rows = zip([0.0, 1.0, 4.0, 7.0, None, NAN, INF], [0.1] * 7, [None] * 7, strict=True)
    df = create_local_dataframe(
        spark, rows, "varied double, constant double, absent double"
    )
    scaler, moments = fit_scaler_with_moments(df, df.columns)
    imputed = np.array([0, 1, 4, 7, 2.5, 2.5, 2.5])
    scaled_df = scaler.transform(df)
    assert list(scaler.fill) == [2.5, 0.1, 0] and list(scaler.scale[1:]) == [1, 1]
    np.testing.assert_allclose(
        [row.varied for row in scaled_df.collect()],
        (imputed - imputed.mean()) / imputed.std(),
    )
    assert {row[1:] for row in scaled_df.collect()} == {(0, 0)}
    np.testing.assert_allclose(
        [row.varied for row in scaler.inverse(scaled_df).collect()], imputed, atol=1e-12
    )
    correlations_df = profiling.compute_feature_correlations(spark, df.columns, moments)
    assert {row.correlation for row in correlations_df.collect()} == {None}


def test_scaling_is_shift_and_scale_invariant(spark):
    values = np.random.default_rng(0).integers(100, size=500).astype(float)
    points_df = make_points_df(
        spark, np.column_stack([values, values + 1e9, values * 1e-9])
    )
    scaled_df = fit_scaler(points_df, points_df.columns[1:]).transform(points_df)
    for column in points_df.columns[1:]:
        np.testing.assert_allclose(
            collect_column(scaled_df, column),
            (values - values.mean()) / values.std(),
            atol=1e-8,
        )


def test_select_features_error_lists_missing_features(spark):
    with pytest.raises(ValueError, match="quantity, unit_price"):
        select_features(make_points_df(spark, [1.0]), "point_id")


def test_principal_axes_match_hand_computed_values(spark):
    covariance = np.diag([0.5, 2.0])
    assert [
        PrincipalAxes.of("ab", covariance, threshold).kept
        for threshold in (0.75, 0.8, 0.95, 1)
    ] == [1, 1, 2, 2]
    axes = PrincipalAxes.of("ab", covariance, components=1)
    assert axes.explained_variance(spark).collect() == [
        (1, 0.8, 0.8, True),
        (2, 0.2, 1.0, False),
    ]
    assert axes.loadings(spark).collect() == [("a", 1, 0.0), ("b", 1, 1.0)]
    with pytest.raises(ValueError):
        PrincipalAxes.of("ab", covariance, components=3)


def test_constant_features_project_to_single_zero_component(spark):
    df = create_local_dataframe(spark, [(0.1, 7.0)] * 3, "a double, b double")
    scaler, axes = fit_scaler_and_pca(df, df.columns)
    assert (
        axes.projection.transform(scaler.transform(df)).drop("a", "b").collect()
        == [(0.0,)] * 3
    )
    assert axes.explained_variance(spark).count() == axes.loadings(spark).count() == 0


def test_histograms_include_upper_edge_and_widen_range_for_constant_columns(spark):
    df = create_local_dataframe(
        spark, [(0, 2.0), (1, 2.0), (10, 2.0)], "quantity long, unit_price double"
    )
    assert profiling.compute_line_histograms(
        df, {"quantity": 4, "unit_price": 2}
    ).collect() == [
        ("quantity", 0, 0.0, 2.5, 2),
        ("quantity", 1, 2.5, 5.0, 0),
        ("quantity", 2, 5.0, 7.5, 0),
        ("quantity", 3, 7.5, 10.0, 1),
        ("unit_price", 0, 1.5, 2.0, 0),
        ("unit_price", 1, 2.0, 2.5, 3),
    ]
    assert profiling.compute_line_histograms(df.where("false")).count() == 0
    assert {
        row.series
        for row in profiling.compute_score_distribution(df, "unit_price", 50).collect()
    } == {"histogram"}
    correlations_df = profiling.compute_pairwise_correlations(df, df.columns)
    assert [row.correlation for row in correlations_df.collect()] == [
        1,
        None,
        None,
        None,
    ]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    points_df = make_points_df(spark, [-9, -2, 4, 5, 6, 7, 8, 14 + 1e-10, 15])
    assert sorted(profiling.find_iqr_outliers(points_df, "pc1").collect()) == [
        (0, -9, "low", -2),
        (8, 15, "high", 14),
    ]
    unscaled_stats = profiling.compute_box_stats(
        points_df, fit_scaler(points_df, ["pc1"])
    ).first()
    assert unscaled_stats == ("before", "pc1", 4, 6, 8, -2, 14 + 1e-10, 2)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(50_000)
    sample = sample_exact(df, "id", 300).collect()
    assert (
        len(set(sample)) == 300
        and sample == sample_exact(df.repartition(3), "id", 300).collect()
    )
    assert len(set(sample) & set(sample_exact(df, "id", 300, seed=1).collect())) < 15
    assert sample_exact(spark.range(7), "id", 300).count() == 7


def test_row_numbers_are_consecutive_across_partitions(spark, set_limits):
    set_limits(group_rows=30)
    numbered_df = add_row_numbers(
        spark.range(-100, 100).selectExpr("id * id * id AS id"), "id", "number"
    )
    assert [row.number for row in sorted(numbered_df.collect())] == list(range(200))
