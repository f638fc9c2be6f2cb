"""Clustering and cluster evaluation queries over the embedded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import dbscan as density
from tillsight.operators import kmeans, quality, ward
from tillsight.operators.features import customer_features
from tillsight.operators.lof import local_outlier_factors
from tillsight.operators.model import Model
from tillsight.operators.segments import segment_customers
from tillsight.operators.silhouette import (
    estimate_silhouette,
    exact_silhouette,
    with_overall_silhouette,
)
from tillsight.plans.clustering import (
    run_cluster_count_search,
    run_clustering,
    run_evaluation,
    run_hierarchy,
    run_hierarchy_cut,
)
from tillsight.plans.reporting import run_scatter_tables
from tillsight.queries.inputs import (
    CLUSTER_CTE,
    COMPONENTS,
    POINT_CTE,
    behavior_points,
    load_modelled_points,
    load_modelled_records,
    load_clean_lines,
    statement,
)
from tillsight.runtime import cached, checkpoint, run_concurrently, new_scratch_path
from tillsight.schema import get_embedding_columns
from tillsight.sources.model_store import load_model, save_model
from tillsight.sources.workspace import Workspace

KEY = "point_id"


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=5) on all embedded lines and save the centroids. Returns one row per cluster."""
    result = kmeans.fit_kmeans(behavior_points(spark, data_dir), KEY)
    save_model(
        spark, Model(centroids=result.centroids), new_scratch_path(spark, "centroids")
    )
    return result.to_table(spark)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedded line to the nearest saved centroid, returning the cluster ID and distance."""
    centroids = load_model(spark, data_dir, ["centroids"]).centroids
    assigned = centroids.assign(
        behavior_points(spark, data_dir), distance="centroid_distance"
    )
    return assigned.select(KEY, "cluster_id", "centroid_distance")


KMEANS_ASSIGN_SQL = statement(
    POINT_CTE,
    CLUSTER_CTE,
    "SELECT id AS point_id, cluster_id, distance AS centroid_distance FROM clusters",
)


def kmeans_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the saved centroids, so that cluster IDs and names stay valid."""
    centroids = load_model(spark, data_dir, ["centroids"]).centroids
    with cached(behavior_points(spark, data_dir).select(*centroids.columns)) as points:
        result, num_iterations = kmeans.refresh_kmeans(points, centroids)
    return result.to_table(spark).selectExpr("*", f"{num_iterations} AS round_count")


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 10 and return the inertia and two quality metrics for each k."""
    return run_cluster_count_search(
        spark,
        behavior_points(spark, data_dir),
        new_scratch_path(spark, "choose-k"),
        KEY,
    )


def kmeans_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers rather than lines into five segments, returning each customer's segment and scaled features."""
    return segment_customers(customer_features(load_clean_lines(spark, data_dir)))


def _build_dbscan_sql(radius: float, min_points: int) -> str:
    return statement(
        POINT_CTE,
        f"""
near AS (SELECT a.id, b.id AS other FROM points a, points b WHERE list_distance(a.v, b.v) <= {radius}),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= {min_points}),
links AS (SELECT * FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin),
numbered AS (SELECT id AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY id)""",
        """SELECT id AS point_id, coalesce(min(number), -1) AS cluster_id,
                  CASE WHEN id IN (FROM cores) THEN 'core' WHEN cluster_id >= 0 THEN 'border' ELSE 'noise' END
                      AS point_role
           FROM near LEFT JOIN numbered USING (other) GROUP BY id""",
    )


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on all embedded lines with a radius of 1.0 and a minimum of 15 points."""
    return density.dbscan(behavior_points(spark, data_dir), KEY)


DBSCAN_SQL = _build_dbscan_sql(1.0, 15)


def dbscan_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate DBSCAN with a 10% radius tolerance, for very dense embeddings."""
    labels = density.dbscan_approx(behavior_points(spark, data_dir), KEY)
    return labels.selectExpr(KEY, "cluster_id", "point_role = 'core' AS is_core")


def cluster_noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and noise points for the default and tuned DBSCAN parameters."""
    settings = [
        (density.DEFAULT_RADIUS, density.DEFAULT_MIN_POINTS),
        (density.RADIUS, density.MIN_POINTS),
    ]
    return density.noise_summary(behavior_points(spark, data_dir), KEY, settings)


CLUSTER_NOISE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT {min_points} AS min_points, {radius}::DOUBLE AS radius,
               count(DISTINCT cluster_id) FILTER (cluster_id >= 0) AS cluster_count,
               count(*) FILTER (cluster_id < 0) AS noise_count FROM ({_build_dbscan_sql(radius, min_points)})"""
    for radius, min_points in ((0.5, 10), (1.0, 15))
)


def density_radius_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-distance quantiles of the embedded lines (k=15, counting the point itself) to tune DBSCAN's radius."""
    return density.radius_profile(behavior_points(spark, data_dir), KEY)


DENSITY_RADIUS_PROFILE_SQL = statement(
    POINT_CTE,
    """
reach AS (
    SELECT list_distance(a.v, b.v) AS distance FROM points a, points b
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance) = 15)""",
    f"""SELECT unnest({list(density.CORE_SHARES)}::DOUBLE[]) AS core_share,
               unnest(quantile_cont(distance, {list(density.CORE_SHARES)})) AS radius
        FROM reach HAVING count(*) > 0""",
)


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embedded lines into five clusters using exact Ward linkage."""
    return ward.ward_clusters(behavior_points(spark, data_dir), KEY)


def ward_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five Ward clusters from k-means micro-clusters, for when the exact hierarchy is too expensive."""
    return ward.ward_clusters_approx(behavior_points(spark, data_dir), KEY)


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full Ward hierarchy. Returns one row per merge."""
    merges = run_hierarchy(
        spark,
        behavior_points(spark, data_dir),
        new_scratch_path(spark, "hierarchy"),
        KEY,
    )
    return merges.select(*ward.MERGE.names)


def ward_recut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Ward hierarchy once, then cut it at three and at eight clusters to label each embedded line."""
    points = behavior_points(spark, data_dir)
    output = new_scratch_path(spark, "hierarchy")
    run_hierarchy(spark, points, output, KEY)

    def cut_hierarchy(k: int) -> DataFrame:
        return run_hierarchy_cut(spark, points, output, KEY, k).selectExpr(
            f"{k} AS segment_count", "*"
        )

    coarse_labels, fine_labels = run_concurrently(
        spark, lambda: cut_hierarchy(3), lambda: cut_hierarchy(8)
    )
    return coarse_labels.union(fine_labels)


def label_scatter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DBSCAN, Ward and LOF labels of all embedded lines, along with their scatter plot tables."""
    points = behavior_points(spark, data_dir)
    workspace = Workspace(spark, new_scratch_path(spark, "scatter"))
    run_concurrently(
        spark,
        lambda: run_clustering(
            spark, points, workspace.root, KEY, methods=["dbscan", "ward"]
        ),
        lambda: workspace.store(
            "verdicts", local_outlier_factors(points, KEY).toDF(KEY, "lof", "lof_label")
        ),
    )
    return run_scatter_tables(spark, points, workspace.root, KEY)


def cluster_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return each embedded line's k-means, DBSCAN and Ward labels."""
    return run_clustering(
        spark,
        behavior_points(spark, data_dir),
        new_scratch_path(spark, "clustering"),
        KEY,
    )


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return three quality metrics for each of the three clustering methods."""
    metrics = run_evaluation(
        spark,
        behavior_points(spark, data_dir),
        new_scratch_path(spark, "evaluation"),
        KEY,
    )
    return metrics.drop("scored_count", "noise_count")


def compare_clusterings_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each method's quality metrics excluding noise points, along with the number of points excluded."""
    points = behavior_points(spark, data_dir)
    output = new_scratch_path(spark, "evaluation")
    return run_evaluation(spark, points, output, KEY, score_noise=False)


def _load_cluster_shapes(spark: SparkSession, data_dir: str) -> quality.ClusterShapes:
    return quality.ClusterShapes(
        load_modelled_points(spark, data_dir, "centroids"), KEY
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of the saved clusters on the embedded lines, per cluster and overall."""
    return with_overall_silhouette(
        exact_silhouette(_load_cluster_shapes(spark, data_dir))
    ).drop("fit")


SILHOUETTE_SQL = statement(
    POINT_CTE,
    CLUSTER_CTE,
    """
means AS (
    SELECT p.id, p.cluster_id, o.cluster_id AS other, avg(list_distance(p.v, o.v)) FILTER (p.id <> o.id) AS mean
    FROM clusters p, clusters o GROUP BY ALL),
widths AS (
    SELECT id, cluster_id, min(mean) FILTER (other = cluster_id) AS a, min(mean) FILTER (other <> cluster_id) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a + b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s
    FROM means GROUP BY id, cluster_id)""",
    """SELECT cluster_id, count(*) AS point_count, avg(s) AS cluster_silhouette,
              (SELECT avg(s) FROM widths) AS overall_silhouette FROM widths GROUP BY cluster_id""",
)


def silhouette_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the saved clusters on all feature records in linear time."""
    records = load_modelled_records(spark, data_dir, "centroids")
    points = checkpoint(
        records.select("record_id", "cluster_id", *get_embedding_columns(records))
    )
    cluster_stats = quality.ClusterShapes(points, "record_id")
    return with_overall_silhouette(estimate_silhouette(cluster_stats)).drop("fit")


_MEAN_VECTOR_EXPR = (
    "[" + ", ".join(f"avg(v[{i + 1}])" for i in range(len(COMPONENTS))) + "]"
)
_CENTROID_CTE = f"\ncentres AS (SELECT cluster_id, {_MEAN_VECTOR_EXPR} AS centre FROM clusters GROUP BY cluster_id)"


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index (scatter relative to separation) of the saved clusters. Lower is better."""
    return quality.davies_bouldin(_load_cluster_shapes(spark, data_dir)).selectExpr(
        "ifnull(max(cluster_count), 0) AS cluster_count",
        "max(davies_bouldin) AS davies_bouldin",
    )


DAVIES_BOULDIN_SQL = statement(
    POINT_CTE,
    CLUSTER_CTE,
    _CENTROID_CTE,
    """
shapes AS (
    SELECT cluster_id, centre, avg(list_distance(v, centre)) AS scatter
    FROM clusters JOIN centres USING (cluster_id) GROUP BY ALL),
worst AS (
    SELECT max(coalesce((a.scatter + b.scatter) / nullif(list_distance(a.centre, b.centre), 0), 0)) AS ratio
    FROM shapes a, shapes b GROUP BY a.cluster_id)""",
    "SELECT count(*) AS cluster_count, if(count(*) > 1, avg(ratio), NULL) AS davies_bouldin FROM worst",
)


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz index (variance ratio) of the saved clusters. Higher is better."""
    return quality.calinski_harabasz(_load_cluster_shapes(spark, data_dir)).selectExpr(
        *(
            f"ifnull(max({name}), 0) AS {name}"
            for name in ("cluster_count", "between_ss", "within_ss")
        ),
        "max(calinski_harabasz) AS calinski_harabasz",
    )


CALINSKI_HARABASZ_SQL = statement(
    POINT_CTE,
    CLUSTER_CTE,
    _CENTROID_CTE,
    f"""SELECT count(DISTINCT cluster_id) AS cluster_count, sum(pow(list_distance(centre, overall), 2)) AS between_ss,
               sum(pow(list_distance(v, centre), 2)) AS within_ss,
               CASE WHEN cluster_count < 2 THEN NULL WHEN within_ss = 0 THEN 1
                    ELSE between_ss / (cluster_count - 1) / (within_ss / (count(*) - cluster_count)) END
                   AS calinski_harabasz
        FROM clusters JOIN centres USING (cluster_id), (SELECT {_MEAN_VECTOR_EXPR} AS overall FROM points)""",
)
