"""Jobs that cluster invoice line embeddings and compare clustering methods and cluster counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.display import format_metric
from tillsight.operators.dbscan import MIN_POINTS, NOISE, RADIUS, dbscan
from tillsight.operators.kmeans import (
    NUM_CLUSTERS,
    assign_clusters_per_model,
    fit_kmeans,
    fit_kmeans_models,
)
from tillsight.operators.model import Model
from tillsight.operators.quality import ClusterShapes, calinski_harabasz, davies_bouldin
from tillsight.operators.silhouette import (
    estimate_silhouette,
    overall_silhouette,
    with_overall_silhouette,
)
from tillsight.operators.ward import (
    HIERARCHY,
    cut_merge_tree,
    ward_clusters,
    ward_clusters_approx,
    ward_merge_tree,
)
from tillsight.runtime import checkpoint, run_concurrently, create_local_dataframe
from tillsight.schema import DOUBLE, LONG, TEXT, get_embedding_columns, struct
from tillsight.sources.model_store import save_model
from tillsight.sources.tables import Source, read_table
from tillsight.sources.workspace import Workspace

# Display name of each method in reports. ``ward_approx`` can replace ``ward`` when exact linkage is too expensive.
METHOD_NAMES = {
    "kmeans": "K-Means",
    "dbscan": "DBSCAN",
    "ward": "Hierarchical",
    "ward_approx": "Hierarchical",
}
METHODS = ("kmeans", "dbscan", "ward")
QUALITY_METRICS = ("silhouette", "davies_bouldin", "calinski_harabasz")
CLUSTER_COUNTS = range(2, 11)

_COUNTS_SCHEMA = struct(
    model=TEXT, valid_clusters=LONG, scored_count=LONG, noise_count=LONG
)
_METRICS_SCHEMA = struct(_COUNTS_SCHEMA, **dict.fromkeys(QUALITY_METRICS, DOUBLE))


def read_points(spark: SparkSession, source: Source, key: str) -> DataFrame:
    """Read the key and embedding columns. Raises if a required column is missing."""
    points = read_table(spark, source, [key, "pc1"])
    return points.select(key, *get_embedding_columns(points))


def run_clustering(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str = "txn_id",
    clusters: int = NUM_CLUSTERS,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    methods: Sequence[str] = METHODS,
    csv: bool = False,
) -> DataFrame:
    """Cluster all points with each of ``methods`` (k-means, DBSCAN and Ward by default) and return the labels.

    K-means is the model used for scoring: its centroids are saved and its labels are written to the
    ``clustered`` table. The other methods cannot assign new points, so only their labels are saved.
    """
    workspace, points = Workspace(spark, output, csv), read_points(spark, source, key)
    points = checkpoint(points) if csv else points

    def run_method(method: str) -> DataFrame:
        if method != "kmeans":
            return _store_labels(
                workspace, points, key, clusters, radius, min_points, method
            )
        centroids = fit_kmeans(points, key, clusters).centroids
        save_model(spark, Model(centroids=centroids), workspace.model_path)
        table = workspace.replaceable("clustered")
        table.replace(centroids.assign(points))
        clustered_df = table.read()
        silhouette = estimate_silhouette(ClusterShapes(clustered_df, key))
        workspace.report(
            kmeans_silhouette=lambda: with_overall_silhouette(silhouette).drop("fit")
        )
        return clustered_df

    results = zip(
        methods,
        run_concurrently(spark, *(partial(run_method, method) for method in methods)),
        strict=True,
    )
    label_dfs = (
        df.selectExpr(key, f"cluster_id AS {_get_base_method(method)}_cluster")
        for method, df in results
    )
    return reduce(lambda left, right: left.join(right, key), label_dfs)


def _get_base_method(method: str) -> str:
    return method.removesuffix("_approx")


def _store_labels(
    workspace: Workspace,
    points: DataFrame,
    key: str,
    clusters: int,
    radius: float,
    min_points: int,
    method: str,
) -> DataFrame:
    compute_labels = {
        "kmeans": lambda: fit_kmeans(points, key, clusters)
        .centroids.assign(points)
        .select(key, "cluster_id"),
        "dbscan": lambda: dbscan(points, key, radius, min_points),
        "ward": lambda: ward_clusters(points, key, clusters),
        "ward_approx": lambda: ward_clusters_approx(points, key, clusters),
    }[method]
    return workspace.store(f"{_get_base_method(method)}_labels", compute_labels())


def run_evaluation(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str = "txn_id",
    clusters: int = NUM_CLUSTERS,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    score_noise: bool = True,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Fit the clustering ``methods`` on the same points and compare them on three quality metrics.

    Noise is scored as an extra cluster if ``score_noise`` is set and excluded otherwise. The metrics are
    null for a method that finds fewer than two non-noise clusters or only singleton clusters. The
    silhouette score is estimated; the other metrics are exact.
    """
    workspace = Workspace(spark, f"{output}/evaluation")
    points = read_points(spark, source, key)
    run_method = partial(
        _store_labels, workspace, points, key, clusters, radius, min_points
    )
    label_dfs = run_concurrently(
        spark, *(partial(run_method, method) for method in methods)
    )
    tagged_dfs = (
        df.select(key, "cluster_id", F.lit(i).alias("fit"))
        for i, df in enumerate(label_dfs)
    )
    labels_df = reduce(DataFrame.union, tagged_dfs)
    is_noise = F.col("cluster_id") == NOISE
    is_scored = F.lit(score_noise) | ~is_noise
    scores, point_counts = run_concurrently(
        spark,
        lambda: _compute_quality_metrics(
            ClusterShapes(
                checkpoint(labels_df.where(is_scored).join(points, key)), key, "fit"
            )
        ),
        labels_df.groupBy("fit")
        .agg(F.struct(F.count_if(is_scored), F.count_if(is_noise)))
        .collect,
    )
    rows = [
        (
            METHOD_NAMES[method],
            scores[i][0],
            *dict(point_counts).get(i, (0, 0)),
            *scores[i][1:],
        )
        for i, method in enumerate(methods)
    ]
    metrics_df = create_local_dataframe(spark, rows, _METRICS_SCHEMA)
    workspace.report(
        clustering_metrics=lambda: metrics_df,
        clustering_metrics_display=lambda: metrics_df.withColumns(
            {name: format_metric(name) for name in QUALITY_METRICS}
        ),
    )
    return metrics_df


def _compute_quality_metrics(shapes: ClusterShapes) -> dict[int, tuple]:
    """Return the non-noise cluster count and the three quality metrics for each fit."""
    counts_df = shapes.centres.table.groupBy("fit").agg(
        F.expr(f"count_if(cluster_id <> {NOISE}) AS valid_clusters")
    )
    metric_dfs = (
        counts_df,
        calinski_harabasz(shapes),
        davies_bouldin(shapes),
        overall_silhouette(estimate_silhouette(shapes)),
    )
    metrics_by_fit: dict[int, dict] = defaultdict(dict)
    for row in chain(
        *run_concurrently(counts_df.sparkSession, *(df.collect for df in metric_dfs))
    ):
        metrics_by_fit[row.fit] |= row.asDict()

    scores = defaultdict(lambda: (0, None, None, None))
    for fit, metrics in metrics_by_fit.items():
        is_scorable = (
            metrics["valid_clusters"] >= 2
            and metrics["cluster_count"] < metrics["point_count"]
        )
        scores[fit] = (
            metrics["valid_clusters"],
            *(metrics[name] if is_scorable else None for name in QUALITY_METRICS),
        )
    return scores


def run_cluster_count_search(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str = "txn_id",
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
) -> DataFrame:
    """Compare k-means fits across several cluster counts and save the centroids and labels of each.

    Counts that would put every distinct point in its own cluster are uninformative and are skipped.
    """
    workspace = Workspace(spark, f"{output}/cluster_count_search")
    points = read_points(spark, source, key)
    distinct_count = points.drop(key).distinct().limit(max(cluster_counts) + 1).count()
    valid_counts = [k for k in cluster_counts if k < distinct_count]
    fits = fit_kmeans_models(points, key, valid_counts or [1])
    clustered_df = assign_clusters_per_model(
        points, [fit.centroids for fit in fits.values()]
    )
    clustered_df = clustered_df.where(F.col("cluster_count").isin(valid_counts))
    centroid_dfs = (
        fit.to_table(spark).withColumn("cluster_count", F.lit(k))
        for k, fit in fits.items()
    )

    def compare_fits() -> DataFrame:
        shapes = ClusterShapes(clustered_df, key, "cluster_count")
        metrics_df = (
            calinski_harabasz(shapes)
            .join(davies_bouldin(shapes), "fit")
            .selectExpr(
                "int(fit) AS cluster_count",
                "within_ss AS inertia",
                "davies_bouldin",
                "calinski_harabasz",
            )
        )
        return workspace.store(
            "comparison",
            metrics_df.repartition(1).sortWithinPartitions("cluster_count"),
        )

    comparison_df, _, _ = run_concurrently(
        spark,
        compare_fits,
        lambda: workspace.store(
            "labels", clustered_df.select(key, "cluster_count", "cluster_id")
        ),
        lambda: workspace.store(
            "centroids", reduce(DataFrame.union, centroid_dfs).coalesce(1)
        ),
    )
    return comparison_df


def run_hierarchy(
    spark: SparkSession, source: Source, output: str, key: str = "txn_id"
) -> DataFrame:
    """Save the full Ward merge tree so it can be plotted as a dendrogram or cut at any cluster count."""
    return Workspace(spark, output).store(
        "ward_merges", ward_merge_tree(read_points(spark, source, key), key)
    )


def run_hierarchy_cut(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str = "txn_id",
    clusters: int = NUM_CLUSTERS,
    hierarchy: Source | None = None,
) -> DataFrame:
    """Label points by cutting a saved ``hierarchy`` (the workspace's by default) and write ``ward_labels_<n>``."""
    workspace = Workspace(spark, output)
    merges_df = read_table(
        spark,
        workspace.table_path("ward_merges") if hierarchy is None else hierarchy,
        HIERARCHY.names,
    )
    labels_df = cut_merge_tree(
        merges_df, read_points(spark, source, key), key, clusters
    )
    return workspace.store(f"ward_labels_{clusters}", labels_df)
