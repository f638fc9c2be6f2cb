"""Model persistence: a folder with one small Parquet table per artifact, readable by any engine.

Each artifact records its own ``fit_id`` and, as ``basis_id``, that of the upstream artifact it was fitted on.
After an artifact is refitted, its dependents are rejected as stale until they are refitted too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.batches import to_matrix
from tillsight.operators.forest import NODES_SCHEMA, Forest
from tillsight.operators.kmeans import Centroids
from tillsight.operators.model import Model
from tillsight.operators.pca import Projection
from tillsight.operators.scaling import Scaler
from tillsight.runtime import collect_bounded, run_concurrently
from tillsight.schema import FEATURES, component_names
from tillsight.sources import files
from tillsight.sources.tables import read_table, write_table

MAX_ARTIFACT_ROWS = 1_000_000

# Table name and required columns for each model artifact.
ARTIFACTS = {
    "scaler": (
        "saved_scaler",
        ("feature_name", "fill_value", "mean_value", "scale_value"),
    ),
    "projection": ("saved_loadings", ("feature_name", "pc1")),
    "centroids": ("saved_centroids", ("cluster_id", "pc1")),
    "forest": ("saved_forest", (*NODES_SCHEMA.names, "score_offset")),
    "personas": ("persona_names", ("cluster_id", "persona_name")),
}
ARTIFACT_DEPENDENCIES = {
    "projection": "scaler",
    "centroids": "projection",
    "forest": "projection",
    "personas": "centroids",
}
EMBEDDING_ARTIFACTS = ("scaler", "projection")
ARTIFACTS_WITHOUT_PERSONAS = (*EMBEDDING_ARTIFACTS, "centroids", "forest")
ALL_ARTIFACTS = tuple(ARTIFACTS)


def save_model(spark: SparkSession, model: Model, folder: str) -> dict[str, DataFrame]:
    """Write the artifacts present in ``model`` and return the stored tables. Other saved artifacts are unchanged."""
    tables: dict[str, pa.Table] = {}
    for artifact in (
        artifact for artifact in ARTIFACTS if getattr(model, artifact) is not None
    ):
        table = _to_table(getattr(model, artifact))
        upstream = ARTIFACT_DEPENDENCIES.get(artifact)
        basis_id = (
            _get_id_value(tables[upstream], "fit_id")
            if upstream in tables
            else _read_fit_id(spark, folder, upstream)
        )
        # The id is a content hash, so an identical refit does not invalidate downstream artifacts.
        fit_id = hashlib.sha256(
            repr((table.to_pydict(), basis_id)).encode()
        ).hexdigest()[:16]
        for name, value in (("fit_id", fit_id), ("basis_id", basis_id)):
            table = table.append_column(name, pa.repeat(value, len(table)))
        tables[artifact] = table

    def save(artifact: str) -> DataFrame:
        stored_df = write_table(
            spark.createDataFrame(tables[artifact]).coalesce(1),
            _get_artifact_path(folder, artifact),
        )
        return stored_df.drop("fit_id", "basis_id")

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(save, artifact) for artifact in tables)),
            strict=True,
        )
    )


def load_model(
    spark: SparkSession, folder: str, artifacts: Sequence[str] = ALL_ARTIFACTS
) -> Model:
    """Load the named artifacts (all by default). Raises if any is missing, incomplete or stale."""
    missing = [
        ARTIFACTS[artifact][0]
        for artifact in artifacts
        if not files.exists(spark, _get_artifact_path(folder, artifact))
    ]
    if missing:
        raise FileNotFoundError(f"the model at {folder} lacks {', '.join(missing)}")

    def load(artifact: str) -> pa.Table:
        name, columns = ARTIFACTS[artifact]
        table = collect_bounded(
            read_table(spark, _get_artifact_path(folder, artifact), columns),
            MAX_ARTIFACT_ROWS,
            name,
        )
        if any(column.null_count for column in table.columns):
            raise ValueError(f"{name} at {folder} has missing values")
        return table

    tables = dict(
        zip(
            artifacts,
            run_concurrently(
                spark, *(partial(load, artifact) for artifact in artifacts)
            ),
            strict=True,
        )
    )
    for artifact, upstream in ARTIFACT_DEPENDENCIES.items():
        if len(tables.get(artifact, ())) and upstream in tables:
            if _get_id_value(tables[artifact], "basis_id") != _get_id_value(
                tables[upstream], "fit_id"
            ):
                raise ValueError(
                    f"{ARTIFACTS[artifact][0]} at {folder} belongs to another fit of {ARTIFACTS[upstream][0]}"
                )
    return Model(
        **{artifact: _from_table(artifact, table) for artifact, table in tables.items()}
    )


def _get_id_value(table: pa.Table, name: str) -> str:
    """Return the value of an id column, or an empty string if the artifact was written without ids."""
    return table[name][0].as_py() if name in table.column_names and len(table) else ""


def _read_fit_id(spark: SparkSession, folder: str, artifact: str | None) -> str:
    if artifact is None or not files.exists(
        spark, _get_artifact_path(folder, artifact)
    ):
        return ""
    row = (
        spark.read.schema("fit_id string")
        .parquet(_get_artifact_path(folder, artifact))
        .first()
    )
    return (row and row.fit_id) or ""


def _get_artifact_path(folder: str, artifact: str) -> str:
    return f"{folder}/{ARTIFACTS[artifact][0]}.parquet"


def _to_table(artifact: object) -> pa.Table:
    match artifact:
        case Scaler(features, fill, mean, scale):
            values = {"fill_value": fill, "mean_value": mean, "scale_value": scale}
            return pa.table(
                {"feature_no": range(len(features)), "feature_name": features, **values}
            )
        case Projection(features, weights):
            loadings = dict(zip(artifact.components, weights.T, strict=True))
            return pa.table(
                {
                    "feature_no": range(len(features)),
                    "feature_name": features,
                    **loadings,
                }
            )
        case Centroids(columns, ids, positions):
            return pa.table(
                {"cluster_id": ids, **dict(zip(columns, positions.T, strict=True))}
            )
        case Forest(nodes, offset):
            return nodes.append_column(
                "score_offset", pa.array(np.full(len(nodes), offset))
            )
    return pa.table(
        {
            "cluster_id": pa.array(artifact.keys(), pa.int64()),
            "persona_name": pa.array(artifact.values(), pa.string()),
        }
    )


def _from_table(artifact: str, table: pa.Table) -> object:
    components = [
        name
        for name in component_names(table.num_columns)
        if name in table.column_names
    ]
    match artifact:
        case "scaler":
            features, table = _sort_by_training_order(table)
            return Scaler(
                features,
                *to_matrix(
                    table.select(["fill_value", "mean_value", "scale_value"]).columns
                ).T,
            )
        case "projection":
            features, table = _sort_by_training_order(table)
            return Projection(features, to_matrix(table.select(components).columns))
        case "centroids":
            table = table.sort_by("cluster_id")
            return Centroids(
                tuple(components),
                table["cluster_id"].to_numpy(),
                to_matrix(table.select(components).columns),
            )
        case "forest":
            return Forest(
                table.select(NODES_SCHEMA.names),
                table["score_offset"][0].as_py() if len(table) else 0.0,
            )
    return dict(
        zip(
            table["cluster_id"].to_pylist(),
            table["persona_name"].to_pylist(),
            strict=True,
        )
    )


def _sort_by_training_order(table: pa.Table) -> tuple[tuple[str, ...], pa.Table]:
    """Sort by ``feature_no``, or else ``FEATURES`` order. Row order is not stored but determines summation order."""
    if "feature_no" in table.column_names:
        table = table.sort_by("feature_no")
    else:
        table = table.take(
            np.argsort(
                [FEATURES.index(name) for name in table["feature_name"].to_pylist()]
            )
        )
    return tuple(table["feature_name"].to_pylist()), table
