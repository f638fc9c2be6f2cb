"""Incremental updates of segment centroids from a stream of line embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.batches import Block
from tillsight.operators.kmeans import Centroids, compute_cluster_stats
from tillsight.operators.model import Model
from tillsight.runtime import create_local_dataframe
from tillsight.schema import DOUBLE, DOUBLES, LONG, struct
from tillsight.streaming.job import ForeachBatchJob

HALF_LIFE = 100_000
INITIAL_CENTROID_WEIGHT = 100.0

_STATE_SCHEMA = struct(
    cluster_id=LONG, centroid=DOUBLES, weight=DOUBLE, point_count=LONG, drift=DOUBLE
)


class StreamingKMeansJob(ForeachBatchJob):
    """Streaming k-means with exponential decay; cluster ids, and therefore segment names, are stable.

    Each batch moves a centroid to the weighted mean of its previous position and its new points. The table
    ``tracked_centroids`` stores each cluster's position, decayed ``weight``, cumulative point count, and
    ``drift`` from the saved position, which indicates when segment names need review.

    Args:
        half_life: the number of subsequent points after which a point's weight is halved. Counting points
            rather than batches keeps the decay independent of the trigger interval.
        saved_weight: the initial weight of each saved centroid, as a number of points.
    """

    name = "centroid_tracking"
    model_pieces = ("centroids",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Model,
        half_life: float = HALF_LIFE,
        saved_weight: float = INITIAL_CENTROID_WEIGHT,
    ) -> None:
        super().__init__(spark, output)
        self.saved = model.centroids
        self.half_life = half_life
        self.saved_weight = saved_weight
        self.input_schema = struct(**dict.fromkeys(self.saved.columns, DOUBLE))
        self.table = self.workspace.versioned("tracked_centroids", schema=_STATE_SCHEMA)

    def centroids(self) -> Centroids:
        """Return the current centroids, ready to be saved as part of a model."""
        return self.saved.moved_to(self._state().centroid)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._state(before=batch_id)
        (stats,) = compute_cluster_stats(
            batch_df, [self.saved.moved_to(state.centroid)]
        )
        weight = (
            state.weight * 0.5 ** (stats.counts.sum() / self.half_life) + stats.counts
        )
        learning_rate = stats.counts / np.where(stats.counts > 0, weight, 1)
        positions = state.centroid + learning_rate[:, None] * (
            stats.means - state.centroid
        )
        drift = np.linalg.norm(positions - self.saved.positions, axis=1)
        rows = zip(
            self.saved.ids,
            positions.tolist(),
            weight,
            state.point_count + stats.counts,
            drift,
            strict=True,
        )
        self.table.replace(
            create_local_dataframe(self.spark, rows, _STATE_SCHEMA).coalesce(1),
            batch_id,
        )

    def _state(self, before: int | None = None) -> Block:
        stored = self.table.read(before).toArrow().sort_by("cluster_id")
        if len(stored):
            return Block.from_arrow(stored)
        return Block(centroid=self.saved.positions).with_columns(
            weight=self.saved_weight, point_count=0
        )
