"""Overlapping spatial partitions for approximate neighbourhood operations that must use only one shuffle.

A point's primary region (``at_home``) is that of its nearest centre; it is also replicated to a few regions
whose boundaries are close. Centres are initialised from a uniform sample, so they follow the data density and
regions are similar in size. A larger table gets more regions, which keeps the work per point constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.batches import Block, map_blocks
from tillsight.operators.sampling import sample_exact
from tillsight.runtime import share
from tillsight.schema import FLAG, struct
from tillsight.session import Limits
from tillsight.spatial.cells import CELL_POINT_SCHEMA, apply_in_cells
from tillsight.spatial.index import PointIndex, euclidean_cost

# Maximum number of regions that one point can belong to.
MAX_REPLICAS = 8
# Caps the centres that are collected and broadcast. Beyond it, at billion-point scale, regions grow instead.
MAX_REGIONS = 2**19
MIN_REGION_POINTS = 1000

_REPLICA_SCHEMA = struct(CELL_POINT_SCHEMA, at_home=FLAG)


@dataclass(frozen=True)
class RegionPartitioner:
    """Partitions points into the Voronoi regions of ``centres``, numbered from 0 by row."""

    centres: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, point_count: int) -> RegionPartitioner:
        """Fit regions to ``point_count`` distinct, materialised points; there must be at least one.

        One k-means iteration moves each sampled centre to the mean of its points, which shifts the
        boundaries into sparser areas. Centres that were sampled among outliers are dropped.
        """
        spark = points.sparkSession
        min_regions = math.ceil(
            point_count
            / max(MIN_REGION_POINTS, Limits.of(spark).cell_points / MAX_REPLICAS)
        )
        k = min(
            max(
                min_regions,
                min(
                    spark.sparkContext.defaultParallelism,
                    point_count // MIN_REGION_POINTS,
                ),
            ),
            MAX_REGIONS,
        )
        sample = Block.from_arrow(
            sample_exact(points, "id", k, row_count=point_count).toArrow()
        ).vector
        mean = F.array(
            *(F.avg(F.col("vector")[axis]) for axis in range(sample.shape[1]))
        )
        stats = (
            cls(sample)
            .place(points)
            .groupBy("cell")
            .agg(mean.alias("vector"), F.count("*").alias("size"))
        )
        centres = Block.from_arrow(
            stats.where(F.col("size") >= point_count / k / 8).toArrow().sort_by("cell")
        )
        # Round away floating-point differences caused by Spark's non-deterministic summation order.
        mantissas, exponents = np.frexp(centres.vector)
        return cls(np.ldexp(mantissas.round(11), exponents))

    def __len__(self) -> int:
        return len(self.centres)

    def place(self, points: DataFrame, overlap: float = 0.0) -> DataFrame:
        """Assign points to regions, returning one row per point and ``cell``.

        A point is replicated across a boundary that is within ``overlap`` times the distance to its nearest centre.
        """
        region_ids = np.arange(len(self))
        replica_count = min(MAX_REPLICAS, len(self)) if overlap else 1
        shared_index = share(
            points.sparkSession,
            PointIndex(
                Block(id=region_ids, vector=self.centres).with_columns(weight=1)
            ),
        )

        def assign_regions(block: Block) -> Iterator[Block]:
            index = shared_index.value
            max_distance = np.full(len(block), np.inf)
            distance, cell = index.nearest(
                block.with_columns(id=-1), replica_count, max_distance, euclidean_cost
            )
            centres = index.points.vector[cell]
            nearest_distance = distance[:, :1]
            centre_distances = np.linalg.norm(centres - centres[:, :1], axis=2)
            in_overlap = (
                distance**2 - nearest_distance**2
                <= 2 * centre_distances * overlap * nearest_distance
            )
            rows, ranks = np.nonzero(in_overlap | (np.arange(replica_count) == 0))
            yield block[rows].with_columns(
                cell=cell[rows, ranks], at_home=ranks == 0, visiting=False
            )

        return map_blocks(points, assign_regions, _REPLICA_SCHEMA)

    def apply(
        self,
        points: DataFrame,
        overlap: float,
        func: Callable[[Block], Block],
        schema: StructType,
    ) -> DataFrame:
        """Run ``func`` on each region's points, sorted by ``id``, with one task per region."""
        return apply_in_cells(
            self.place(points, overlap),
            len(self),
            lambda members, _: [func(members)],
            schema,
        )
