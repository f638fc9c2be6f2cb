"""Small test datasets. All shops, products and customers are synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillsight.runtime import create_local_dataframe
from tillsight.schema import FEATURES, INVOICE_LINES, component_names, numeric_schema
from tillsight.sources.model_store import ARTIFACTS

at = datetime.fromisoformat

HAND_CHECKED_LINES = [
    (1, "A1", "S1", "mug", 2, at("2024-01-05 23:00"), 5.0, 1, "UK"),
    (2, "A1", "S2", "lamp", 1, at("2024-01-05 23:00"), 20.0, 1, "UK"),
    (3, "A2", "S1", "mug", 6, at("2024-01-06 06:00"), 5.0, 1, "UK"),
    (4, "A3", "S3", "rug", 1, at("2024-01-09 21:00"), 40.0, 1, "FR"),
    (5, "B1", "S1", "mug", 3, at("2024-01-07 05:59"), 5.0, 2, "DE"),
    (6, "B1", "S1", "mug", 3, at("2024-01-07 05:59"), 5.0, 2, "DE"),
    (7, "D1", "S2", "lamp", 1, at("2025-01-08 22:00"), 20.0, 3, "UK"),
    (8, "E1", "S1", "mug", 1, at("2024-02-01 10:00"), 5.0, None, "UK"),
    (9, "E2", "S4", None, 1, at("2024-02-01 10:00"), 5.0, 4, "UK"),
    (10, "E3", "S1", "mug", -2, at("2024-02-01 10:00"), 5.0, 1, "UK"),
    (11, "E4", "S1", "mug", 1, at("2024-02-01 10:00"), 0.0, 4, "UK"),
    (12, "E5", "S1", "mug", 1, at("2024-02-01 10:00"), float("nan"), 4, "UK"),
    (13, "E6", "S1", "mug", None, at("2024-02-01 10:00"), float("inf"), 4, "UK"),
]


def make_lines_df(spark, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, INVOICE_LINES)


def make_dirty_lines(count: int = 400, seed: int = 0) -> list[tuple]:
    """Generate unsorted invoice lines with nulls in every non-key column and half the rows skewed to one customer.

    Dates span the start of daylight saving time. Transaction IDs are non-contiguous and start below zero.
    """
    rng = np.random.default_rng(seed)

    def pick(*values):
        return values[rng.integers(len(values))]

    def sample_timestamp():
        return at("2024-02-20 02:30") + timedelta(
            days=int(rng.integers(90)), hours=pick(0, 0, 5, 19, 21)
        )

    return [
        (
            7 * i - 50,
            pick(None, *(f"I{code}" for code in range(12))),
            pick(None, "007", "7", "ab", "AB", "ab "),
            pick(None, "", "mug", "Mug", "lamp", "rug", "vase", "é", "é"),
            pick(None, -1, 0, 1, 2, 3, 5, 8, 12, 24, 48, 1000),
            pick(None, *(sample_timestamp() for _ in range(6))),
            pick(
                None,
                float("nan"),
                0.0,
                0.001,
                0.5,
                1.25,
                2.5,
                3.75,
                4.0,
                9.99,
                12.5,
                80.0,
            ),
            1 if i % 2 else pick(None, *range(2, 40)),
            pick(None, "Ostrania", "Ostrania", "ostrania", "Veldmark"),
        )
        for i in range(count)
    ]


def make_points_df(spark, vectors, ids=None) -> DataFrame:
    """Create a DataFrame of points keyed by ``point_id``, which defaults to the index in ``vectors``."""
    vectors = np.asarray(vectors, dtype=float)
    vectors = vectors[:, None] if vectors.ndim == 1 else vectors
    ids = range(len(vectors)) if ids is None else ids
    rows = [
        (int(point_id), *vector) for point_id, vector in zip(ids, vectors, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, numeric_schema("point_id", component_names(vectors.shape[1]))
    )


def make_clustered_points(
    count: int = 600, dimensions: int = 4, seed: int = 0
) -> np.ndarray:
    """Generate imbalanced clusters with distant outliers and duplicates. A third of the points are identical."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (6, dimensions))
    stddevs = rng.uniform(0.1, 0.9, 6)
    cluster_ids = rng.choice(6, count, p=[0.4, 0.25, 0.15, 0.1, 0.07, 0.03])
    vectors = centres[cluster_ids] + stddevs[cluster_ids, None] * rng.normal(
        size=(count, dimensions)
    )
    vectors[:6] += rng.normal(0, 30, (6, dimensions))
    vectors[10:20] = vectors[20:30]
    vectors[-(count // 3) :] = vectors[40]
    return rng.permutation(vectors)


def make_lattice_points(
    count: int = 500, grid_size: int = 9, dimensions: int = 3, seed: int = 0
) -> np.ndarray:
    """Generate points on an integer grid, with many ties and many pairs at a distance of exactly 1."""
    return (
        np.random.default_rng(seed)
        .integers(grid_size, size=(count, dimensions))
        .astype(float)
    )


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return null, malformed, extreme and duplicate rows for each input table, with keys not in the regular data."""
    num_features = len(FEATURES)
    nan = float("nan")
    inf = float("inf")
    features = [
        [None] * num_features,
        [nan] * num_features,
        [inf, -inf, nan] * 5,
        [-3.0] * num_features,
        *[[2.0] * num_features] * 60,
    ]
    points = [[0.0] * 10, [-0.0] * 10, [40.0] * 10, *[[0.5] * 10] * 45]
    csv_lines = [
        '1,2,"open,4',
        '1,2,9" mug,4,,1,7,UK',
        ",,,,,,,",
        '1,007," ""a"", b ",+4,NA,1e-05,7.0,"<NA>"',
        " ",
    ]
    null_json = json.dumps(dict.fromkeys(FEATURES))
    payloads = [
        None,
        "",
        "null",
        "{}",
        f"[{null_json}]",
        null_json + "x",
        null_json,
        null_json.replace("null", '"1"'),
    ]
    return {
        "invoice_lines": [
            (10**12 + txn_id, *rest) for txn_id, *rest in make_dirty_lines()
        ],
        "export_lines": [(-i, "odd.csv", text) for i, text in enumerate(csv_lines)],
        "feature_records": [(-i, None, *values) for i, values in enumerate(features)],
        "score_requests": 2
        * [(-i, None, None, payload) for i, payload in enumerate(payloads)],
        "behavior_points": [
            (-(10**12) * i, *vector) for i, vector in enumerate(points)
        ],
    }


def copy_with_edge_cases(source: Path, target: Path) -> str:
    """Copy the saved model and input tables to ``target``, appending :func:`edge_case_rows`, and return its path."""
    for name, _ in ARTIFACTS.values():
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
    for name, rows in edge_case_rows().items():
        source_table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.table(
            list(zip(*rows, strict=True)), schema=source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target / f"{name}.parquet",
        )
    return str(target)


def collect_column(df: DataFrame, column: str, key: str = "point_id") -> np.ndarray:
    """Collect ``column`` into a NumPy array, sorted by ``key``."""
    return np.array(df.select(key, column).toArrow().sort_by(key)[column].to_pylist())
