"""Tests for geospatial outage clustering, checked against a brute-force pairwise reference."""

import numpy as np
import pytest

from meterlake.operators.components import connected_components
from meterlake.operators.outages import cluster_outages
from meterlake.plans.outages import outage_clusters
from tests.builders import make_error_read, make_df, on
from tests.compare import rows_of, run_sql

METRES_PER_DEGREE = 6_371_000 * np.pi / 180
FAILED_METERS_SQL = """
    WITH positions AS (
        FROM meter_geo WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY lat, lon) = 1
    )
    SELECT DISTINCT reading_date_time::DATE, meter_id, lat, lon
    FROM readings JOIN positions USING (meter_id) WHERE reading_type = 'ERR'
"""


def compute_reference_clusters(failed_meters: list[tuple]) -> list[tuple]:
    rows = []
    for day in {row[0] for row in failed_meters}:
        _, meter_ids, lat, lon = zip(
            *sorted(row for row in failed_meters if row[0] == day)
        )
        phi, lam = np.radians(lat), np.radians(lon)
        lon_term = (
            np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2
        )
        haversine = (np.sin((phi[:, None] - phi) / 2) ** 2 + lon_term).clip(0, 1)
        adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 250
        labels = np.arange(len(meter_ids))
        while (
            (min_labels := np.where(adjacency, labels, len(meter_ids)).min(axis=1))
            != labels
        ).any():
            labels = min_labels
        rows += [
            (day, meter_id, meter_ids[label], int((labels == label).sum()))
            for meter_id, label in zip(meter_ids, labels)
        ]
    return sorted(rows)


def assert_clusters(spark, daily_positions: list[np.ndarray]) -> list[int]:
    """Assert that clusters match the reference and return the cluster count per day. Each array holds one day's failed meter positions."""
    failed_meters = [
        (on("2013-01-01", day), f"{day}-{n}", float(lat), float(lon))
        for day, positions in enumerate(daily_positions)
        for n, (lat, lon) in enumerate(positions)
    ]
    readings_df = make_df(
        spark,
        "readings",
        [make_error_read(meter_id, str(day)) for day, meter_id, *_ in failed_meters],
    )
    actual = rows_of(
        cluster_outages(
            readings_df, make_df(spark, "meter_geo", [row[1:] for row in failed_meters])
        )
    )
    assert actual == compute_reference_clusters(failed_meters)
    return [
        len({row[2] for row in actual if row[0] == on("2013-01-01", day)})
        for day in range(len(daily_positions))
    ]


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_outage_clusters_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert rows_of(outage_clusters(spark, data_dir)) == compute_reference_clusters(
        rows_of(run_sql(data_dir, FAILED_METERS_SQL))
    )


def test_handles_poles_antimeridian_and_radius_boundary(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = np.random.default_rng(0)
    scattered = rng.uniform(-2000, 2000, (300, 2)) / METRES_PER_DEGREE
    antimeridian = np.column_stack(
        [scattered[:, 0], np.where(scattered[:, 1] < 0, 180, -180) + scattered[:, 1]]
    )
    pole = np.column_stack([90 - np.abs(scattered[:, 0]), rng.uniform(-180, 180, 300)])
    chains = [
        np.outer(np.arange(100), (step / METRES_PER_DEGREE, 0)) + (50, 1)
        for step in (249.99, 250.01)
    ]
    counts = assert_clusters(
        spark, [scattered + (50, -20), antimeridian, pole, *chains]
    )
    assert counts[3:] == [1, 100]
    assert all(1 < count < 200 for count in counts[:3])


def test_single_pair_within_radius_merges_dense_clusters(spark):
    rng = np.random.default_rng(1)

    def make_two_clusters(gap_m: float) -> np.ndarray:
        cluster = np.vstack([rng.uniform((0.5, -20), (30, 20), (600, 2)), (0, 0)])
        return np.vstack([-cluster, cluster + (gap_m, 0)]) / METRES_PER_DEGREE + (
            10.0004,
            10.0004,
        )

    assert assert_clusters(
        spark,
        [make_two_clusters(249.9), make_two_clusters(250.1), np.full((500, 2), 12.5)],
    ) == [1, 2, 1]


def test_connected_components_merges_long_permuted_chains_across_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    chains = np.split(np.random.default_rng(2).permutation(2000), 2)
    edges = [(0, int(a), int(b)) for chain in chains for a, b in zip(chain, chain[1:])]
    edges.append((1, int(chains[0][0]), int(chains[1][0])))
    labels = rows_of(
        connected_components(make_df(spark, "scope int, a bigint, b bigint", edges))
    )
    nodes_by_component = {}
    for scope, node, component in labels:
        nodes_by_component.setdefault((scope, component), []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        [*map(sorted, chains), sorted(edges[-1][1:])]
    )


@pytest.mark.parametrize("radius_m", [-250.0, 1.0, 3e7])
def test_rejects_invalid_radius(spark, sample_dir, radius_m):
    with pytest.raises(ValueError, match="radius"):
        outage_clusters(spark, sample_dir, radius_m)
