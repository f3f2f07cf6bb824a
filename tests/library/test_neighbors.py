import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from statloom.clustering.density import dbscan
from statloom.neighbors import cells, exact, graphs
from tests import brute_force
from tests.brute_force import squared_distances
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    make_dataframe,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def lumpy():
    """Return skewed 2D points: a third at the origin, a dense cluster, a line, sparse noise and two far outliers."""
    rng = np.random.default_rng(0)
    collinear_points = np.column_stack([np.full(150, 40.0), np.arange(150)])
    point_groups = [
        np.zeros((400, 2)),
        rng.normal(5, 0.3, (350, 2)),
        collinear_points,
        rng.integers(-90, 90, (300, 2)),
    ]
    return rng.permutation(np.vstack([*point_groups, [[1e7, 0], [-1e7, 1e7]]]))


def test_knn_join_is_exact_when_hot_cells_are_split_across_tasks(
    spark, monkeypatch, lumpy
):
    monkeypatch.setattr(cells, "QUERIES_PER_TASK", 100)
    df = make_dataframe(spark, id=np.arange(len(lumpy)), x=lumpy)
    actual = collect_as_pandas(
        exact.knn_join(df, df, "id", "x", 6, exclude_self=True)
    ).sort_values(["id", "neighbor_rank"])
    neighbor_ids, sq_distances = brute_force.nearest_neighbors(lumpy, 6)
    assert list(actual.neighbor) == list(neighbor_ids.ravel())
    assert_close(actual.distance, np.sqrt(sq_distances).ravel())


def test_radius_join_returns_each_pair_once_when_dense_cells_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(exact, "PAIRING_ROWS", 10)
    points = np.random.default_rng(0).integers(-3, 3, (300, 4))
    df = make_dataframe(spark, id=np.arange(300), **dict(zip("abcd", points.T)))
    distances = np.sqrt(squared_distances(points, points))
    expected = [
        (a, b, distances[a, b])
        for a, b in np.argwhere(np.triu(distances <= 3, 1)).tolist()
    ]
    assert_same_rows(exact.radius_join(df, "id", list("abcd"), 3.0), expected)


def test_dbscan_is_exact_on_dense_regions_and_duplicates(spark, monkeypatch, lumpy):
    monkeypatch.setattr(cells, "QUERIES_PER_TASK", 100)
    actual = collect_as_pandas(
        dbscan(
            make_dataframe(spark, id=np.arange(len(lumpy)), x=lumpy), "id", "x", 10.0, 5
        )
    ).sort_values("id")
    for name, expected in zip(
        ("n_close", "role", "cluster"), brute_force.dbscan(lumpy, 10, 5)
    ):
        assert list(actual[name]) == list(expected)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_IN_MEMORY", 1)
    path_nodes = np.random.default_rng(0).permutation(20_000)
    leaf_nodes = np.arange(20_001, 30_000)
    edges_df = make_dataframe(
        spark,
        8,
        src=np.r_[path_nodes[1:], leaf_nodes, -1],
        dst=np.r_[path_nodes[:-1], leaf_nodes * 0 + 20_000, -1],
    )
    actual = (
        graphs.connected_components(edges_df)
        .groupBy("component", "component_size")
        .count()
    )
    assert_same_rows(
        actual, [(0, 20_000, 20_000), (20_000, 10_000, 10_000), (-1, 1, 1)]
    )
