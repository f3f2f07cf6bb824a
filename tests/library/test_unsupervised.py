from itertools import combinations

import numpy as np
import pytest

from statloom.clustering.hierarchy import build_hierarchy
from statloom.clustering.medoids import kmedoids
from statloom.clustering.mixtures import poisson_clusters
from statloom.reduction import impute
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    make_dataframe,
)


@pytest.fixture(scope="module")
def blobs(spark):
    """Generate three well-separated clusters, where each point's true cluster is its id modulo 3."""
    centers = np.array([[0, 0], [10, 0], [0, 25]])
    return make_dataframe(
        spark,
        id=np.arange(600),
        x=np.tile(centers, (200, 1)) + np.random.default_rng(0).normal(size=(600, 2)),
    )


def assert_recovers_blobs(df, label_col):
    pdf = collect_as_pandas(df)
    assert (
        len(pdf) == 600
        and len(set(zip(pdf.id % 3, pdf[label_col]))) == pdf[label_col].nunique() == 3
    )


@pytest.mark.parametrize("linkage", ["complete", "single"])
def test_hierarchy_recovers_blobs_with_monotonic_merge_heights(blobs, linkage):
    hierarchy = build_hierarchy(
        blobs, "id", "x", seed=1, linkage=linkage, micro_clusters=20
    )
    heights = [height for _, _, height in hierarchy.merges]
    assert heights == sorted(heights)
    assert_recovers_blobs(hierarchy.cut(blobs, 3), "cluster")


def test_identical_rows_can_be_different_medoids(spark):
    df = make_dataframe(spark, id=[1, 2, 3], x=np.zeros((3, 1)))
    assert_same_rows(
        kmedoids(df, "id", "x", 5, seed=1).select("id", "medoid"),
        [(1, 1), (2, 2), (3, 3)],
    )


def test_equal_counts_leave_second_poisson_cluster_empty(spark):
    assert_same_rows(
        poisson_clusters(make_dataframe(spark, a=[4, 2], b=[2, 4]), ["a", "b"]),
        [(4, 2, 1, 3.0), (2, 4, 1, 3.0)],
    )


def test_multi_pass_imputation_matches_pattern_based_imputation(spark, monkeypatch):
    rng = np.random.default_rng(0)
    true_values = np.outer(rng.normal(size=200), [1, 2, 3]) + 10
    masked_values = np.where(
        np.arange(600).reshape(200, 3) % 7 == 0, np.nan, true_values
    )
    df = make_dataframe(
        spark,
        id=np.arange(200),
        empty=np.full(200, np.nan),
        **dict(zip("abc", masked_values.T))
    )
    pattern_imputed_df = impute.fit_imputer(
        df, ["a", "b", "c", "empty"], rank=1, iterations=8
    ).transform(df)
    monkeypatch.setattr(impute, "MAX_PATTERN_COLUMNS", 0)
    assert_same_rows(
        impute.fit_imputer(df, list("abc"), rank=1, iterations=8).transform(df),
        pattern_imputed_df,
    )
    assert_close(
        collect_as_pandas(pattern_imputed_df).sort_values("id")[list("abc")],
        true_values,
        atol=0.3,
    )


@pytest.mark.parametrize(
    ("linkage", "pick"), [("complete", np.max), ("single", np.min)]
)
def test_merges_and_heights_match_brute_force_linkage(blobs, linkage, pick):
    hierarchy = build_hierarchy(
        blobs, "id", "x", seed=1, linkage=linkage, micro_clusters=12
    )
    distances = np.linalg.norm(hierarchy.centers[:, None] - hierarchy.centers, axis=2)
    clusters = {index: [index] for index in range(len(distances))}
    for merge in hierarchy.merges:
        height, target, source = min(
            (pick(distances[np.ix_(clusters[a], clusters[b])]), a, b)
            for a, b in combinations(clusters, 2)
        )
        assert merge == (target, source, pytest.approx(height))
        clusters[target] += clusters.pop(source)
    assert len(clusters) == 1
