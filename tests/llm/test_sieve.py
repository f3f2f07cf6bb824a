import pytest
from pyspark.sql.functions import spark_partition_id

from statloom.llm import sieve
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with duplicate and null join keys."""
    return spark.range(600).selectExpr(
        "nullif(id % 500 - 9, 7) as doc_id", "string(id) as text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "max_blocks", [sieve.MAX_BLOCKS, 4, 1], ids=["roomy", "crowded", "skipped"]
)
def test_bloom_filter_join_matches_regular_join(
    spark, rows, monkeypatch, how, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    right_df = spark.range(100).selectExpr(
        "int(nullif(id % 90 * 7 - 7, 14)) as doc_id", "array(id) as found"
    )
    assert_same_rows(
        sieve.bloom_filter_join(rows, right_df, ["doc_id"], how),
        rows.join(right_df, "doc_id", how),
    )


def test_anti_join_with_empty_right_side_returns_all_rows(spark, rows):
    assert_same_rows(
        sieve.bloom_filter_join(
            rows, spark.range(0).toDF("doc_id"), ["doc_id"], "left_anti"
        ),
        rows,
    )


def test_most_unmatched_rows_bypass_shuffle(spark):
    docs = spark.range(0, 20_000, numPartitions=1).toDF("doc_id")
    unmatched_df = sieve.bloom_filter_join(
        docs, spark.range(0, 20_000, 10).toDF("doc_id"), ["doc_id"], "left_anti"
    )
    n_shuffled, *_, n_unshuffled = sorted(
        row["count"]
        for row in unmatched_df.groupBy(spark_partition_id()).count().collect()
    )
    assert n_shuffled < 400 and n_unshuffled > 17_600
