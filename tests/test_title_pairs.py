"""The product of the rating matrix with itself moves its data in small batches."""

from math import comb

from kindred.operators.baskets import find_title_families
from kindred.operators.shards import Shards
from kindred.operators.title_pairs import _Grid, compute_title_pairs
from tests.helpers import make_ratings_df, recorded_stages


def enforce_batch_size_limit(monkeypatch, limit):
    """Fail any tile that takes or gives a batch of more than ``limit`` bytes."""
    multiply = _Grid.multiply

    def checked(batch):
        if batch.nbytes > limit:
            raise MemoryError(f"A batch of {batch.nbytes} bytes.")
        return batch

    def watched(grid, batches):
        return map(checked, multiply(grid, map(checked, batches)))

    watched.__name__ = multiply.__name__
    monkeypatch.setattr(_Grid, "multiply", watched)


def test_a_dense_tile_gives_its_pairs_in_small_batches(spark, monkeypatch):
    enforce_batch_size_limit(monkeypatch, 3 << 20)
    shards = Shards.of(make_ratings_df(spark, {"ann": dict.fromkeys(range(1_200), 2)}))
    sums = compute_title_pairs(shards, 1).selectExpr(
        "count(*)", "min(dot_sum)", "max(dot_sum)"
    )
    assert sums.first() == (comb(1_200, 2), 4, 4)


def test_a_tile_takes_many_ratings_in_small_batches(spark, monkeypatch):
    enforce_batch_size_limit(monkeypatch, 5 << 20)
    # Compressed, these uniform ratings would fit any batch.
    monkeypatch.setattr("kindred.functions.sparse.CELL_COMPRESSION", None)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    ratings = spark.range(900_000).selectExpr(
        "string(id DIV 3) AS user_name", "id % 3 AS anime_id", "7L AS score"
    )
    families = find_title_families(Shards.of(ratings, size=20_000))
    assert [row.family_size for row in families.collect()] == [3] * 3


def test_ratings_reach_their_tiles_in_a_few_bytes_each(spark):
    count, tiles_per_rating = 200_000, 3
    ratings = spark.range(count).selectExpr(
        "string(id DIV 10) AS user_name",
        "id % 10 * 3 + pmod(xxhash64(id), 3) AS anime_id",
        "pmod(xxhash64(-id), 11) AS score",
    )
    pairs = compute_title_pairs(Shards.of(ratings), 1)
    with recorded_stages(spark) as stages:
        assert pairs.selectExpr("sum(common_users)").first() == (
            count // 10 * comb(10, 2),
        )
    assert (
        max(stage.shuffleWriteBytes() for stage in stages)
        < 3 * tiles_per_rating * count
    )
