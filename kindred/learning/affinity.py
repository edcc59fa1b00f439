"""Item-based affinity model: the probability of completing one title given completion of another.

It trains on completions as implicit feedback and ignores scores (Deshpande and Karypis, 2004).
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kindred.operators.item_based import (
    SIMILAR_TITLE_COUNT,
    suggest_popular,
    suggest_similar,
)
from kindred.operators.ranking import top_n_per_group
from kindred.operators.relational import summarise
from kindred.operators.shards import Shards
from kindred.operators.title_pairs import compute_title_pairs
from kindred.operators.title_stats import rank_by_popularity
from kindred.operators.user_based import SUGGESTION_COUNT
from kindred.runtime import broadcast_if_small, checkpoint
from kindred.schemas import RATING_KEY


@dataclass(frozen=True)
class AffinityModel:
    """``links`` is ``(anime_id, other_id, similarity)``; ``chart`` ranks titles by popularity."""

    links: DataFrame
    chart: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.links.write.parquet(f"{path}/links")
        self.chart.write.parquet(f"{path}/chart")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/links"), spark.read.parquet(f"{path}/chart")
        )

    def suggest(
        self, ratings: DataFrame, shards: Shards, limit: int = SUGGESTION_COUNT
    ) -> DataFrame:
        """Return each user's highest-affinity titles as ``(user_name, anime_id, rank)``.

        ``shards`` must contain the same ``ratings``. Lists with fewer than ``limit`` suggestions
        are padded with popular titles.
        """
        similar = suggest_similar(shards, self.links, limit, use_scores=False)
        similar = checkpoint(similar.select(*RATING_KEY, "rank"))
        excluded = ratings.selectExpr(*RATING_KEY, "0 AS rank").union(similar)
        suggestion_counts = summarise(excluded, ["user_name"], filled="max(rank)")
        users_to_pad = broadcast_if_small(suggestion_counts.filter(f"filled < {limit}"))
        popular = suggest_popular(
            excluded.join(users_to_pad, "user_name"), self.chart, limit
        )
        fallback = popular.join(users_to_pad, "user_name").selectExpr(
            *RATING_KEY, "filled + rank AS rank"
        )
        return similar.union(fallback.filter(f"rank <= {limit}"))


def fit_affinity(
    shards: Shards,
    neighbours_per_title: int = SIMILAR_TITLE_COUNT,
    min_common_users: int = 3,
    damping: int = 10,
) -> AffinityModel:
    """Fit each title's top neighbours by affinity. ``damping`` discounts titles with few raters."""
    probabilities = compute_title_pairs(shards, min_common_users).selectExpr(
        f"""stack(2, anime_id, other_id, common_users / (raters + {damping}), other_raters,
                     other_id, anime_id, common_users / (other_raters + {damping}), raters)
            AS (anime_id, other_id, similarity, other_raters)"""
    )
    order = [desc("similarity"), desc("other_raters"), "other_id"]
    neighbours = top_n_per_group(
        probabilities, ["anime_id"], order, neighbours_per_title
    )
    return AffinityModel(
        neighbours.drop("other_raters", "rank"), rank_by_popularity(shards.titles())
    )
