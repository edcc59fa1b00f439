"""Item-based and popularity-based suggestions for all users, without a neighbour search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kindred.functions.sparse import GroupedArrays, iter_run_slices
from kindred.operators.ranking import TIE_DECIMALS, order_descending, top_n_per_group
from kindred.operators.relational import filter_not_null, summarise
from kindred.operators.shards import Shard, Shards
from kindred.operators.title_pairs import compute_title_pairs
from kindred.operators.user_based import SUGGESTION_COUNT
from kindred.runtime import broadcast_if_small, checkpoint
from kindred.schemas import RATING_KEY

SIMILAR_TITLE_COUNT = 20
USERS_PER_STEP = 64


def similar_titles(
    shards: Shards, limit: int = SIMILAR_TITLE_COUNT, min_common_users: int = 3
) -> DataFrame:
    """Return each title's nearest titles by the cosine similarity of their scores over all users."""
    pairs = compute_title_pairs(shards, min_common_users).filter("dot_sum > 0")
    symmetric_pairs = pairs.selectExpr(
        "stack(2, anime_id, other_id, other_id, anime_id) AS (anime_id, other_id)",
        "common_users",
        "least(dot_sum / sqrt(squares * other_squares), 1) AS similarity",
    )
    top_pairs = top_n_per_group(
        symmetric_pairs, ["anime_id"], order_descending("similarity", "other_id"), limit
    )
    return top_pairs.select(
        "anime_id", "other_id", "rank", "common_users", "similarity"
    )


def suggest_similar(
    shards: Shards,
    similar_pairs: DataFrame,
    limit: int = SUGGESTION_COUNT,
    use_scores: bool = True,
) -> DataFrame:
    """Return each user's top unrated titles, ranked by the sum of score × similarity.

    Candidates far outnumber ratings, so they are scored within the user's shard to avoid a shuffle.
    If ``use_scores`` is false, every rating counts as 1.
    """

    def suggest(shard: Shard, pairs: pa.Table) -> pa.Table:
        scores = shard.scores if use_scores else np.ones(len(shard.scores))
        return _suggest_for_shard(shard._replace(scores=scores), pairs, limit)

    schema = "user_name string, anime_id bigint, rank int, strength double, source_titles bigint"
    similar_pairs = checkpoint(
        similar_pairs.select("anime_id", "other_id", "similarity")
    )
    return shards.apply(similar_pairs, suggest, schema, similar_pairs.count())


def suggest_popular(
    seen: DataFrame, popularity: DataFrame, limit: int = SUGGESTION_COUNT
) -> DataFrame:
    """Return the top unseen titles in the ``popularity`` ranking for each user in ``seen``.

    ``seen`` is ``(user_name, anime_id)``; a row with a null title only identifies a user. A user
    with n titles needs just the top n + ``limit`` ranks, which avoids a full cross join.
    """
    ranking = broadcast_if_small(popularity.withColumnRenamed("rank", "place"))
    seen_ranks = summarise(
        filter_not_null(seen, "user_name").join(ranking, "anime_id", "left"),
        ["user_name"],
        taken="collect_set(place)",
    )
    unseen_ranks_sql = (
        f"slice(array_except(sequence(1, size(taken) + {limit}), taken), 1, {limit})"
    )
    return (
        seen_ranks.selectExpr(
            "user_name", f"posexplode({unseen_ranks_sql}) AS (slot, place)"
        )
        .join(ranking, "place")
        .selectExpr(*RATING_KEY, "slot + 1 AS rank", "raters")
    )


def _suggest_for_shard(shard: Shard, pairs: pa.Table, limit: int) -> pa.Table:
    """Compute the suggestions for one shard in small batches of users."""
    title_ids = np.union1d(shard.title_ids, pairs["other_id"])
    targets = np.searchsorted(title_ids, pairs["other_id"])
    similarities = pairs["similarity"].to_numpy()
    similar_by_title = GroupedArrays(
        shard.index_of(pairs["anime_id"]), len(shard.title_ids), targets, similarities
    )
    rated_keys = (
        shard.owners * len(title_ids)
        + np.searchsorted(title_ids, shard.title_ids)[shard.titles]
    )

    def rank_batch(batch: slice) -> list[np.ndarray]:
        """Return ``(key, rank, strength, sources)``, where a key encodes a user and a title."""
        sizes, candidate_keys, weights = similar_by_title.gather(shard.titles[batch])
        candidate_keys += shard.owners[batch].repeat(sizes) * len(title_ids)
        keys, inverse = np.unique(
            np.append(candidate_keys, rated_keys[batch]), return_inverse=True
        )
        weights *= shard.scores[batch].repeat(sizes)
        strength = np.bincount(
            inverse[: len(candidate_keys)], weights, len(keys)
        ).astype(float)
        strength[inverse[len(candidate_keys) :]] = 0

        order = np.flatnonzero(strength > 0)
        order = order[
            np.argsort(-np.rint(strength[order] * 10.0**TIE_DECIMALS), kind="stable")
        ]
        user_indices = keys[order] // len(title_ids) % USERS_PER_STEP
        sizes, top_indices = GroupedArrays(user_indices, USERS_PER_STEP, order).gather(
            np.arange(USERS_PER_STEP), limit
        )
        rank = np.arange(1, len(top_indices) + 1) - (sizes.cumsum() - sizes).repeat(
            sizes
        )
        return [
            keys[top_indices],
            rank.astype(np.int32),
            strength[top_indices],
            np.bincount(inverse)[top_indices],
        ]

    batch_results = map(rank_batch, iter_run_slices(shard.owners // USERS_PER_STEP))
    keys, *metrics = map(np.concatenate, zip(*batch_results, strict=True))
    columns = [
        shard.owner_ids.take(keys // len(title_ids)),
        title_ids[keys % len(title_ids)],
        *metrics,
    ]
    return pa.table(columns, [*RATING_KEY, "rank", "strength", "source_titles"])
