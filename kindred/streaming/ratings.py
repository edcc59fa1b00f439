"""Streams that keep ratings, similarities and suggestions up to date without a daily batch job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kindred.operators.cleaning import (
    completed,
    completions,
    deduplicate_by_max_score,
    get_latest_scores,
)
from kindred.operators.events import parse_timestamped_events
from kindred.operators.neighbours import (
    nearest,
    compute_overlap_sums,
    compute_overlap_sums_with_duplicates,
    with_similarity,
)
from kindred.operators.relational import summarise
from kindred.operators.sequences import with_previous
from kindred.operators.user_based import (
    select_top_titles,
    rate_by_neighbours,
    rate_titles,
)
from kindred.runtime import checkpoint, force_shuffle_join
from kindred.schemas import RATING_SCHEMA, RATING_KEY
from kindred.sources.tables import KeyedTable, PartitionedTable, Table
from kindred.sources.warehouse import Warehouse
from kindred.streaming.runner import checkpoint_path, start_foreach_batch

EVENTS_PER_CHUNK = 100_000


def start_merging(
    messages: DataFrame,
    warehouse: Warehouse,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Upsert the latest completed score for each key into the base table.

    The base table is deduplicated on the first start. The state store tracks the latest event time
    per key, so a late-arriving older event has no effect. ``after_batch`` is called with the
    ratings upserted by each micro-batch.
    """
    base_table = warehouse.base()
    if not warehouse.files.exists(checkpoint_path(warehouse, "base")):
        base_table.replace(deduplicate_by_max_score(base_table.read()))
    latest_score_expr = (
        "max_by(score, struct(event_time, topic, partition_no, offset_no))"
    )
    latest_scores = summarise(
        completed(parse_timestamped_events(messages)),
        RATING_KEY,
        score=latest_score_expr,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        base_table.upsert(batch_df)
        if after_batch:
            after_batch(batch_df)

    return start_foreach_batch(latest_scores, warehouse, "base", upsert_batch)


def top_suggestions(warehouse: Warehouse) -> Table:
    """Return the table of top suggestions for the profile, as of the last merged batch."""
    return warehouse.table(
        "top_suggestions", "anime_id bigint, rank int, rating double"
    )


def refresh_top_suggestions(warehouse: Warehouse) -> DataFrame:
    """Rebuild :func:`top_suggestions` from the current base table."""
    predictions = rate_titles(
        warehouse.base().read(), deduplicate_by_max_score(warehouse.read_profile())
    )
    return top_suggestions(warehouse).replace(select_top_titles(predictions))


def start_suggesting(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Run :func:`start_merging` and refresh the top suggestions after each micro-batch.

    The profile is read once at startup. The first batch computes every user's similarity to it.
    Later batches recompute only updated users, and look up ratings only for new or changed
    neighbours.
    """
    base_table, profile = warehouse.base(), checkpoint(
        deduplicate_by_max_score(warehouse.read_profile())
    )
    schema = "user_name string, closeness double, similarity double"
    similarity_table = warehouse.keyed("profile_closeness", schema, ["user_name"])
    neighbour_ratings_table, is_first_batch = (
        warehouse.table("neighbour_lists", RATING_SCHEMA),
        True,
    )

    def refresh_suggestions(batch_df: DataFrame) -> None:
        nonlocal is_first_batch
        if is_first_batch:
            similarity_table.replace(
                with_similarity(
                    compute_overlap_sums_with_duplicates(base_table.read(), profile)
                )
            )
            neighbours = nearest(similarity_table.read())
            neighbour_ratings_table.replace(
                base_table.read().join(neighbours, "user_name", "left_semi")
            )
        else:
            updated_users = batch_df.select("user_name")
            overlap_sums = compute_overlap_sums_with_duplicates(
                base_table.lookup(updated_users), profile
            )
            similarity_table.upsert(checkpoint(with_similarity(overlap_sums)))
            neighbours = nearest(similarity_table.read())
            unchanged_ratings = neighbour_ratings_table.read().join(
                force_shuffle_join(updated_users), "user_name", "left_anti"
            )
            unchanged_ratings = unchanged_ratings.join(
                neighbours, "user_name", "left_semi"
            )
            missing_users = neighbours.join(
                unchanged_ratings, "user_name", "left_anti"
            ).select("user_name")
            neighbour_ratings_table.replace(
                unchanged_ratings.unionByName(
                    base_table.lookup(checkpoint(missing_users))
                )
            )
        is_first_batch = False
        predictions = rate_by_neighbours(
            neighbour_ratings_table.read(), neighbours, profile
        )
        top_suggestions(warehouse).replace(select_top_titles(predictions))

    return start_merging(messages, warehouse, refresh_suggestions)


def similarities(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each active user's profile similarity, based on streamed scores."""
    schema = "user_name string, shared_titles bigint, similarity double"
    return warehouse.keyed("similarities", schema, ["user_name"])


def start_similarities(events: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Upsert similarities for the users affected by each micro-batch of daily ``events``.

    Only scores for the profile's titles are kept in state. A changed profile requires a new stream.
    """
    profile = checkpoint(deduplicate_by_max_score(warehouse.read_profile())).toDF(
        "anime_id", "profile_score"
    )
    latest_scores = summarise(
        completions(events).join(profile, "anime_id"),
        [*RATING_KEY, "profile_score"],
        score="max_by(score, struct(dt, seq))",
    )
    shared_scores_table = warehouse.keyed(
        "shared_scores", f"{RATING_SCHEMA}, profile_score bigint", RATING_KEY
    )
    similarity_table = similarities(warehouse)

    def upsert_similarities(batch_df: DataFrame, _: int) -> None:
        shared_scores_table.upsert(batch_df)
        score_pairs = shared_scores_table.lookup(batch_df.select("user_name"))
        similarity_table.upsert(
            checkpoint(with_similarity(compute_overlap_sums(score_pairs)))
        )

    return start_foreach_batch(
        latest_scores, warehouse, "similarities", upsert_similarities
    )


def score_changes(warehouse: Warehouse) -> PartitionedTable:
    """Return the change feed table, with one row per event that changed an existing score."""
    schema = (
        "seq bigint, user_name string, anime_id bigint, old_score bigint, new_score bigint, "
        "batch_id bigint"
    )
    return warehouse.partitioned("score_changes", schema, ["batch_id"])


def start_score_changes(events: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Append to :func:`score_changes` from ``events``, whose batches must arrive in ``seq`` order.

    The old score comes from the same batch if available, then from an earlier batch, then from the
    base table snapshot taken when the stream first started.
    """
    change_feed = score_changes(warehouse)
    known_scores_table = warehouse.keyed("known_scores", RATING_SCHEMA, RATING_KEY)
    if not warehouse.files.exists(checkpoint_path(warehouse, "score_changes")):
        known_scores_table.replace(deduplicate_by_max_score(warehouse.base().read()))

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Keep existing changes on replay: they cannot be recomputed once the scores are upserted.
        if change_feed.read().filter(f"batch_id = {batch_id}").isEmpty():
            changes = _compute_score_changes(
                batch_df, known_scores_table.lookup(batch_df.select(RATING_KEY))
            )
            change_feed.write_partitions(
                changes.selectExpr("*", f"{batch_id}L AS batch_id")
            )
        known_scores_table.upsert(get_latest_scores(batch_df, RATING_KEY))

    scores = completions(events).selectExpr(
        "seq", *RATING_KEY, "bigint(score) AS score"
    )
    return start_foreach_batch(scores, warehouse, "score_changes", append_changes)


def _compute_score_changes(scores: DataFrame, known_scores: DataFrame) -> DataFrame:
    return (
        with_previous(scores, RATING_KEY, "seq", "score", EVENTS_PER_CHUNK)
        .join(
            force_shuffle_join(known_scores.withColumnRenamed("score", "known")),
            RATING_KEY,
            "left",
        )
        .selectExpr("*", "coalesce(previous, known) AS old_score", "score AS new_score")
        .filter("old_score != new_score")
    )
