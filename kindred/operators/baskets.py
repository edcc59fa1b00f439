"""Market basket analysis of completed titles: rules, itemsets and families. Scores are ignored."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from kindred.functions.numbers import min_ratio_sql
from kindred.operators.components import connected_components
from kindred.operators.relational import matching, summarise
from kindred.operators.shards import Shards
from kindred.operators.title_pairs import compute_title_pairs
from kindred.runtime import broadcast_if_small, checkpoint, repartition_by_keys


def mine_association_rules(
    shards: Shards, min_users: int = 5, min_confidence: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Return rules of the form "users who completed ``anime_id`` also completed ``other_id``"."""
    rules = compute_title_pairs(shards, min_users).selectExpr(
        """stack(2, anime_id, other_id, raters, other_raters,
                    other_id, anime_id, other_raters, raters)
           AS (anime_id, other_id, raters, other_raters)""",
        "common_users AS both_users",
    )
    return rules.filter(
        min_ratio_sql("both_users", min_confidence, "raters")
    ).selectExpr(
        "anime_id",
        "other_id",
        "both_users",
        "both_users / raters AS confidence",
        f"confidence * {shards.owner_count} / other_raters AS lift",
    )


def mine_frequent_itemsets(
    ratings: DataFrame,
    max_size: int = 4,
    min_users: int = 10,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` titles that meet the support threshold.

    Itemsets are extended one title at a time, in ascending order. Only frequent itemsets are
    extended, and only by a title that forms a frequent pair with their last title, which avoids
    enumerating every subset of a basket.
    """
    ratings = checkpoint(ratings)
    shards = Shards.of(ratings)
    threshold = max(min_users, ceil(min_support * shards.owner_count))
    pairs = broadcast_if_small(
        compute_title_pairs(shards, threshold).selectExpr(
            "least(anime_id, other_id) AS title_1",
            "greatest(anime_id, other_id) AS title_2",
            "common_users AS user_count",
        )
    )

    def extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
        last_column = f"title_{size - 1}"
        next_column = f"title_{size}"
        extensions = pairs.drop("user_count").toDF(last_column, next_column)
        return occurrences.join(extensions, last_column).filter(
            f"array_contains(basket, {next_column})"
        )

    occurrences = extend_itemsets(
        _build_baskets(ratings, pairs).selectExpr("*", "explode(basket) AS title_1"), 2
    )
    levels = [pairs]
    for size in range(3, max_size + 1):
        title_columns = [f"title_{index}" for index in range(1, size + 1)]
        occurrences = extend_itemsets(occurrences, size)
        support_counts = summarise(occurrences, title_columns, user_count="sum(owners)")
        levels.append(
            broadcast_if_small(support_counts.filter(f"user_count >= {threshold}"))
        )
        occurrences = occurrences.join(levels[-1], title_columns, "left_semi")
    return reduce(DataFrame.union, map(_format_itemsets, levels))


def find_title_families(
    shards: Shards, min_users: int = 5, min_overlap: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Group related titles, such as sequels, into connected components by audience overlap."""
    union_size = "raters + other_raters - common_users"
    edges = compute_title_pairs(shards, min_users).filter(
        min_ratio_sql("common_users", min_overlap, union_size)
    )
    edges = checkpoint(edges.select("anime_id", "other_id"))
    members = connected_components(edges).withColumnRenamed("node", "anime_id")
    families = summarise(
        members, ["component"], family_id="min(anime_id)", family_size="count(*)"
    )
    endpoints = edges.selectExpr("explode(array(anime_id, other_id)) AS anime_id")
    return (
        members.join(families, "component")
        .join(summarise(endpoints, ["anime_id"], link_count="count(*)"), "anime_id")
        .drop("component")
    )


def _build_baskets(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct baskets of three or more titles from ``pairs``, with user counts."""
    paired_titles = pairs.selectExpr("explode(array(title_1, title_2)) AS anime_id")
    by_user = repartition_by_keys(
        matching(ratings, paired_titles, ["anime_id"]), "user_name"
    )
    baskets = summarise(
        by_user, ["user_name"], basket="sort_array(collect_list(anime_id))"
    )
    distinct_baskets = summarise(
        baskets.filter("size(basket) > 2"), ["basket"], owners="count(*)"
    )
    return checkpoint(repartition_by_keys(distinct_baskets, "basket"))


def _format_itemsets(sets: DataFrame) -> DataFrame:
    title_columns = sets.drop("user_count").columns
    return sets.selectExpr(
        f"concat_ws(',', {', '.join(title_columns)}) AS titles",
        f"{len(title_columns)} AS set_size",
        "user_count",
    )
