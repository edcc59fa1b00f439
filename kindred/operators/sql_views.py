"""The main recommender as a chain of SQL views, so that each step can be inspected.

After :func:`create_views` the session can query ``ratings``, ``profile``, ``similarities``,
``neighbours``, ``weights`` and ``suggestions``.
"""

from pyspark.sql import DataFrame

from kindred.functions.similarity import LOG_OVERLAP
from kindred.operators.neighbours import NEIGHBOUR_COUNT
from kindred.runtime import broadcast_if_within_limit, checkpoint_for_joins
from kindred.schemas import COMPLETED

RATINGS_SQL = f"""
SELECT username AS user_name, anime_id, bigint(max_by(my_score, position)) AS score
FROM dump_entries
WHERE my_status = {COMPLETED}
  AND username IS NOT NULL AND anime_id IS NOT NULL AND my_score IS NOT NULL
GROUP BY ALL
"""

PROFILE_SQL = """
SELECT anime_id, bigint(max_by(my_score, position)) AS score
FROM profile_entries
WHERE anime_id IS NOT NULL AND my_score IS NOT NULL
GROUP BY ALL
"""

SIMILARITIES_SQL = f"""
WITH sums AS (
    SELECT user_name,
           sum(double(ratings.score) * profile.score) AS dot_sum,
           sum(pow(ratings.score, 2)) AS user_squares,
           sum(pow(profile.score, 2)) AS profile_squares
    FROM ratings JOIN profile USING (anime_id)
    GROUP BY ALL
)
SELECT user_name, {LOG_OVERLAP.closeness} AS closeness, {LOG_OVERLAP.similarity} AS similarity
FROM sums
"""

NEIGHBOURS_SQL = """
SELECT user_name, similarity
FROM similarities
ORDER BY closeness DESC NULLS LAST, user_name
LIMIT {neighbour_count:d}
"""

WEIGHTS_SQL = """
SELECT user_name, anime_id, score, score * similarity + 0 AS weight
FROM ratings JOIN neighbours USING (user_name)
"""

SUGGESTIONS_SQL = """
WITH titles AS (SELECT anime_id, sum(weight) AS weight FROM weights GROUP BY ALL)
SELECT anime_id, try_divide(weight, (SELECT sum(weight) FROM titles)) + 0 AS rating
FROM titles ANTI JOIN profile USING (anime_id)
"""


def create_views(
    dump_entries: DataFrame,
    profile_entries: DataFrame,
    neighbour_count: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Register temp views over typed entries with a ``position`` column and return ``suggestions``.

    The cleaned ratings and profile are checkpointed so later queries do not re-parse source files.
    """
    spark = dump_entries.sparkSession
    dump_entries.createOrReplaceTempView("dump_entries")
    profile_entries.createOrReplaceTempView("profile_entries")
    ratings, profile = checkpoint_for_joins(
        spark.sql(RATINGS_SQL), spark.sql(PROFILE_SQL)
    )
    ratings.createOrReplaceTempView("ratings")
    profile.createOrReplaceTempView("profile")
    spark.sql(SIMILARITIES_SQL).createOrReplaceTempView("similarities")
    neighbours = spark.sql(NEIGHBOURS_SQL.format(neighbour_count=neighbour_count))
    broadcast_if_within_limit(neighbours, neighbour_count).createOrReplaceTempView(
        "neighbours"
    )
    spark.sql(WEIGHTS_SQL).createOrReplaceTempView("weights")
    spark.sql(SUGGESTIONS_SQL).createOrReplaceTempView("suggestions")
    return spark.table("suggestions")
