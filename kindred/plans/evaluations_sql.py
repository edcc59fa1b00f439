"""DuckDB reference queries for the expected results of :mod:`kindred.plans.evaluations`."""

from kindred.plans.inputs_sql import (
    COMPLETIONS_CTE,
    PROFILE_CTE,
    PROFILES_CTE,
    RATINGS_CTE,
    build_recommender_ctes,
)
from kindred.plans.merges_sql import SCORE_HISTORY
from kindred.plans.suggestions_sql import RECOMMEND_ITEM_BASED, RECOMMEND_POPULAR

NEIGHBOUR_COUNT_SWEEP = f"""
WITH {RATINGS_CTE}, profiles AS (
    SELECT unnest([10, 100, 1000, 10000]) AS profile_id, anime_id, score
    FROM (WITH {PROFILE_CTE} FROM profiles)),
{build_recommender_ctes(count="profile_id")}
SELECT profile_id AS k, anime_id, rank, rating FROM rated WHERE rank <= 15"""

COMPARE_SIMILARITY_MODES = f"""
WITH {RATINGS_CTE}, {PROFILE_CTE}
FROM (WITH {build_recommender_ctes("overlap")} SELECT anime_id, rank AS overlap_rank FROM rated)
FULL JOIN (WITH {build_recommender_ctes("log_cosine")} SELECT anime_id, rank AS log_cosine_rank FROM rated)
    USING (anime_id)
FULL JOIN (WITH {build_recommender_ctes("cosine")} SELECT anime_id, rank AS cosine_rank FROM rated)
    USING (anime_id)"""

_VALID_ON_DAY = (
    "coalesce(valid_from <= profile_id, true) AND coalesce(valid_to > profile_id, true)"
)

SUGGESTIONS_BY_DAY = f"""
WITH ratings AS ({SCORE_HISTORY}),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS day_before FROM user_scores GROUP BY dt),
profiles AS (SELECT dt AS profile_id, anime_id, score FROM days, (WITH {PROFILE_CTE} FROM profiles)),
{build_recommender_ctes(valid=_VALID_ON_DAY)},
best AS (SELECT profile_id AS dt, anime_id, rank, rating FROM rated WHERE rank <= 15)
SELECT best.dt, best.anime_id, best.rank, earlier.rank AS previous_rank, best.rating
FROM best JOIN days USING (dt)
     LEFT JOIN best earlier ON earlier.dt = day_before AND earlier.anime_id = best.anime_id"""

EVALUATE_LEAVE_ONE_OUT = f"""
WITH {RATINGS_CTE}, whole AS (WITH {PROFILES_CTE} FROM profiles),
hidden AS (
    SELECT profile_id, first(anime_id ORDER BY score DESC, anime_id) AS hidden_id
    FROM whole GROUP BY ALL HAVING count(*) >= 2),
profiles AS (SELECT whole.* FROM whole JOIN hidden USING (profile_id) WHERE anime_id != hidden_id),
{build_recommender_ctes()}
SELECT profile_id, hidden_id, count(rank) AS candidates,
       min(rank) FILTER (anime_id = hidden_id) AS hidden_rank,
       coalesce(hidden_rank <= 15, false) AS hit
FROM hidden LEFT JOIN rated USING (profile_id) GROUP BY profile_id, hidden_id"""

BACKTEST_SUGGESTIONS = f"""
WITH {RATINGS_CTE}, {COMPLETIONS_CTE}, methods(method) AS (VALUES ('item_based'), ('popular')),
truth AS (
    SELECT DISTINCT method, user_name, anime_id
    FROM completions SEMI JOIN ratings USING (user_name)
         ANTI JOIN ratings rated USING (user_name, anime_id), methods),
suggested AS (
    SELECT 'item_based' AS method, user_name, anime_id, rank FROM ({RECOMMEND_ITEM_BASED})
    UNION ALL SELECT 'popular', user_name, anime_id, rank FROM ({RECOMMEND_POPULAR})),
users AS (
    SELECT method, user_name, count(*) AS wanted, count(rank) AS found,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM truth LEFT JOIN suggested USING (method, user_name, anime_id) GROUP BY ALL),
ideals AS (SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS ideal FROM range(1, 16) sizes(n))
SELECT method, count(user_name) AS user_count, coalesce(sum(found), 0)::BIGINT AS hits,
       avg(found / 15) AS precision_at_15, avg(found / wanted) AS recall_at_15,
       avg(gain / ideal) AS ndcg_at_15
FROM methods LEFT JOIN users USING (method) LEFT JOIN ideals ON n = least(wanted, 15)
GROUP BY ALL"""

SUGGESTION_COVERAGE = f"""
WITH {RATINGS_CTE},
suggested AS (SELECT anime_id, count(*) AS times FROM ({RECOMMEND_ITEM_BASED}) GROUP BY ALL),
titles AS (
    SELECT anime_id, count(*) AS raters,
           1 + 10 * (row_number() OVER (ORDER BY raters DESC, anime_id) - 1) // count(*) OVER ()
               AS decile
    FROM ratings GROUP BY anime_id)
SELECT decile::INT AS decile, count(*) AS title_count, count(times) AS suggested_titles,
       coalesce(sum(times), 0)::BIGINT AS suggestion_count,
       sum(raters) / (SELECT count(*) FROM ratings) AS rating_share,
       suggestion_count / (SELECT sum(times) FROM suggested) AS suggestion_share
FROM titles LEFT JOIN suggested USING (anime_id) GROUP BY decile"""
