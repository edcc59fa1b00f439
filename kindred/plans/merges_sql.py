"""DuckDB SQL reference queries for :mod:`kindred.plans.merges`."""

from kindred.plans.inputs_sql import DAY_SCORES_CTE, RATINGS_CTE

TIMELINE_CTE = f"""{RATINGS_CTE}, {DAY_SCORES_CTE}, timeline AS (
    SELECT *, lag(score) OVER (PARTITION BY user_name, anime_id ORDER BY dt NULLS FIRST) AS earlier
    FROM (FROM ratings UNION ALL BY NAME FROM day_scores))"""

WINDOW_LAST_SCORE = """
SELECT DISTINCT dt, user_name, anime_id, (last_value(score) OVER whole_day)::BIGINT AS score,
       count(*) OVER whole_day AS event_count
FROM user_scores WHERE status = 2
WINDOW whole_day AS (PARTITION BY dt, user_name, anime_id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

MERGE_BATCH = f"""
WITH {DAY_SCORES_CTE},
newest AS (SELECT user_name, anime_id, arg_max(score, dt) AS score FROM day_scores GROUP BY ALL)
SELECT user_name, anime_id, coalesce(newest.score, completed_list.score) AS score
FROM completed_list LEFT JOIN newest USING (user_name, anime_id)"""

UPSERT_BATCH = f"""
WITH {TIMELINE_CTE}
SELECT user_name, anime_id, last(score ORDER BY dt NULLS FIRST) AS score
FROM timeline GROUP BY ALL"""

MERGE_WITH_RETRACTIONS = f"""
WITH {RATINGS_CTE}, latest AS (
    FROM user_scores
    WHERE user_name IS NOT NULL AND anime_id IS NOT NULL AND status IS NOT NULL
      AND NOT (status = 2 AND score IS NULL)
    QUALIFY row_number() OVER (PARTITION BY user_name, anime_id ORDER BY dt DESC, seq DESC) = 1)
FROM ratings ANTI JOIN latest USING (user_name, anime_id)
UNION ALL SELECT user_name, anime_id, score FROM latest WHERE status = 2"""

MERGE_AUDIT = f"""
WITH {TIMELINE_CTE}, days AS (SELECT dt, count(*) AS batch_rows FROM user_scores GROUP BY ALL)
SELECT dt, batch_rows,
       count(b.score) FILTER (t.score != earlier) AS changed_keys,
       count(b.score) FILTER (t.score = earlier) AS unchanged_keys,
       count(t.score) FILTER (b.score IS NULL) AS dropped_keys
FROM days LEFT JOIN timeline t USING (dt) LEFT JOIN ratings b USING (user_name, anime_id)
GROUP BY ALL"""

SCORE_HISTORY = f"""
WITH {TIMELINE_CTE}
SELECT user_name, anime_id, (row_number() OVER versions)::INT AS version_no, score,
       dt AS valid_from, lead(dt) OVER versions AS valid_to
FROM timeline WHERE score IS DISTINCT FROM earlier
WINDOW versions AS (PARTITION BY user_name, anime_id ORDER BY dt NULLS FIRST)"""
