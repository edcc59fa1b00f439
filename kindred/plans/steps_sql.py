"""DuckDB SQL reference queries for :mod:`kindred.plans.steps`."""

from kindred.plans.inputs_sql import (
    COMPLETIONS_CTE,
    CSV_PROFILE_CTE,
    CSV_RATINGS_CTE,
    DUMP_RATINGS_CTE,
    PROFILE_CTE,
    PUBLISHED_CTE,
    RATINGS_CTE,
    STORED_TABLES_CTE,
    decoded,
    build_recommender_ctes,
)
from kindred.plans.merges_sql import MERGE_BATCH, WINDOW_LAST_SCORE
from kindred.plans.streams_sql import ARRIVAL_DAY

_MAIN_CTE = f"WITH {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes()}"
_WAREHOUSE_CTE = f"WITH {STORED_TABLES_CTE}, {build_recommender_ctes('log_cosine')}"
_CO_RATINGS = """SELECT anime_id, user_name, ratings.score, profiles.score AS profile_score
FROM ratings JOIN profiles USING (anime_id)"""

CSV_TO_EVENTS = f"WITH {PUBLISHED_CTE} FROM published"

ENCODE_EVENT_JSON = f"""
WITH {PUBLISHED_CTE}
SELECT to_json(struct_pack(user_name, anime_id, score, status))::VARCHAR AS payload
FROM published"""

MESSAGE_KEY = f"""
WITH {PUBLISHED_CTE} SELECT count(*) AS message_count, count(*) AS key_count FROM published"""

CAST_EVENT_FIELDS = f"""
WITH {PUBLISHED_CTE}
SELECT user_name, anime_id, try_cast(score AS TINYINT) AS score,
       try_cast(status AS TINYINT) AS status
FROM published"""

DECODE_EVENT_JSON = f"""
WITH {decoded("topic_messages", "payload")}
SELECT topic, partition_no, offset_no, user_name, anime_id, score, status
FROM decoded WHERE readable"""

PARSE_OR_NULL_ROW = f"""
WITH {decoded("landed_lines", "line")}
SELECT day_key, file_name, line_no, user_name, anime_id, score, status FROM decoded"""

DAY_KEY = f"""
SELECT topic, strftime({ARRIVAL_DAY}, '%y-%m-%d') AS day_key, count(*) AS message_count,
       {ARRIVAL_DAY} AS dt
FROM topic_messages GROUP BY ALL"""

PROJECT_RENAME = """
SELECT username AS user_name, anime_id, my_score::BIGINT AS score, my_status AS status,
       entry_no AS seq
FROM list_entries"""

FILTER_REQUIRED_FIELDS = f"FROM ({PROJECT_RENAME}) WHERE COLUMNS(*) IS NOT NULL"

CONDITIONAL_STATUS = """
SELECT my_status AS status, count(*) AS entry_count, coalesce(my_status = 2, false) AS is_completed
FROM list_entries GROUP BY my_status"""

FILTER_COMPLETED = "FROM user_scores WHERE status = 2"

LAST_SCORE_PER_USER_ITEM = f"""
WITH {COMPLETIONS_CTE}
SELECT user_name, anime_id, arg_max(score, seq)::BIGINT AS score FROM completions GROUP BY ALL"""

DISTINCT_ROWS = f"SELECT DISTINCT user_name, anime_id, score FROM ({WINDOW_LAST_SCORE})"

JOIN_UPDATE_SCORES = MERGE_BATCH

CREATE_TABLES = """
SELECT 'user_score' AS table_name, count(*) AS row_count FROM user_scores
UNION ALL SELECT 'completed_list', count(*) FROM completed_list
UNION ALL SELECT 'my_completed_list', count(*) FROM my_completed_list
UNION ALL SELECT 'suggestion', 0"""

SCAN_TABLE = "FROM completed_list"

OVERWRITE_TABLE = f"WITH {RATINGS_CTE} FROM ratings"

APPEND_DAILY_BATCH = "FROM user_scores"

JOIN_CO_RATED = f"WITH {RATINGS_CTE}, {PROFILE_CTE} {_CO_RATINGS}"

JOIN_LEFT_MATCHED = f"WITH {STORED_TABLES_CTE} {_CO_RATINGS}"

CO_RATING_SUMS = f"""
{_MAIN_CTE}
SELECT user_name, shared_titles, p::BIGINT AS dot_sum, a::BIGINT AS user_squares,
       b::BIGINT AS profile_squares
FROM sums"""

LOG_ARITHMETIC = f"""
{_MAIN_CTE}
SELECT user_name, if(p > 0, ln(p / sqrt(a + b)), NULL) AS overlap,
       if(p > 0, ln(p / sqrt(a * b)), 0) AS log_cosine, if(p > 0, p / sqrt(a * b), 0) AS cosine
FROM sums"""

COALESCE_DEFAULT = f"""
{_WAREHOUSE_CTE} SELECT user_name, similarity FROM similarities WHERE p IS NULL OR p <= 0"""

JOIN_NEIGHBOUR_RATINGS = f"""
{_MAIN_CTE} SELECT user_name, anime_id, score, similarity, weight FROM weights"""

ANTI_JOIN_UNSEEN = f"{JOIN_NEIGHBOUR_RATINGS} ANTI JOIN profiles USING (anime_id)"

TOTAL_WEIGHT = f"{_MAIN_CTE} SELECT count(*) AS rating_count, sum(weight) AS total_weight FROM weights"

TOTAL_SIMILARITY = f"""
{_WAREHOUSE_CTE}
SELECT count(*) AS neighbour_count, sum(similarity) AS total_similarity FROM neighbours"""

JOIN_SCALAR_TOTAL = f"""
{_MAIN_CTE}
SELECT anime_id, sum(weight) AS weight, total AS total_weight
FROM weights JOIN totals USING (profile_id) GROUP BY ALL"""

ITEM_RATING = f"{_MAIN_CTE} SELECT anime_id, rating FROM rated"

SORT_ALL_ITEMS = f"{_MAIN_CTE} SELECT anime_id, rating, rank FROM rated"

PREVIEW_SUGGESTIONS = f"{ITEM_RATING} WHERE rank <= 25"

TOP_N_ITEMS = f"""
WITH {CSV_RATINGS_CTE}, {CSV_PROFILE_CTE}, {build_recommender_ctes()}
SELECT anime_id, rank, rating FROM rated WHERE rank <= 15"""

SQL_OVER_VIEWS = f"""
WITH {DUMP_RATINGS_CTE}, ratings AS (FROM dump_ratings), {CSV_PROFILE_CTE}, {build_recommender_ctes()}
SELECT user_name, count(*) AS rating_count, sum(weight) AS weight FROM weights GROUP BY ALL"""
