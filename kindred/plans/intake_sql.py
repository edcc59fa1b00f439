"""DuckDB SQL reference queries for :mod:`kindred.plans.intake`."""

from kindred.plans.inputs_sql import (
    DUMP_RATINGS_CTE,
    PROFILES_CTE,
    RATINGS_CTE,
    SCREENED_CTE,
    decoded,
)
from kindred.plans.streams_sql import ARRIVAL_DAY

DATE_OF_KEY = """if(regexp_full_match(day_key, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}'),
    try_cast('20' || day_key AS DATE), NULL)"""

IS_EVENT_FILE = "starts_with(file_name, 'anime-events')"

REJECT_BAD_ROWS = f"""
WITH {SCREENED_CTE}
SELECT file_name, line_no,
       CASE WHEN len(cells) < 7 THEN 'short_row' WHEN anime_id IS NULL THEN 'bad_anime_id'
            WHEN score IS NULL THEN 'bad_score' WHEN status IS NULL THEN 'bad_status' END AS reason,
       line
FROM screened WHERE reason IS NOT NULL"""

COMMITTED_DAY_GATE = f"""
WITH backlog AS (
    SELECT day_key, count(DISTINCT file_name) FILTER ({IS_EVENT_FILE}) AS files,
           count(*) FILTER ({IS_EVENT_FILE}) AS lines
    FROM landed_lines GROUP BY ALL)
SELECT day_key, {DATE_OF_KEY} AS dt,
       if(dt IS NULL, NULL, 'user_score_' || replace(day_key, '-', '')) AS batch_name,
       if(dt IS NULL, 'bad_day', if(has_marker, 'ready', 'not_compacted')) AS verdict,
       coalesce(files, 0) AS file_count, coalesce(lines, 0) AS line_count
FROM day_folders FULL JOIN backlog USING (day_key)"""

CLEAN_RATINGS = f"WITH {DUMP_RATINGS_CTE} FROM dump_ratings"

CLEAN_PROFILE = f"WITH {PROFILES_CTE} FROM profiles"

LANDING_QUALITY_REPORT = f"""
WITH {decoded("landed_lines", "line")}
SELECT day_key, count(DISTINCT file_name) AS file_count,
       count(DISTINCT file_name) FILTER (ends_with(file_name, '.tmp')) AS open_files,
       count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (NOT readable) AS unreadable_lines,
       count(*) FILTER (status = 2) AS completed_lines,
       count(*) FILTER (readable AND coalesce(score, -1) NOT BETWEEN 0 AND 10) AS odd_scores
FROM decoded WHERE {IS_EVENT_FILE} GROUP BY ALL"""

TOPIC_LATENESS_REPORT = f"""
SELECT topic, {ARRIVAL_DAY} AS dt, count(*) AS message_count,
       count(*) - count(sent_at) AS without_clock,
       count(*) FILTER (sent_at > arrived_at) AS clock_ahead,
       count(*) FILTER (epoch(sent_at) < epoch({ARRIVAL_DAY})) AS from_earlier_days,
       max(floor(epoch(arrived_at)) - floor(epoch(sent_at)))::BIGINT AS longest_delay_seconds
FROM topic_messages GROUP BY ALL"""

DUMP_QUALITY_REPORT = """
WITH judged AS (
    SELECT *, CASE WHEN username IS NULL THEN 'no_user' WHEN anime_id IS NULL THEN 'no_title'
                   WHEN my_score IS NULL THEN 'no_score' WHEN my_status IS NULL THEN 'no_status'
                   WHEN my_status != 2 THEN 'not_completed'
                   WHEN entry_no < max(entry_no) FILTER (my_status = 2 AND my_score IS NOT NULL)
                        OVER (PARTITION BY username, anime_id) THEN 'superseded'
                   WHEN my_score = 0 THEN 'kept_zero'
                   WHEN my_score NOT BETWEEN 0 AND 10 THEN 'kept_out_of_range'
                   ELSE 'kept' END AS outcome
    FROM list_entries)
SELECT outcome, count(*) AS row_count, count(DISTINCT username) AS user_count,
       count(DISTINCT anime_id) AS title_count
FROM judged GROUP BY ALL"""

RECONCILE_DUMP_WITH_BASE = f"""
WITH {DUMP_RATINGS_CTE}, {RATINGS_CTE}
SELECT user_name, anime_id, d.score AS dump_score, b.score AS base_score,
       if(b.score IS NULL, 'only_in_dump', if(d.score IS NULL, 'only_in_base', 'score_differs'))
           AS finding
FROM dump_ratings d FULL JOIN ratings b USING (user_name, anime_id)
WHERE d.score IS DISTINCT FROM b.score"""
