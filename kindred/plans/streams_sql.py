"""The expected results of :mod:`kindred.plans.streams`, in DuckDB SQL."""

from kindred.plans.inputs_sql import (
    COMPLETIONS_CTE,
    PROFILE_CTE,
    RATINGS_CTE,
    decoded,
    build_recommender_ctes,
)

ARRIVAL_DAY = "make_timestamp(epoch_us(arrived_at))::DATE"

_EVENTS_CTE = f"""{decoded("topic_messages", "payload")}, timed AS (
    SELECT *, coalesce(sent_at, arrived_at) AS event_time FROM decoded
    WHERE anime_id IS NOT NULL AND score IS NOT NULL AND status IS NOT NULL)"""

STREAM_SUBSCRIBE = "FROM topic_messages"

STREAM_LAND_BY_DAY = f"""
SELECT topic, strftime({ARRIVAL_DAY}, '%y-%m-%d') AS day_key,
       unnest(string_split(coalesce(payload, ''), chr(10))) AS line
FROM topic_messages"""

STREAM_ROLL_FILES = f"""
SELECT topic, day_key, count(*) AS line_count, true AS within_roll_count
FROM ({STREAM_LAND_BY_DAY}) GROUP BY ALL"""

STREAM_DECODE_EVENTS = f"""
WITH {decoded("topic_messages", "payload")}
SELECT topic, partition_no, offset_no, {ARRIVAL_DAY} AS dt, readable,
       user_name, anime_id, score, status
FROM decoded"""

STREAM_DROP_RESENDS = """
WITH sent AS (SELECT topic, message_key, payload, sent_at FROM topic_messages)
SELECT DISTINCT * FROM sent WHERE message_key IS NOT NULL
UNION ALL FROM sent WHERE message_key IS NULL"""

STREAM_MERGE = f"""
WITH {RATINGS_CTE}, {_EVENTS_CTE}, latest AS (
    SELECT user_name, anime_id, score FROM timed WHERE status = 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_name, anime_id
        ORDER BY event_time DESC, topic DESC, partition_no DESC, offset_no DESC))
FROM ratings ANTI JOIN latest USING (user_name, anime_id) UNION ALL FROM latest"""

STREAM_SUGGESTIONS = f"""
WITH ratings AS ({STREAM_MERGE}), {PROFILE_CTE}, {build_recommender_ctes()}
SELECT anime_id, rank, rating FROM rated WHERE rank <= 15"""

STREAM_SIMILARITY = f"""
WITH {COMPLETIONS_CTE}, ratings AS (
    SELECT user_name, anime_id, last(score ORDER BY dt, seq) AS score
    FROM completions GROUP BY ALL),
{PROFILE_CTE}, {build_recommender_ctes()}
SELECT user_name, shared_titles, similarity FROM similarities"""

STREAM_SCORE_CHANGES = f"""
WITH {RATINGS_CTE}, {COMPLETIONS_CTE}
SELECT seq, user_name, anime_id,
       coalesce(lag(c.score) OVER (PARTITION BY user_name, anime_id ORDER BY seq), ratings.score)
           AS old_score,
       c.score::BIGINT AS new_score
FROM completions c LEFT JOIN ratings USING (user_name, anime_id) QUALIFY old_score != new_score"""

STREAM_TITLE_WINDOWS = f"""
WITH {_EVENTS_CTE}
SELECT to_timestamp((floor(epoch(event_time) / 21600) - back) * 21600) AS window_start, anime_id,
       count(*) AS event_count, count(*) FILTER (status = 2) AS completions,
       avg(score) FILTER (status = 2 AND score BETWEEN 1 AND 10) AS mean_score
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM timed) GROUP BY ALL"""

STREAM_USER_SESSIONS = f"""
WITH {_EVENTS_CTE}, pauses AS (
    SELECT *,
           event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS pause
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_name ORDER BY event_time) AS session_no
    FROM pauses)
SELECT user_name, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS event_count,
       count(*) FILTER (status = 2) AS completions, count(DISTINCT anime_id) AS title_count
FROM numbered GROUP BY user_name, session_no"""

STREAM_TIME_TO_COMPLETE = f"""
WITH {_EVENTS_CTE}
SELECT user_name, anime_id, s.event_time AS started_at, min(c.event_time) AS completed_at
FROM timed s JOIN timed c USING (user_name, anime_id)
WHERE s.status = 1 AND c.status = 2 AND c.event_time > s.event_time
  AND c.event_time <= s.event_time + INTERVAL 48 HOUR
GROUP BY ALL"""
