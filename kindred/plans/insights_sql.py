"""DuckDB SQL reference queries for :mod:`kindred.plans.insights`."""

from kindred.plans.inputs_sql import (
    COMPLETIONS_CTE,
    CURRENT_ENTRIES_CTE,
    DUMP_RATINGS_CTE,
    RATINGS_CTE,
    SCORED_CTE,
)

_TITLE_PAIRS_CTE = f"""{RATINGS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY anime_id) AS raters FROM ratings),
pairs AS (
    SELECT a.anime_id, b.anime_id AS other_id, a.raters, b.raters AS other_raters,
           count(*) AS both_users
    FROM counted a JOIN counted b USING (user_name) WHERE a.anime_id != b.anime_id GROUP BY ALL)"""

_COMPONENTS_CTE = """reach(node, other) AS (
    SELECT a, a FROM links UNION SELECT node, b FROM reach JOIN links ON other = a),
components AS (SELECT node, min(other) AS label FROM reach GROUP BY ALL)"""

TITLE_CHART = f"""
WITH {SCORED_CTE}, titles AS (
    SELECT anime_id, count(*) AS votes, avg(score) AS mean_score, median(score) AS median_score,
           stddev_pop(score) AS score_sd,
           (sum(score) + 50 * (SELECT avg(score) FROM scored)) / (count(*) + 50) AS damped_score
    FROM scored GROUP BY anime_id)
SELECT anime_id, (row_number() OVER (ORDER BY round(damped_score, 9) DESC, anime_id))::INT AS rank,
       * EXCLUDE (anime_id)
FROM titles"""

_ISO_DATE = "'^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}$'"

TITLE_COMPLETION_STATS = f"""
WITH {CURRENT_ENTRIES_CTE}, spans AS (
    SELECT *, try_cast(regexp_extract(my_finish_date, {_ISO_DATE}) AS DATE)
              - try_cast(regexp_extract(my_start_date, {_ISO_DATE}) AS DATE) AS days
    FROM current_entries)
SELECT anime_id, count(*) AS listed, count(*) FILTER (my_status = 2) AS completed,
       completed / listed AS completion_rate,
       count(*) FILTER (my_status = 2 AND days >= 0) AS timed,
       median(days) FILTER (my_status = 2 AND days >= 0) AS median_days
FROM spans GROUP BY anime_id"""

TITLE_TOP_TAGS = rf"""
WITH {CURRENT_ENTRIES_CTE}, counts AS (
    SELECT anime_id, lower(trim(piece, e' \t\r\n')) AS tag, count(DISTINCT username) AS user_count
    FROM (SELECT *, unnest(string_split(my_tags, ',')) AS piece FROM current_entries)
    WHERE tag != '' GROUP BY ALL)
SELECT anime_id, tag,
       (row_number() OVER (PARTITION BY anime_id ORDER BY user_count DESC, tag))::INT AS rank,
       user_count
FROM counts QUALIFY rank <= 5"""

NEXT_TITLE = """
WITH done AS (
    SELECT username, anime_id, min(my_last_updated) AS done_at FROM list_entries
    WHERE my_status = 2 AND username IS NOT NULL AND anime_id IS NOT NULL AND my_last_updated > 0
    GROUP BY ALL),
steps AS (
    SELECT anime_id,
           lead(anime_id) OVER (PARTITION BY username ORDER BY done_at, anime_id) AS next_id
    FROM done),
counts AS (SELECT *, count(*) AS moves FROM steps WHERE next_id IS NOT NULL GROUP BY ALL)
SELECT anime_id, next_id,
       (row_number() OVER (PARTITION BY anime_id ORDER BY moves DESC, next_id))::INT AS rank,
       moves, moves / sum(moves) OVER (PARTITION BY anime_id) AS move_share
FROM counts QUALIFY rank <= 5"""

TRENDING_TITLES = """
WITH aged AS (SELECT *, max(dt) OVER () - dt AS age FROM user_scores),
weeks AS (
    SELECT anime_id, count(DISTINCT user_name) FILTER (age < 7) AS this_week,
           count(DISTINCT user_name) FILTER (age BETWEEN 7 AND 13) AS last_week,
           (this_week + 5) / (last_week + 5) AS growth
    FROM aged WHERE status = 2 AND anime_id IS NOT NULL GROUP BY anime_id)
SELECT anime_id, (row_number() OVER (ORDER BY growth DESC, anime_id))::INT AS rank,
       this_week, last_week, growth
FROM weeks WHERE this_week > last_week QUALIFY rank <= 100"""

SCORE_BOMBING_DAYS = f"""
WITH {SCORED_CTE}, {COMPLETIONS_CTE},
latest AS (
    SELECT dt, user_name, anime_id, arg_max(score, seq) AS score FROM completions GROUP BY ALL),
days AS (
    SELECT dt, anime_id, count(*) AS votes, sum(score) AS total FROM latest
    WHERE score BETWEEN 1 AND 10 GROUP BY ALL),
standing AS (SELECT anime_id, count(*) AS n, sum(score) AS base_total FROM scored GROUP BY ALL)
SELECT dt, anime_id, votes, total / votes AS day_mean, base_total / n AS base_mean
FROM days JOIN standing USING (anime_id)
WHERE votes >= 3 AND abs(total * n - base_total * votes) >= 2 * votes * n"""

CO_COMPLETION_RULES = f"""
WITH {_TITLE_PAIRS_CTE}
SELECT anime_id, other_id, both_users, both_users / raters AS confidence,
       confidence * (SELECT count(DISTINCT user_name) FROM ratings) / other_raters AS lift
FROM pairs WHERE both_users >= 5 AND 10 * both_users >= 3 * raters"""

FREQUENT_TITLE_SETS = f"""
WITH RECURSIVE {RATINGS_CTE}, holders(user_name, titles, set_size, last_id) AS (
    SELECT DISTINCT user_name, NULL::VARCHAR, 0, NULL::BIGINT FROM ratings
    UNION ALL
    SELECT user_name, concat_ws(',', titles, anime_id), set_size + 1, anime_id
    FROM holders JOIN ratings USING (user_name)
    WHERE set_size < 4 AND coalesce(anime_id > last_id, true)
    QUALIFY 50 * count(*) OVER (PARTITION BY titles, anime_id)
            >= (SELECT greatest(500, count(DISTINCT user_name)) FROM ratings))
SELECT titles, set_size, count(*) AS user_count FROM holders WHERE set_size >= 2 GROUP BY ALL"""

TITLE_FAMILIES = f"""
WITH RECURSIVE {_TITLE_PAIRS_CTE}, links AS (
    SELECT anime_id AS a, other_id AS b FROM pairs
    WHERE both_users >= 5 AND 4 * both_users >= raters + other_raters - both_users),
{_COMPONENTS_CTE}
SELECT node AS anime_id, label AS family_id, count(*) OVER (PARTITION BY label) AS family_size,
       (SELECT count(*) FROM links WHERE a = node) AS link_count
FROM components"""

USER_RATING_STATS = f"""
WITH {RATINGS_CTE},
opinions AS (SELECT *, if(score BETWEEN 1 AND 10, score, NULL) AS opinion FROM ratings),
beside AS (
    SELECT *, count(*) OVER title AS raters, avg(opinion) OVER title AS title_mean
    FROM opinions WINDOW title AS (PARTITION BY anime_id))
SELECT user_name, count(*) AS title_count, avg(raters) AS mean_popularity,
       count(opinion) AS scored_count, avg(opinion) AS mean_score, stddev_pop(opinion) AS score_sd,
       avg(title_mean) FILTER (opinion IS NOT NULL) AS crowd_mean
FROM beside GROUP BY ALL"""

SUSPICIOUS_RATERS = f"""
WITH {DUMP_RATINGS_CTE}, saves AS (
    SELECT username AS user_name, count(*) AS row_count, count(DISTINCT anime_id) AS title_count
    FROM list_entries WHERE username IS NOT NULL AND anime_id IS NOT NULL GROUP BY ALL)
SELECT user_name, row_count, title_count, count(score) AS scored_count,
       scored_count >= 10 AND count(DISTINCT score) = 1 AS one_score,
       scored_count >= 10 AND count(*) FILTER (score BETWEEN 2 AND 9) = 0 AS only_extremes,
       row_count >= 100 AND row_count >= 3 * title_count AS resaves
FROM saves LEFT JOIN (FROM dump_ratings WHERE score BETWEEN 1 AND 10) USING (user_name)
GROUP BY user_name, row_count, title_count HAVING one_score OR only_extremes OR resaves"""

COPIED_LIST_RINGS = f"""
WITH RECURSIVE {RATINGS_CTE},
long_lists AS (SELECT *, count(*) OVER (PARTITION BY user_name) AS n FROM ratings QUALIFY n >= 10),
links AS (
    SELECT x.user_name AS a, y.user_name AS b FROM long_lists x JOIN long_lists y USING (anime_id)
    WHERE a != b AND 5 * least(x.n, y.n) >= 4 * greatest(x.n, y.n)
    GROUP BY a, b, x.n, y.n HAVING 5 * count(*) >= 4 * (x.n + y.n - count(*))),
{_COMPONENTS_CTE}
SELECT node AS user_name, label AS ring_name, count(*) OVER (PARTITION BY label) AS ring_size
FROM components"""

USER_TITLE_BIASES = f"""
WITH RECURSIVE {SCORED_CTE}, fit(step, user_name, anime_id, excess, title_bias, user_bias) AS (
    SELECT 0, user_name, anime_id, score - avg(score) OVER (), 0::DOUBLE, 0::DOUBLE FROM scored
    UNION ALL
    SELECT step + 1, user_name, anime_id, excess, bias,
           sum(excess - bias) OVER own / (count(*) OVER own + 5)
    FROM (SELECT *, sum(excess - user_bias) OVER title / (count(*) OVER title + 5) AS bias
          FROM fit WHERE step < 10 WINDOW title AS (PARTITION BY anime_id))
    WINDOW own AS (PARTITION BY user_name)),
fitted AS (SELECT *, (SELECT avg(score) FROM scored) AS mean FROM fit WHERE step = 10)
SELECT 'user' AS kind, user_name AS subject, count(*) AS rating_count,
       any_value(mean + user_bias) AS adjusted_mean
FROM fitted GROUP BY user_name
UNION ALL
SELECT 'title', anime_id::VARCHAR, count(*), any_value(mean + title_bias)
FROM fitted GROUP BY anime_id"""
