"""The expected results of :mod:`kindred.plans.suggestions`, in DuckDB SQL."""

from kindred.plans.inputs_sql import (
    PROFILE_CTE,
    PROFILES_CTE,
    RATINGS_CTE,
    SCORED_CTE,
    STORED_TABLES_CTE,
    build_recommender_ctes,
)
from kindred.plans.insights_sql import COPIED_LIST_RINGS, TITLE_FAMILIES

RECOMMEND_WAREHOUSE = f"""
WITH {STORED_TABLES_CTE}, {build_recommender_ctes("log_cosine")} SELECT anime_id, rating AS rate FROM rated"""

SIMILARITY_LOG_OVERLAP = f"""
WITH {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes()}
SELECT user_name, shared_titles, p::BIGINT AS dot_sum, a::BIGINT AS user_squares,
       b::BIGINT AS profile_squares, similarity
FROM similarities"""

SIMILARITY_LOG_COSINE = f"""
WITH {STORED_TABLES_CTE}, {build_recommender_ctes("log_cosine")}
SELECT user_name, shared_titles AS pair_count, similarity FROM similarities"""

TOP_K_NEIGHBOURS = f"""
WITH {RATINGS_CTE}, {PROFILES_CTE}, {build_recommender_ctes()}
SELECT profile_id, user_name, rank, similarity FROM neighbours"""

WEIGHTED_SCORES = f"""
WITH {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes()}
SELECT user_name, anime_id, score, weight, weight / nullif(total, 0) + 0.0 AS weight_share,
       anime_id IN (SELECT anime_id FROM profiles) AS in_profile
FROM weights JOIN totals USING (profile_id)"""

RECOMMEND_COSINE = f"""
WITH {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes("cosine")}
SELECT anime_id, rank, rating FROM rated WHERE rank <= 15"""

RECOMMEND_DIVERSE = f"""
WITH families AS ({TITLE_FAMILIES}), {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes()}, firsts AS (
    SELECT anime_id, rating, rank AS place FROM rated LEFT JOIN families USING (anime_id)
    QUALIFY family_id IS NULL OR rank = min(rank) OVER (PARTITION BY family_id))
SELECT anime_id, (row_number() OVER (ORDER BY place))::INT AS rank, rating
FROM firsts QUALIFY rank <= 15"""

RECOMMEND_WITHOUT_COPIES = f"""
WITH copies AS (FROM ({COPIED_LIST_RINGS}) WHERE user_name != ring_name),
ratings AS (WITH {RATINGS_CTE} FROM ratings ANTI JOIN copies USING (user_name)),
{PROFILE_CTE}, {build_recommender_ctes()}
SELECT anime_id, rank, rating FROM rated WHERE rank <= 15"""

RECOMMEND_MANY = f"""
WITH {RATINGS_CTE}, {PROFILES_CTE}, {build_recommender_ctes()}
SELECT profile_id, anime_id, rank, rating FROM rated WHERE rank <= 15"""

RECOMMEND_MEAN_CENTRED = f"""
WITH {SCORED_CTE}, {PROFILE_CTE}, own AS (FROM profiles WHERE score BETWEEN 1 AND 10),
neighbours AS (
    SELECT user_name, corr(r.score, m.score) AS similarity
    FROM scored r JOIN own m USING (anime_id) GROUP BY ALL
    HAVING count(*) >= 5 AND count(*) * sum(r.score * m.score) > sum(r.score) * sum(m.score)
    ORDER BY round(similarity, 9) DESC, user_name LIMIT 10000),
means AS (SELECT user_name, avg(score) AS mean FROM scored GROUP BY ALL)
SELECT anime_id, count(*) AS neighbour_count,
       least(10, greatest(1, (SELECT avg(score) FROM own)
                             + sum(similarity * (score - mean)) / sum(similarity))) AS predicted
FROM scored JOIN neighbours USING (user_name) JOIN means USING (user_name)
     ANTI JOIN profiles USING (anime_id)
GROUP BY anime_id HAVING count(*) >= 3"""

EXPLAIN_SUGGESTIONS = f"""
WITH {RATINGS_CTE}, {PROFILES_CTE}, {build_recommender_ctes()},
suggested AS (FROM rated WHERE rank <= 15 AND rating IS NOT NULL)
SELECT profile_id, anime_id, user_name,
       (row_number() OVER (suggestion ORDER BY round(weight, 9) DESC, user_name))::INT AS rank,
       score, shared_titles, weight / sum(weight) OVER suggestion AS weight_share
FROM weights SEMI JOIN suggested USING (profile_id, anime_id) WHERE weight > 0
WINDOW suggestion AS (PARTITION BY profile_id, anime_id) QUALIFY rank <= 5"""

RECOMMEND_SLOPE_ONE = f"""
WITH {SCORED_CTE}, {PROFILES_CTE}, predictions AS (
    SELECT profile_id, j.anime_id, count(*) AS votes, avg(m.score + j.score - i.score) AS predicted
    FROM profiles m JOIN scored i USING (anime_id) JOIN scored j USING (user_name)
    WHERE m.score BETWEEN 1 AND 10 GROUP BY ALL HAVING count(DISTINCT user_name) >= 5)
SELECT profile_id, anime_id, (row_number() OVER (
           PARTITION BY profile_id ORDER BY round(predicted, 9) DESC, anime_id))::INT AS rank,
       votes, predicted
FROM predictions ANTI JOIN profiles USING (profile_id, anime_id) QUALIFY rank <= 15"""

SIMILAR_TITLES = f"""
WITH {RATINGS_CTE},
measured AS (SELECT *, sum(score * score) OVER (PARTITION BY anime_id) AS squares FROM ratings),
pairs AS (
    SELECT a.anime_id, b.anime_id AS other_id, count(*) AS common_users,
           sum(a.score * b.score) / sqrt(any_value(a.squares * b.squares)) AS similarity
    FROM measured a JOIN measured b USING (user_name) WHERE a.anime_id != b.anime_id
    GROUP BY ALL HAVING count(*) >= 3 AND sum(a.score * b.score) > 0)
SELECT anime_id, other_id, (row_number() OVER (
           PARTITION BY anime_id ORDER BY round(similarity, 9) DESC, other_id))::INT AS rank,
       common_users, similarity
FROM pairs QUALIFY rank <= 20"""

RECOMMEND_ITEM_BASED = f"""
WITH {RATINGS_CTE}, links AS ({SIMILAR_TITLES}), reached AS (
    SELECT user_name, other_id AS anime_id, sum(score * similarity) AS strength,
           count(*) AS source_titles
    FROM ratings JOIN links USING (anime_id) GROUP BY user_name, other_id)
SELECT user_name, anime_id, (row_number() OVER (
           PARTITION BY user_name ORDER BY round(strength, 9) DESC, anime_id))::INT AS rank,
       strength, source_titles
FROM reached ANTI JOIN ratings USING (user_name, anime_id) WHERE strength > 0 QUALIFY rank <= 15"""

RECOMMEND_POPULAR = f"""
WITH {RATINGS_CTE}, chart AS (
    SELECT anime_id, count(*) AS raters, row_number() OVER (ORDER BY raters DESC, anime_id) AS place
    FROM ratings GROUP BY anime_id),
users AS (
    SELECT user_name, count(anime_id) AS titles
    FROM (SELECT user_name FROM completed_list UNION SELECT user_name FROM user_scores)
         LEFT JOIN ratings USING (user_name)
    WHERE user_name IS NOT NULL GROUP BY ALL)
SELECT user_name, anime_id,
       (row_number() OVER (PARTITION BY user_name ORDER BY place))::INT AS rank, raters
FROM users JOIN chart ON place <= titles + 15 ANTI JOIN ratings USING (user_name, anime_id)
QUALIFY rank <= 15"""

RECOMMEND_RANDOM_WALK = f"""
WITH RECURSIVE {RATINGS_CTE}, {PROFILE_CTE},
titles AS (
    SELECT anime_id, count(*) AS users, anime_id IN (SELECT anime_id FROM profiles) AS is_start
    FROM ratings GROUP BY anime_id),
starts AS (SELECT *, if(is_start, 1 / count(*) FILTER (is_start) OVER (), 0) AS start FROM titles),
walk(step, anime_id, mass) AS (
    SELECT 0, anime_id, start FROM starts
    UNION ALL
    SELECT step + 1, anime_id, 0.85 * sum(back) + 0.15 * any_value(start)
    FROM (SELECT *, avg(mass / users) OVER (PARTITION BY user_name) AS back
          FROM walk JOIN starts USING (anime_id) JOIN ratings USING (anime_id) WHERE step < 10)
    GROUP BY step, anime_id)
SELECT anime_id, mass FROM walk ANTI JOIN profiles USING (anime_id) WHERE step = 10 AND mass > 0"""
