"""DuckDB reference queries for the results of :mod:`kindred.llm.queries` that SQL can express."""

from kindred.llm.queries import SITE_RULES
from kindred.llm.url_filters import BLOCKED_WORDS


def _words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _normalized_shingles_sql(table: str, key: str) -> str:
    words = _words_sql(
        f"regexp_replace({_ascii_lower_sql('text')}, '[[:punct:]]', ' ', 'g')"
    )
    return f"""SELECT DISTINCT {key}, unnest(list_transform(
        range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM (SELECT {key}, {words} AS words FROM {table})"""


SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_words_sql("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
runs AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, run IS NOT NULL
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM runs),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_words_sql(_ascii_lower_sql("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""

URL_VERDICTS = f"""
WITH sites(verdict, site, start) AS (VALUES {", ".join(map(repr, SITE_RULES))}),
parsed AS (
    SELECT page_id, coalesce(regexp_extract(url, '://([^#]*)', 1), '') AS address,
           {_ascii_lower_sql("regexp_extract(address, '^[^/?]*')")} AS host,
           regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path
    FROM pages),
by_site AS (
    SELECT page_id, site || start AS rule, verdict FROM parsed JOIN sites
    ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1),
by_word AS (
    SELECT page_id, '^' || word || '^' AS pattern
    FROM (SELECT page_id, unnest(regexp_extract_all({_ascii_lower_sql("address")}, '[a-z0-9]+')) AS word
          FROM parsed ANTI JOIN by_site USING (page_id))
    WHERE word IN {tuple(BLOCKED_WORDS)}
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(word) DESC, word DESC) = 1)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parsed LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)"""

BENCHMARK_DECONTAMINATION = f"""
WITH held AS ({_normalized_shingles_sql("documents", "doc_id")}),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM ({_normalized_shingles_sql("benchmark", "item_id")})),
leaks AS (
    SELECT doc_id, item_id, count(*) / n AS containment FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, n HAVING 100 * count(*) >= 70 * n)
SELECT doc_id, count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS max_containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""
