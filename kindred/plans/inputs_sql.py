"""CTEs shared by the DuckDB reference queries.

They express each rule as simply as possible and share no code with the Spark plans.
"""

RATINGS_CTE = """ratings AS (
    SELECT user_name, anime_id, max(score) AS score FROM completed_list
    WHERE user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL)"""

SCORED_CTE = f"{RATINGS_CTE}, scored AS (FROM ratings WHERE score BETWEEN 1 AND 10)"

PROFILE_CTE = """profiles AS (
    SELECT 0 AS profile_id, anime_id, max(score) AS score FROM my_completed_list
    WHERE anime_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL)"""

STORED_PROFILE_CTE = "profiles AS (SELECT 0 AS profile_id, * FROM my_completed_list)"

STORED_TABLES_CTE = f"ratings AS (FROM completed_list), {STORED_PROFILE_CTE}"

PROFILES_CTE = """profiles AS (
    SELECT profile_id, anime_id, arg_max(my_score, row_no)::BIGINT AS score FROM profile_scores
    WHERE anime_id IS NOT NULL AND my_score IS NOT NULL GROUP BY ALL)"""

DUMP_RATINGS_CTE = """dump_ratings AS (
    SELECT username AS user_name, anime_id, arg_max(my_score, entry_no)::BIGINT AS score
    FROM list_entries
    WHERE my_status = 2 AND username IS NOT NULL AND anime_id IS NOT NULL AND my_score IS NOT NULL
    GROUP BY ALL)"""

CURRENT_ENTRIES_CTE = """current_entries AS (
    FROM list_entries WHERE username IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username, anime_id ORDER BY entry_no DESC) = 1)"""

COMPLETIONS_CTE = """completions AS (
    FROM user_scores
    WHERE status = 2 AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL)"""

DAY_SCORES_CTE = """day_scores AS (
    SELECT dt, user_name, anime_id, score::BIGINT AS score FROM user_scores
    WHERE status = 2 AND user_name IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, user_name, anime_id ORDER BY seq DESC) = 1
        AND score IS NOT NULL)"""

# Maps each formula to its squared ratio, which ranks users exactly, and the similarity derived from it.
_FORMULAS = {
    "overlap": ("if(p > 0, (p * p) / (a + b), NULL)", "ln(square) / 2"),
    "log_cosine": ("if(p > 0, (p * p) / (a * b), 1)", "ln(square) / 2"),
    "cosine": ("if(p > 0, (p * p) / (a * b), 0)", "sqrt(square)"),
}


def build_recommender_ctes(
    formula: str = "overlap", count: str = "10000", valid: str = "true"
) -> str:
    """Build the CTEs that compute ``rated`` from ``profiles`` and the ``ratings`` matching ``valid``."""
    square_sql, similarity_sql = _FORMULAS[formula]
    normalise_by_weight = formula == "overlap"
    total_sql = (
        "sum(weight) FROM weights"
        if normalise_by_weight
        else "sum(similarity) FROM neighbours"
    )
    return f"""sums AS (
    SELECT profile_id, user_name, count(*) AS shared_titles, sum(r.score::HUGEINT * m.score) AS p,
           sum(r.score::HUGEINT * r.score) AS a, sum(m.score::HUGEINT * m.score) AS b
    FROM ratings r JOIN profiles m USING (anime_id) WHERE {valid} GROUP BY ALL),
similarities AS (SELECT *, {square_sql} AS square, {similarity_sql} AS similarity FROM sums),
neighbours AS (
    SELECT *, row_number() OVER (
        PARTITION BY profile_id ORDER BY square DESC NULLS LAST, user_name NULLS LAST)::INT AS rank
    FROM similarities QUALIFY rank <= {count}),
weights AS (
    SELECT profile_id, user_name, anime_id, score, shared_titles, similarity,
           score * similarity + 0.0 AS weight
    FROM ratings JOIN neighbours USING (user_name) WHERE {valid}),
totals(profile_id, total) AS (SELECT profile_id, {total_sql} GROUP BY ALL),
candidates AS (
    SELECT profile_id, anime_id, sum(weight) / nullif(any_value(total), 0) + 0.0 AS rating
    FROM weights JOIN totals USING (profile_id) ANTI JOIN profiles USING (profile_id, anime_id)
    GROUP BY ALL),
rated AS (
    SELECT *, row_number() OVER (
        PARTITION BY profile_id ORDER BY round(rating, 12) DESC NULLS LAST, anime_id)::INT AS rank
    FROM candidates)"""


def split_csv_cells(table: str) -> str:
    """Build a query that splits the raw CSV lines in ``table`` into lists of unquoted ``cells``."""
    return f"""SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM {table} WHERE line_no != 1 AND trim(line, ' ') != ''"""


def parse_bare_int(cell_index: int) -> str:
    """Build SQL that parses a cell with no whitespace as a 32-bit integer, or null if invalid."""
    return f"try_cast(regexp_extract(cells[{cell_index}], '^[+-]?[0-9]+$') AS INT)"


def parse_padded_bigint(cell_index: int) -> str:
    """Build SQL that trims a cell and parses it as a 64-bit integer, or null if invalid."""
    return rf"try_cast(regexp_extract(cells[{cell_index}], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


SCREENED_CTE = f"""screened AS (
    SELECT *, coalesce(cells[1], '') AS user_name, {parse_padded_bigint(2)} AS anime_id,
           {parse_padded_bigint(6)} AS score, {parse_padded_bigint(7)} AS status
    FROM ({split_csv_cells("dump_lines")}))"""

PUBLISHED_CTE = f"""{SCREENED_CTE}, published AS (
    SELECT file_name, line_no, user_name, anime_id, score, status FROM screened
    WHERE anime_id IS NOT NULL AND score IS NOT NULL AND status IS NOT NULL)"""

LISTED_CTE = f"""listed AS (
    SELECT line_no, {parse_bare_int(1)}::BIGINT AS anime_id, {parse_bare_int(2)} AS my_score
    FROM ({split_csv_cells("my_list_lines")}))"""

CSV_PROFILE_CTE = f"""{LISTED_CTE}, profiles AS (
    SELECT 0 AS profile_id, anime_id, arg_max(my_score, line_no) AS score FROM listed
    WHERE anime_id IS NOT NULL AND my_score IS NOT NULL GROUP BY ALL)"""

CSV_RATINGS_CTE = f"""ratings AS (
    SELECT cells[1] AS user_name, {parse_bare_int(2)}::BIGINT AS anime_id, {parse_bare_int(6)} AS score
    FROM ({split_csv_cells("dump_lines")})
    WHERE {parse_bare_int(7)} = 2 AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_name, anime_id ORDER BY file_name DESC, line_no DESC) = 1)"""


def decoded(table: str, json_expr: str) -> str:
    """Build a CTE that adds the event parsed from ``json_expr`` and a ``readable`` flag to ``table``."""

    def extract_integer(field: str) -> str:
        value = f"json_extract_string(document, '$.{field}')"
        return rf"""CASE json_type(document, '$.{field}')
            WHEN 'BOOLEAN' THEN ({value} = 'true')::INT::VARCHAR
            WHEN 'DOUBLE' THEN printf('%.0f', trunc({value}::DOUBLE))
            ELSE nullif(regexp_extract({value}, '^\s*([+-]?[0-9]+)\s*$', 1), '') END"""

    return f"""decoded AS (
    SELECT * EXCLUDE (document, id_text, score_text, status_text),
           if(readable, coalesce(document ->> '$.user_name', 'None'), NULL) AS user_name,
           if(readable, try_cast(id_text AS BIGINT), NULL) AS anime_id,
           if(readable, try_cast(score_text AS TINYINT), NULL) AS score,
           if(readable, try_cast(status_text AS TINYINT), NULL) AS status
    FROM (
        SELECT *, {extract_integer("anime_id")} AS id_text, {extract_integer("score")} AS score_text,
               {extract_integer("status")} AS status_text,
               json_type(document, '$.user_name') || id_text || score_text || status_text
                   IS NOT NULL AS readable
        FROM (SELECT *, if(json_valid({json_expr}), {json_expr}, '0') AS document FROM {table})))"""
