"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, floor

from kindred.plans import estimates
from tests.helpers import rows, fetch_sql_rows

AUDIENCES_SQL = """SELECT DISTINCT username, anime_id FROM list_entries
               WHERE my_status = 2 AND username IS NOT NULL AND anime_id IS NOT NULL"""


def test_active_users(spark, data_dir):
    user_days = fetch_sql_rows(
        data_dir, "SELECT DISTINCT dt, user_name FROM user_scores"
    )
    result = rows(estimates.approx_active_users(spark, data_dir))
    assert [row[0] for row in result] == sorted({day for day, _ in user_days})
    for window_end, *counts in result:
        for count, window_days in zip(counts, (1, 7, 10_000), strict=True):
            users = {
                user
                for day, user in user_days
                if 0 <= (window_end - day).days < window_days
            } - {None}
            assert abs(count - len(users)) <= (
                max(0.05 * len(users), 2) if users else 0
            )


def test_list_size_quantiles(spark, data_dir):
    users, titles = zip(*fetch_sql_rows(data_dir, AUDIENCES_SQL), strict=True)
    counts = {"titles_per_user": Counter(users), "users_per_title": Counter(titles)}
    result = rows(estimates.approx_list_size_quantiles(spark, data_dir))
    assert len(result) == 14
    for measure, permille, population, estimate in result:
        sizes = sorted(counts[measure].values())
        rank = len(sizes) * permille / 1000
        tolerance = len(sizes) / 1000 + 1
        assert population == len(sizes)
        assert (
            estimate
            in sizes[max(ceil(rank - tolerance) - 1, 0) : floor(rank + tolerance)]
        )


def test_heavy_hitters(spark, data_dir):
    result = rows(estimates.approx_heavy_keys(spark, data_dir))
    for kind, column in {"user": "username", "title": "anime_id::VARCHAR"}.items():
        sql = f"SELECT {column} AS subject, count(*) FROM list_entries GROUP BY ALL"
        counts = dict(fetch_sql_rows(data_dir, f"{sql} HAVING subject IS NOT NULL"))
        tolerance = sum(counts.values()) / 400
        reported = {
            key: estimate for row_kind, key, estimate in result if row_kind == kind
        }
        assert reported.keys() >= {
            key for key in counts if counts[key] >= 2 * tolerance
        }
        for key, estimate in reported.items():
            assert abs(estimate - counts[key]) <= tolerance <= counts[key]


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for user, title in fetch_sql_rows(data_dir, AUDIENCES_SQL):
        audiences[title].add(user)
    top_titles = sorted(audiences, key=lambda title: (-len(audiences[title]), title))[
        :50
    ]

    result = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(top_titles), 2))
    for left, right, approx_intersection, approx_union in result:
        exact_union = len(audiences[left] | audiences[right])
        assert abs(approx_union - exact_union) <= max(0.05 * exact_union, 2)
        assert abs(
            approx_intersection - len(audiences[left] & audiences[right])
        ) <= max(0.05 * exact_union, 2)
        assert 0 <= approx_intersection <= approx_union
