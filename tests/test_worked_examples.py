"""Tests with small synthetic inputs and hand-calculated results, mostly covering boundary conditions."""

from datetime import UTC, date, datetime, timedelta
from math import log, log2, sqrt

import pytest

from kindred.plans import evaluations, insights, merges, streams, suggestions
from kindred.sources.dataset import TABLE_SCHEMAS
from tests.helpers import payload, rows, write_parquet

NOON = datetime(2024, 3, 11, 12, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def march_date(day):
    return date(2024, 3, day)


def base(**ratings_by_user):
    return [
        (user, *rating)
        for user, scores in ratings_by_user.items()
        for rating in scores.items()
    ]


def make_user_score_rows(*events):
    """Build ``user_scores`` rows with completed status from ``(day of March, user, title, score)`` tuples."""
    return [
        (seq, march_date(day), *event, 2) for seq, (day, *event) in enumerate(events)
    ]


def make_submission_rows(scores):
    return [(seq, 1, *rating) for seq, rating in enumerate(scores.items())]


def messages(*events):
    """Build ``topic_messages`` rows for user "ann" from ``(event_time, title, status)`` tuples."""
    return [
        (None, payload("ann", title, 7, status), "events", 0, offset, event_time, NOON)
        for offset, (event_time, title, status) in enumerate(events)
    ]


def approx_rows(*expected):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            write_parquet(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
        return rows(query(spark, str(tmp_path)))

    return run_query


def test_slope_one_requires_five_distinct_raters(run):
    # Title 3 is predicted as 8+9-6 by five users and 4+9-5 by four. Title 4 has eight votes from only four users.
    ratings_by_user = {user: {1: 6, 2: 5, 3: 9, 4: 10} for user in "abcd"} | {
        "e": {1: 6, 3: 9, 4: 0}
    }
    actual = run(
        suggestions.recommend_slope_one,
        completed_list=base(**ratings_by_user),
        profile_scores=make_submission_rows({1: 8, 2: 4}),
    )
    assert actual == approx_rows((1, 3, 1, 9, (5 * 11 + 4 * 8) / 9))


def test_mean_centring_requires_five_shared_titles_and_three_neighbours(run):
    # The profile's mean is 3. Users a, b and c have means 4, 4 and 3.5, and correlate perfectly with the profile.
    profile_scores = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    ratings = base(
        a=profile_scores | {6: 9, 7: 4},
        b=profile_scores | {6: 9, 7: 4},
        c=profile_scores | {6: 6},
        four_shared={1: 1, 2: 2, 3: 3, 4: 4, 7: 9},
        contrary={1: 5, 2: 4, 3: 3, 4: 2, 5: 1, 7: 9},
    )
    query = suggestions.recommend_mean_centred
    actual = run(
        query, completed_list=ratings, my_completed_list=profile_scores.items()
    )
    assert actual == approx_rows((6, 3, 3 + (5 + 5 + 2.5) / 3))


def test_explanation_reports_each_neighbours_share_of_positive_weights(run):
    # The similarities are ln(48/10), ln(120/17) and, for the user who gave a zero, ln(64/√128).
    ratings = base(a={1: 6, 2: 10}, b={1: 15, 2: 5}, zero={1: 8, 2: 0})
    weight_a = 10 * log(4.8)
    weight_b = 5 * log(120 / 17)
    query = suggestions.explain_suggestions
    assert run(
        query, completed_list=ratings, profile_scores=make_submission_rows({1: 8})
    ) == approx_rows(
        (1, 2, "a", 1, 10, 1, weight_a / (weight_a + weight_b)),
        (1, 2, "b", 2, 5, 1, weight_b / (weight_a + weight_b)),
    )


@pytest.mark.parametrize(("better_titles", "hit"), [(14, True), (15, False)])
def test_held_out_title_is_hit_only_within_top_fifteen(run, better_titles, hit):
    # Titles 1 and 2 tie for the highest score, so title 1 is held out.
    ratings = base(a={1: 5, 2: 9} | dict.fromkeys(range(10, 10 + better_titles), 6))
    query = evaluations.evaluate_leave_one_out
    profile = make_submission_rows({2: 9, 1: 9})
    actual = run(query, completed_list=ratings, profile_scores=profile)
    assert actual == [(1, 1, better_titles + 1, better_titles + 1, hit)]


def test_backtest_averages_metrics_over_users_with_new_completions(run):
    # For c, the popularity model recommends 2 then 3; the ground truth is 3 and 9. User a gets no recommendations.
    ratings = base(a={1: 5, 2: 5, 3: 5}, b={1: 5, 2: 5}, c={1: 5})
    holdout_rows = make_user_score_rows(
        (1, "c", 3, 7), (1, "c", 9, 7), (1, "a", 9, 7), (1, "b", 1, 7), (1, "new", 1, 7)
    )
    actual = run(
        evaluations.backtest_suggestions,
        completed_list=ratings,
        user_scores=holdout_rows,
    )
    ndcg = (1 / log2(3)) / (1 + 1 / log2(3))
    assert actual[1:] == approx_rows(("popular", 2, 1, 1 / 30, 1 / 4, ndcg / 2))


THREE_DAY_TABLES = {
    "completed_list": base(a={1: 5, 2: 6}),
    "user_scores": make_user_score_rows(
        *[(1, "a", 1, 7), (1, "a", 2, 9), (1, "a", 2, None), (1, "b", 1, 3)],
        *[(2, "a", 1, 7), (2, "b", 1, 3)],
        (3, "a", 1, 5),
    ),
}


def test_merge_audit_ignores_keys_whose_latest_score_is_null(run):
    expected = [
        (march_date(1), 4, 1, 0, 1),
        (march_date(2), 2, 0, 1, 1),
        (march_date(3), 1, 1, 0, 0),
    ]
    assert run(merges.merge_audit, **THREE_DAY_TABLES) == expected


def test_score_history_adds_version_only_when_score_changes(run):
    assert run(merges.score_history, **THREE_DAY_TABLES) == [
        ("a", 1, 1, 5, None, march_date(1)),
        ("a", 1, 2, 7, march_date(1), march_date(3)),
        ("a", 1, 3, 5, march_date(3), None),
        ("a", 2, 1, 6, None, None),
        ("b", 1, 1, 3, march_date(1), None),
    ]


def test_bayesian_average_shrinks_towards_global_mean(run):
    # The scores within the valid range are 10, 8, 4, 2 and 10, 2, giving a global mean of 6.
    ratings = base(a={1: 10, 2: 10}, b={1: 8, 2: 0}, c={1: 4, 3: 2}, d={1: 2, 3: 11})
    assert run(insights.title_chart, completed_list=ratings) == approx_rows(
        (1, 2, 4, 6.0, 6.0, sqrt(10), 6.0),
        (2, 1, 1, 10.0, 10.0, 0.0, 310 / 51),
        (3, 3, 1, 2.0, 2.0, 0.0, 302 / 51),
    )


def test_trending_titles_compares_consecutive_seven_day_windows(run):
    recent_events = [(15, "a", 1, None), (9, "b", 1, 5), (9, "b", 1, 6), (9, "c", 1, 5)]
    earlier_events = [(8, "a", 1, 5), (2, "d", 1, 5), (1, "too early", 1, 5)]
    non_trending_events = [(15, "a", 2, 5), (8, "a", 2, 5)]
    actual = run(
        insights.trending_titles,
        user_scores=make_user_score_rows(
            *recent_events, *earlier_events, *non_trending_events
        ),
    )
    assert actual == approx_rows((1, 1, 3, 2, 8 / 7))


def test_score_bombing_is_flagged_at_mean_shift_of_two_with_three_votes(run):
    # The baseline mean is 22/3. The daily means are 16/3, 17/3, 1 (from only two votes) and 28/3.
    scores_by_day = {1: (5, 5, 6), 2: (5, 6, 6), 3: (1, 1, 0), 4: (9, 9, 10)}
    events = [
        (day, user, 1, score)
        for day in scores_by_day
        for user, score in zip("xyz", scores_by_day[day])
    ]
    ratings = base(a={1: 7}, b={1: 7}, c={1: 8})
    actual = run(
        insights.score_bombing_days,
        completed_list=ratings,
        user_scores=make_user_score_rows(*events),
    )
    assert actual == approx_rows(
        (march_date(1), 1, 3, 16 / 3, 22 / 3), (march_date(4), 1, 3, 28 / 3, 22 / 3)
    )


def test_suspicious_rater_flags_require_ten_scores_or_three_saves_per_title(run):
    saves_by_user = {
        "ten equal": [(title, 7) for title in range(10)],
        "nine equal": [(title, 7) for title in range(9)] + [(9, 0)],
        "extreme": [(title, 10) for title in range(9)] + [(9, 5), (9, 1)],
        "thrice": [(i % 34, 0) for i in range(102)],
        "nearly thrice": [(i % 34, 0) for i in range(101)],
        "ninety-nine": [(1, 0)] * 99,
    }
    save_rows = [
        (user, *save) for user in saves_by_user for save in saves_by_user[user]
    ]
    entries = [
        (seq, user, title, 0, "", "", score, 2, 0, 0, 0, "")
        for seq, (user, title, score) in enumerate(save_rows)
    ]
    assert run(insights.suspicious_raters, list_entries=entries) == [
        ("extreme", 11, 10, 10, False, True, False),
        ("ten equal", 10, 10, 10, True, False, False),
        ("thrice", 102, 34, 0, False, False, True),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(run):
    second_time = NOON + timedelta(minutes=30)
    third_time = NOON + timedelta(minutes=60) + ONE_MICROSECOND
    message_rows = messages((third_time, 1, 2), (NOON, 1, 1), (second_time, 2, 2))
    assert run(streams.stream_user_sessions, topic_messages=message_rows) == [
        ("ann", NOON, second_time, 2, 1, 2),
        ("ann", third_time, third_time, 1, 1, 1),
    ]


def test_completion_window_excludes_start_time_and_includes_48_hour_boundary(run):
    window_end = NOON + timedelta(hours=48)
    start_events = [(NOON, title, 1) for title in (1, 2, 3)]
    message_rows = messages(
        (window_end, 1, 2),
        (window_end + ONE_MICROSECOND, 2, 2),
        (NOON, 3, 2),
        *start_events,
    )
    assert run(streams.stream_time_to_complete, topic_messages=message_rows) == [
        ("ann", 1, NOON, window_end)
    ]
