"""Tests for shared scratch storage and the join fallback for tables too large to broadcast."""

from types import SimpleNamespace

import pytest

from kindred import runtime
from kindred.plans import insights, insights_sql, suggestions, suggestions_sql
from tests.helpers import assert_same_rows, run_sql


def make_stub_session(master, conf):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session).startswith("hdfs:///shared/kindred-")
    assert session.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_stub_session(master, {}))


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_row_count_determines_join_strategy(spark, monkeypatch, capsys, limit, join):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", limit)
    spark.range(100).join(runtime.broadcast_if_small(spark.range(10)), "id").explain()
    assert join in capsys.readouterr().out


def test_table_exceeding_text_byte_limit_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_TEXT_BYTES", 999)
    names_df = spark.range(10).selectExpr("id", "repeat('x', 100) AS name")
    spark.range(100).join(runtime.broadcast_if_small(names_df), "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (suggestions.recommend_many, suggestions_sql.RECOMMEND_MANY),
        (suggestions.recommend_item_based, suggestions_sql.RECOMMEND_ITEM_BASED),
        (suggestions.recommend_popular, suggestions_sql.RECOMMEND_POPULAR),
        (insights.frequent_title_sets, insights_sql.FREQUENT_TITLE_SETS),
    ],
    ids=["many", "item_based", "popular", "sets"],
)
def test_results_match_reference_sql_above_broadcast_limit(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, statement))
