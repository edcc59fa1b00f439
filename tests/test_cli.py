"""End-to-end CLI tests covering argument parsing, console output and written data."""

import pytest

from kindred import cli
from tests.helpers import DUMP_HEADER, make_dump_line, rows, write_lines

EXPORT_XML = "<list>{}</list>".format(
    "".join(
        f"<anime><series_animedb_id>{title}</series_animedb_id><my_score>{score}</my_score>"
        "<my_status>Completed</my_status></anime>"
        for title, score in [(1, 10), (2, 8)]
    )
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a command in the test session and parses the printed table."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [line.replace("|", " ").split() for line in table_lines[1:]]

    return run_command


@pytest.fixture
def dump(tmp_path):
    scores = {1: 2, 2: 10, 3: 4, 4: 8}
    lines = [make_dump_line("bob", *rating) for rating in scores.items()]
    return write_lines(tmp_path / "dump.csv", [DUMP_HEADER, *lines])


@pytest.fixture
def config(tmp_path, settings):
    fields = ("landing_root", "warehouse_root", "database")
    lines = [f'{field} = "{getattr(settings, field)}"' for field in fields]
    return write_lines(tmp_path / "config.toml", lines)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["suggest", "--scores-path", "dump.csv"], "--my-list-path"),
        (["suggest-sql", "--my-list-path", "list.csv"], "--scores-path"),
        (["suggest", "--neighbours", "0"], "not a positive"),
        (["refresh", "--date", "24-02-30"], "not a real day"),
        (["backfill", "--config", "missing.toml"], "missing.toml"),
    ],
)
def test_invalid_arguments_exit_before_spark_starts(
    monkeypatch, capsys, arguments, complaint
):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize("command", ["suggest", "suggest-sql"])
def test_prints_suggestions_by_descending_score_at_full_precision(
    run, tmp_path, dump, command
):
    my_list_path = write_lines(
        tmp_path / "list.csv", ["anime_id,my_score", "1,10", "2,8"]
    )
    output_rows = run(command, "--scores-path", dump, "--my-list-path", my_list_path)
    assert [title for title, _ in output_rows] == ["4", "3"]
    assert float(output_rows[0][1]) == pytest.approx(1 / 3, abs=1e-15)


def test_stream_merge_populates_base_table(run, tmp_path, warehouse, config, dump):
    run("publish", "--data-path", dump, "--destination", tmp_path / "topics")
    run("stream", "merge", "--config", config, "--source", tmp_path / "topics")
    assert warehouse.base().read().count() == 4


def test_query_command_writes_parquet_output(run, spark, tmp_path, odd_dir):
    run("query", "clean_profile", "--data-dir", odd_dir, "--output", tmp_path / "out")
    assert (5, 1, 7) in rows(spark.read.parquet(str(tmp_path / "out")))
