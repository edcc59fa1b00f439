"""Helpers for building test inputs and comparing results."""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kindred.plans.inputs_sql import RATINGS_CTE
from kindred.schemas import DUMP_CELLS, EVENT_COLUMNS, RATING_SCHEMA
from kindred.settings import Settings
from kindred.sources.dataset import TABLE_SCHEMAS, table_path

RatingsByUser = dict[str, dict[int, int]]

DUMP_HEADER = ",".join(DUMP_CELLS)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(data: Iterable[Sequence], schema: str) -> pa.Table:
    column_types = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [dict(zip(column_types, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def write_parquet(path: Path, data: Iterable[Sequence], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(data, schema), path)


def make_df(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(data, schema))


def make_ratings_df(spark: SparkSession, ratings: RatingsByUser) -> DataFrame:
    return make_df(
        spark,
        [(user, *item) for user in ratings for item in ratings[user].items()],
        RATING_SCHEMA,
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    records = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def payload(*values: object) -> str:
    return json.dumps(dict(zip(EVENT_COLUMNS, values, strict=True)))


def make_dump_line(
    user: str, anime_id: object, score: object, status: object = 2, tags: str = ""
) -> str:
    return f"{user},{anime_id},12,0000-00-00,0000-00-00,{score},{status},0,0,1600000000,{tags}"


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def deployment(root: Path) -> Settings:
    return Settings(f"{root}/landing", f"{root}/warehouse", database=root.name)


def day_folder(settings: Settings, day_key: str) -> Path:
    return Path(settings.landing_root, settings.topic, day_key)


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, func: Callable, *param_names: str
) -> Iterator[dict]:
    """Submit ``func`` to a thread pool for each selected test that uses the requesting fixture.

    Spark jobs on small tables mostly wait, so running them concurrently saves time. The yielded
    futures are keyed by the values of ``param_names``.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    selected_params = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(func, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is filled on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Spark evicts skipped stages from the status store first, however recent they are.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, sorted(stage_ids)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def read_ratings_by_user(data_dir: str) -> RatingsByUser:
    """Read the cleaned base table as scores keyed by user and anime ID."""
    ratings = defaultdict(dict)
    for user, anime_id, score in fetch_sql_rows(
        data_dir, f"WITH {RATINGS_CTE} FROM ratings"
    ):
        ratings[user][anime_id] = score
    return dict(ratings)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert_same_tables(actual.toArrow(), expected)


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows, comparing floats to 9 significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    non_float_rows = (
        table.drop(float_columns).to_pylist() for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*non_float_rows, strict=True):
        assert actual_row == expected_row
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-13, err_msg=name
        )
