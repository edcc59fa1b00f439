"""Tests that one- and two-stage shuffles deliver records to their target bucket unchanged."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from kindred.llm.parcels import MAX_FAN_OUT, ShuffleRoute


@pytest.mark.parametrize("buckets", [7, 10 * MAX_FAN_OUT])
def test_routes_every_record_to_its_target_bucket(spark, buckets):
    route = ShuffleRoute("test", buckets, ("value",), 3)
    rng = np.random.default_rng(0)
    targets = rng.integers(buckets, size=(4, 300))
    values = rng.integers(-(2**63), 2**63, size=(4, 300))
    payloads = rng.integers(256, size=(4, 300, 3))
    packed_tables = [
        route.pack(n, bucket=targets[n], value=values[n], body=payloads[n])
        for n in range(4)
    ]
    assert max(map(len, packed_tables)) <= max(7, buckets**0.5 + 1)

    shuffled = route.deliver(
        spark.createDataFrame(pa.concat_tables(packed_tables))
    ).toArrow()
    actual = [
        (bucket_id, record["value"], *record["body"])
        for bucket_id in pc.unique(shuffled["address"]).to_pylist()
        for record in route.unpack(shuffled.filter(pc.field("address") == bucket_id))
    ]
    expected = np.column_stack(
        [targets.ravel(), values.ravel(), payloads.reshape(-1, 3)]
    )
    assert sorted(actual) == sorted(map(tuple, expected))
