"""Tests that packed Arrow blocks round-trip losslessly and encode integers compactly."""

import numpy as np
import pyarrow as pa

from corater.functions.parcels import pack, unpack_blocks


def test_round_trip_preserves_nested_null_and_sliced_columns():
    table = pa.table(
        {
            "key": [1, None, -(2**40), 7],
            "id": ["a", None, "", "d"],
            "flag": [True, False, None, True],
            "value": [
                {"stars": 4.5, "n": 3},
                None,
                {"stars": None, "n": 2**35},
                {"stars": -1e300, "n": None},
            ],
            "vector": [[0.1], [], None, [float("inf"), 2.0]],
        }
    )
    tables = [table, table.slice(1, 2), pa.concat_tables([table.slice(3), table])]
    assert (
        unpack_blocks(map(pack, tables)).to_pylist()
        == pa.concat_tables(tables).to_pylist()
    )


def test_20_bit_keys_pack_into_under_three_bytes_each():
    keys = np.random.default_rng(0).integers(2**20, size=100_000)
    assert len(pack(pa.table({"key": keys}))) < 2.7 * len(keys)
