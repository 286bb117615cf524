"""Packed keys come back whole, and packing takes little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from starloom.llm import fragments


def test_packed_keys_come_back_within_a_hundred_megabytes():
    # Made-up keys: 5,000 documents of 400, all under one fragment's number.
    keys = np.random.default_rng(1).integers(0, 2**40, (5000, 400)).astype(np.uint64)
    positions = np.arange(400, dtype=np.int32)
    tracemalloc.start()
    packed = [*fragments.pack(((n // 2, n % 2, row, positions) for n, row in enumerate(keys)), 7, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = fragments.unpack(pa.Table.from_batches(packed), 5)
    owners = np.repeat(np.arange(5000), 400)
    for got, want in zip(found, (keys.ravel(), np.tile(positions, 5000), owners // 2, owners % 2), strict=True):
        assert np.array_equal(got, want)
    assert peak < 100_000_000
