"""Matching hashed keys of all documents, fragment by fragment.

A corpus has about as many n-grams as words, far too many for a row each.
Tasks therefore pack the keys they find into fragments: ranges of the global
key order, holding a million or two keys each however large the corpus. Each
fragment is then matched on its own with NumPy. What is found goes back to the
owners packed in the same way, so only owners become rows, never single keys.

A packed row holds, for one fragment, the keys (their low bytes), the
positions where they start, and runs of keys with the same owner. An owner is
two 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.words import mix, pack_keys, unpack_keys

PACKED = "fragment int, keys binary, positions binary, owner binary, mark binary, runs binary"
#: Keys a fragment holds on average, and keys a task packs at a time. A task takes
#: about a hundred bytes of memory for each.
FRAGMENT_KEYS = 1_500_000
PACK_KEYS = 1_000_000

Elements = tuple[int, int, np.ndarray, np.ndarray]


def fragment_count(keys: int) -> int:
    return keys // FRAGMENT_KEYS + 1


def pack(elements: Iterator[Elements], fragments: int, width: int = 8) -> Iterator[pa.RecordBatch]:
    """Pack (owner, mark, keys, positions) of one document after another."""
    held: list[Elements] = []
    count = 0
    for element in elements:
        if len(element[2]):
            held.append(element)
            count += len(element[2])
        if count >= PACK_KEYS:
            yield _packed(held, fragments, width)
            held, count = [], 0
    if held:
        yield _packed(held, fragments, width)


def _packed(held: list[Elements], fragments: int, width: int) -> pa.RecordBatch:
    keys = np.concatenate([e[2] for e in held])
    positions = np.concatenate([e[3] for e in held])
    element = np.repeat(np.arange(len(held), dtype=np.int32), [len(e[2]) for e in held])
    owners, marks = (np.array([e[k] for e in held], np.int64) for k in (0, 1))
    # The high bits choose the fragment, the low bytes are stored.
    return _dealt((keys >> np.uint64(40)) % np.uint64(fragments), keys, positions, element, owners, marks, width)


def _dealt(fragment, keys, positions, element, owners, marks, width: int) -> pa.RecordBatch:
    """A row for each fragment; entries keep their order within it. ``element``
    is each entry's place in owners and marks."""
    fragment = fragment.astype(np.uint16 if fragment.max(initial=0) < 65536 else np.uint64)
    order = np.argsort(fragment, kind="stable")
    fragment = fragment[order]
    cuts = [*np.flatnonzero(np.diff(fragment, prepend=fragment[:1] + 1)).tolist(), len(keys)]
    rows = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        # Only one fragment's entries are copied at a time.
        chosen = order[start:end]
        of = element[chosen]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        rows.append(
            (
                int(fragment[start]),
                pack_keys(keys[chosen], width),
                np.diff(positions[chosen].astype(np.int32), prepend=np.int32(0)).astype("<i4").tobytes(),
                owners[of[first]].astype("<i8").tobytes(),
                marks[of[first]].astype("<i8").tobytes(),
                np.diff(np.append(first, len(of))).astype("<i4").tobytes(),
            )
        )
    columns = [*zip(*rows, strict=True)] or [()] * 6
    types = [pa.int32(), *[pa.binary()] * 5]
    names = ["fragment", "keys", "positions", "owner", "mark", "runs"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def unpack(table: pa.Table, width: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, positions, owners and marks of a fragment, one entry for each key."""
    count = (pc.sum(pc.binary_length(table["keys"])).as_py() or 0) // width
    keys, positions, owners, marks = (np.empty(count, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    start = 0
    for row in zip(*[table[name] for name in ("keys", "positions", "owner", "mark", "runs")], strict=True):
        packed, steps, owner, mark, runs = (value.as_buffer() for value in row)
        end = start + len(packed) // width
        runs = np.frombuffer(runs, "<i4")
        keys[start:end] = unpack_keys(packed, width)
        np.cumsum(np.frombuffer(steps, "<i4"), dtype=np.int64, out=positions[start:end])
        owners[start:end] = np.repeat(np.frombuffer(owner, "<i8"), runs)
        marks[start:end] = np.repeat(np.frombuffer(mark, "<i8"), runs)
        start = end
    return keys, positions, owners, marks


def shared_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key occurs more than once, ordered by key, and where each
    key's group starts among them."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    order, ordered = order[repeated], ordered[repeated]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    return order, starts


def to_owners(owners: np.ndarray, marks: np.ndarray, keys: np.ndarray, positions: np.ndarray, fragments: int) -> pa.Table:
    """Pack entries again, for the fragments of their owners."""
    order = np.lexsort((marks, owners))
    owners, marks = owners[order], marks[order]
    fragment = mix(owners.view(np.uint64)) % np.uint64(fragments)
    element = np.arange(len(order), dtype=np.int32)
    same = (owners[1:] == owners[:-1]) & (marks[1:] == marks[:-1])
    element[1:][same] = 0
    np.maximum.accumulate(element, out=element)
    return pa.Table.from_batches([_dealt(fragment, keys[order].view(np.uint64), positions[order], element, owners, marks, 8)])


def _by_owner(table: pa.Table) -> pa.Table:
    keys, positions, owners, marks = unpack(table)
    order = np.lexsort((marks, owners))
    owners, marks = owners[order], marks[order]
    first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (marks[1:] != marks[:-1])))
    offsets = pa.array(np.append(first, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in (keys.view(np.int64), positions)]
    return pa.table([pa.array(owners[first]), pa.array(marks[first]), *lists], names=["owner", "mark", "keys", "positions"])


def match(packed: DataFrame, matched: Callable[[pa.Table, int], pa.Table], fragments: int) -> DataFrame:
    """Apply ``matched`` to each fragment and bring what it returns, packed by
    ``to_owners``, together: (owner, mark, keys, positions), one row each."""

    def run(table: pa.Table) -> pa.Table:
        return matched(table, fragments)

    found = packed.groupBy("fragment").applyInArrow(run, PACKED)
    return found.groupBy("fragment").applyInArrow(_by_owner, "owner bigint, mark bigint, keys array<bigint>, positions array<bigint>")
