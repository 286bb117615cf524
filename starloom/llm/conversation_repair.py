"""Repair of damaged conversations at the least cost.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns are kept, given another role, deleted or
inserted until a conversation is good. Rows are dealt by conversation and sorted
by turn, and a task streams them: it carries the state of a shortest-path search
from one Arrow batch to the next. For each turn it notes two bytes that tell
how every state was reached, and these spill to disk, so a conversation may have
any length.

How costs compare is all that later turns depend on, and only few such
comparisons occur. Each is worked out once (``_step``), then looked up.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What a conversation may be after its turns so far, and what may follow.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_GOOD_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
#: A state this much dearer than the best can't win: whatever follows it can
#: follow the best one after a deletion and two inserted turns.
_HOPELESS = DELETE_COST + 2 * INSERT_COST
_LEGAL = ("su", "ua", "au")
#: Bytes of notes a conversation keeps in memory.
_IN_MEMORY = 4 << 20
_NOTES_AT_ONCE = 1 << 16


class _Way(NamedTuple):
    """How a state is reached from one before: by the edits' initials, which
    add the turns of ``added`` (an upper-case initial is the row's own turn)."""

    before: str
    edits: str
    added: str


class _State(NamedTuple):
    """For each possible end: its cost beyond the cheapest one, and its place
    in the order of the edits that led there."""

    ends: tuple[tuple[str, int, int], ...]


START = _State((("", 0, 0),))


def _insertions(end: str) -> Iterator[tuple[str, str]]:
    """Turns that may be inserted after an end, and the end they lead to."""
    added = ""
    yield added, end
    for _ in range(2):
        end = "a" if end == "u" else "u"
        added += end
        yield added, end


def _uses(initial: str, fault: str) -> Iterator[tuple[str, str, int]]:
    """What can be done with a row: edit, resulting initial, cost."""
    yield "D", "", DELETE_COST
    if fault in ("", "truncated"):
        extra = TRUNCATED_COST if fault else 0
        if initial in ("s", "u", "a"):
            yield "K", initial, extra
        for other in _ROLES:
            yield "R", other, extra + REROLE_COST


@lru_cache(maxsize=None)
def _step(state: _State, initial: str, fault: str) -> tuple[int, _State, dict[str, _Way], int]:
    """The state after one more row: a number for the note, the state, how each
    end was reached, and by how much the cheapest cost rose.

    Insertions count to the row after them. So edits that cover the same rows
    end alike, in one that uses a row: none begins another, and what follows
    can't change their order.
    """
    best: dict[str, tuple[int, tuple[int, str], _Way]] = {}
    for end, cost, order in state.ends:
        for added, middle in _insertions(end):
            for edit, turn, extra in _uses(initial, fault):
                if turn and turn not in _NEXT[middle]:
                    continue
                edits = "I" * len(added) + edit
                way = _Way(end, edits, added + turn.upper())
                found = (cost + len(added) * INSERT_COST + extra, (order, edits), way)
                after = turn or middle
                best[after] = min(best.get(after, found), found, key=lambda x: x[:2])
    rise = min(cost for cost, _, _ in best.values())
    kept = {end: x for end, x in best.items() if x[0] - rise <= _HOPELESS}
    orders = sorted({order for _, order, _ in kept.values()})
    ends = tuple((end, cost - rise, orders.index(order)) for end, (cost, order, _) in sorted(kept.items()))
    ways = {end: way for end, (_, _, way) in kept.items()}
    _WAYS.append(ways)
    return len(_WAYS) - 1, _State(ends), ways, rise


#: How the ends were reached in each step that occurred, by the step's number.
_WAYS: list[dict[str, _Way]] = []


class _Conversation:
    """A conversation being read, one row at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.state, self.cost = START, 0
        self.texts = {"": hashlib.sha256()}
        self.notes = tempfile.SpooledTemporaryFile(_IN_MEMORY)
        self.rows = array("H")
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.turns: tuple[int, int, int] | None = None
        self.last: str | None = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None:
            first, last, distinct = self.turns or (turn, turn, 1)
            self.turns = first, turn, distinct + (turn != last)
        if fault:
            self.counts[fault] += 1
        if self.last is not None and self.last + role[:1] not in _LEGAL:
            self.counts["illegal"] += 1
        self.last = role[:1]
        number, self.state, ways, rise = _step(self.state, role[:1], fault)
        self.cost += rise
        self.rows.append(number)
        if len(self.rows) == _NOTES_AT_ONCE:
            self._spill()
        self.texts = {end: self._extended(way, role, text) for end, way in ways.items()}

    def _extended(self, way: _Way, role: str, text: str):
        """The running digest of the repaired text, for each end its own."""
        digest = self.texts[way.before]
        if way.added:
            own = _ROLES[way.added[-1].lower()] if "R" in way.edits else role
            turns = [f"{own}:{text}" if x.isupper() else f"{_ROLES[x]}:" for x in way.added]
            digest = digest.copy()
            digest.update(("\n" * (way.before != "") + "\n".join(turns)).encode())
        return digest

    def _spill(self) -> None:
        self.notes.write(self.rows.tobytes())
        self.rows = array("H")

    def _edits(self, end: str) -> str:
        """The edits that lead to an end, found from the last note backwards."""
        self._spill()
        found, upto = [], self.notes.tell()
        while upto:
            start = max(0, upto - 2 * _NOTES_AT_ONCE)
            self.notes.seek(start)
            part = []
            for number in reversed(array("H", self.notes.read(upto - start))):
                way = _WAYS[number][end]
                part.append(way.edits)
                end = way.before
            found.append("".join(reversed(part)))
            upto = start
        self.notes.close()
        return "".join(reversed(found))

    def finish(self) -> dict:
        closings = []
        for end, cost, order in self.state.ends:
            for added, last in _insertions(end):
                if last in _GOOD_ENDS:
                    closings.append((cost + len(added) * INSERT_COST, order, "I" * len(added), end, added))
        cost, _, closing, end, added = min(closings)
        digest = self.texts[end]
        if added:
            digest.update(("\n" * (end != "") + "\n".join(f"{_ROLES[x]}:" for x in added)).encode())
        first, last, distinct = self.turns or (0, 0, 1)
        return {
            "conv_id": self.conv_id,
            "gaps": last - first + 1 - distinct,
            **self.counts,
            "cost": self.cost + cost,
            "audit": self._edits(end) + closing,
            "repaired_sha256": digest.hexdigest(),
        }


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose rows follow each other in order."""
    current: _Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.finish())
                current = _Conversation(conv_id)
            current.add(*row)
        yield pa.RecordBatch.from_pylist(done, _RESULT)
    if current:
        yield pa.RecordBatch.from_pylist([current.finish()], _RESULT)


def repaired(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Repair conversations (conv_id, turn, role, text). For each of conv_ids,
    which may repeat, and whether rows of it are left or not:

    * gaps: turn numbers missing between the least and the greatest
    * blank, duplicate, truncated: rows by their first fault. A blank text has
      only white space; a duplicate has the role and text of an earlier row; a
      truncated text doesn't end in a full stop, question or exclamation mark
    * illegal: neighbouring rows whose roles may not follow each other
    * cost, audit: what the cheapest repair costs, and its edits' initials in
      order (Keep, Rerole, Delete, Insert), the first in ASCII order if tied
    * repaired_sha256: of the repaired turns, ``role:text`` each, by line

    Blank and duplicate rows are deleted; truncated ones may stay at a cost.
    Rows are ordered by turn, NULL first, then by role and text. A NULL role or
    text is one space. A conversation without rows is good as it is.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text)
    # Spark finds repeats, as a set of all texts of a giant conversation would
    # not fit a task.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    ordered = rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")
    found = ordered.mapInArrow(_repaired, "conv_id bigint, " + ", ".join(f"{name} bigint" for name in _COUNTS) + ", audit string, repaired_sha256 string")
    ids = conv_ids.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS]
    nothing = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), nothing
    )
