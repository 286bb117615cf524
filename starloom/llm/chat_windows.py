"""Conversations as training windows of a limited number of tokens.

A window is a stretch of whole turns. Running sums of the turns' tokens tell
which stretch a turn belongs to, so long conversations are cut in parallel.
Later windows start with the conversation's system turn and with some of the
turns before theirs. Every assistant text is a training target once: repeated
turns are context, and the loss mask leaves them out.

The template marks turns as ``<|im_start|>role``, a new line, the text and
``<|im_end|>``. Inside roles and texts, ``<|`` becomes ``<\\|``, so no text can
open or close a turn; ``unescaped`` reverses it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.token_files import token_counts
from starloom.operators.ranking import running_totals
from starloom.session import stored

#: Tokens of a window's own turns and of repeated turns before them, with their
#: marks. A single turn may be longer than a window; it has its own.
WINDOW_TOKENS = 1536
HISTORY_TOKENS = 384
#: The longest system turn that later windows repeat. It takes its tokens from
#: the repeated turns first, then from the window's own.
SYSTEM_TOKENS = (WINDOW_TOKENS + HISTORY_TOKENS) // 2
#: Turns by which the running sums of a conversation are split over tasks.
_TURNS = 256

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role stays on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))


def _written(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a window: what comes before its text, the text,
    and what comes after."""
    return f"{START}{_role(role)}\n", escaped(text), END


def _counted(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)
            counts = token_counts(["".join(_written(role, text)) for role, text in turns], tokenizer)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "tokens"])

    return run


def _turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Turns with their window, in the order of turn, role and text."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), role.alias("role"), text.alias("text")
    )
    # Stored, as the turns are read several times and encoding them is slow.
    counted = turns.mapInArrow(_counted(tokenizer), "conv_id bigint, turn bigint, role string, text string, tokens bigint")
    turns = stored(counted, "turns").withColumns(
        {
            "stretch": F.expr(f"turn div {_TURNS}"),
            # Rows without a conversation are one of their own.
            "key": F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
        }
    )
    turns = running_totals(turns, "key", ["turn", "role", "text"], "stretch", "tokens", "number", "end")
    system = turns.where(_opens()).select("key", F.col("tokens").alias("system"))
    turns = turns.join(system, "key", "left").withColumn("system", F.coalesce("system", F.lit(0)))
    before = F.col("end") - F.col("tokens")
    room = F.least(F.lit(WINDOW_TOKENS), F.lit(WINDOW_TOKENS + HISTORY_TOKENS) - F.col("system"))
    cell = F.floor(before / room)
    # The turn that crosses into the next stretch would make this one too long.
    crosses = F.col("end") > (cell + 1) * room
    return turns.withColumns({"before": before, "window": cell * 2 + crosses.cast("bigint")}).drop("stretch", "turn")


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, losses, repeated = [], [], []
        for turns in batch["turns"].to_pylist():
            parts, loss, length = [], [], 0
            for turn in turns:
                head, text, end = _written(turn["role"], turn["text"])
                if turn["own"] and turn["role"] == "assistant":
                    loss.append({"start": length + len(head), "end": length + len(head) + len(text)})
                parts += [head, text, end]
                length += len(head) + len(text) + len(end)
            texts.append("".join(parts))
            losses.append(loss)
            repeated.append(sum(not turn["own"] for turn in turns))
        spans = pa.array(losses, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["window"], pa.array(texts, pa.string()), spans, pa.array(repeated, pa.int32())],
            names=["conv_id", "window", "text", "loss", "repeated"],
        )


def training_windows(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Windows of conversations (conv_id, turn, role, text): conv_id, window
    (ascending, with gaps), text, loss (character ranges to learn) and repeated
    (how many turns at its start are context). ``tokenizer`` is the file of the
    tokenizer that counts their tokens.

    A NULL role or text is an empty one; a NULL turn comes first. Repeated rows
    are turns of their own. A system turn is kept for later windows only if it
    opens the conversation and has at most ``SYSTEM_TOKENS`` tokens.
    """
    turns = _turns(conversations, tokenizer)
    windows = turns.groupBy("key", "window").agg(F.min("before").alias("first"))
    ordered = Window.partitionBy("key").orderBy("window")
    windows = windows.withColumns({"next": F.lead("window").over(ordered), "next_first": F.lead("first").over(ordered)})
    placed = turns.join(windows, ["key", "window"])
    own = placed.withColumn("own", F.lit(True))
    history = placed.where((F.col("next_first") - F.col("before") <= HISTORY_TOKENS - F.col("system")) & ~_opens()).withColumn("window", F.col("next"))
    opening = turns.where(_opens()).drop("window").join(windows.where("first > 0").select("key", "window"), "key")
    columns = ["conv_id", "key", "window", F.struct("number", "own", "role", "text").alias("turn")]
    together = own.select(*columns)
    for repeated in (history, opening):
        together = together.unionByName(repeated.withColumn("own", F.lit(False)).select(*columns))
    # A window's tokens are limited, so these lists are short.
    lists = together.groupBy("conv_id", "key", "window").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", "window", "turns").mapInArrow(
        _formatted, "conv_id bigint, window bigint, text string, loss array<struct<start: int, end: int>>, repeated int"
    )


def _opens() -> Column:
    """Whether a turn is repeated at the start of all later windows."""
    return (F.col("number") == 1) & (F.col("role") == "system") & (F.col("tokens") <= SYSTEM_TOKENS)


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of a window's turns, without the repeated ones."""
    return [(_plain_role(role), unescaped(body)) for role, body in _TURN.findall(text)[repeated:]]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for windows in batch["windows"].to_pylist():
            turns, loss = [], []
            for window in windows:
                turns += read_turns(window["text"], window["repeated"])
                loss += [unescaped(window["text"][span["start"] : span["end"]]) for span in window["loss"]]
            plain, learned = "".join(f"{role}\n{text}\n" for role, text in turns), "".join(loss)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (plain, learned)]
            rows.append((len(turns), digests[0], len(learned), digests[1], sum(len(w["text"]) for w in windows)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _DIGEST_TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=["conv_id", *_DIGEST_NAMES])


_DIGEST_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
_DIGEST_NAMES = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text:
    conv_id, n_turns, turns_sha256 (of role, new line, text, new line for each
    turn), loss_chars and loss_sha256 (of what is to be learned, as it was
    written) and formatted_chars. A hash of a conversation needs it whole, so
    its windows meet in one row."""
    lists = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "text", "loss", "repeated"))).alias("windows"))
    return lists.mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
