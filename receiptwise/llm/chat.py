"""Conversations as training windows of a bounded length.

Prefix sums of the turns' lengths cut each conversation into spans at turn boundaries.
A window repeats the conversation's system turn and the last turns before its span, as far
as ``history`` allows, and then holds the span. Only assistant texts of the span itself are
under the loss mask, so every one of them is learnt once.

A turn is written as ``<|turn|>role``, a line feed, the text and ``<|end|>``. A text that
holds ``<|`` gets one more bar there, which reading takes away again, so texts can never be
taken for marks.

Lengths are counted in tokens of the whole written turn, marks included. A span's turns start
within half a budget; a last one that leaves it and is longer than a quarter of the budget
gets a span of its own, and history takes only what the budget leaves. So a window exceeds
the budget only where its system turn is longer than a quarter of it, or does not fit beside
a single turn; turns are never cut. NULL roles and texts count as empty. Turns with the same
number follow each other by role and text; rows without a turn number come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptwise.llm.bpe import text_encoder, vocabulary
from receiptwise.llm.shared import in_slices, whole_text

TURN, END = "<|turn|>", "<|end|>"
# Turns of a conversation whose lengths one task adds up in a row.
TURN_BLOCK = 1_000
WINDOW = "conv_id bigint, window bigint, text string, loss array<struct<start:int,end:int>>, new_from int"


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def write_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's head, text and end mark as they are written."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{TURN}{name}\n", escape(text), END


class Turn(NamedTuple):
    role: str
    text: str
    start: int
    end: int


def read_turns(formatted: str, start: int = 0) -> Iterator[Turn]:
    """The turns of a window from position ``start`` on, with the place of each written text."""
    while start < len(formatted):
        head = formatted.index("\n", start)
        end = formatted.index(END, head)
        role = unescape(formatted[start + len(TURN) : head]).replace("\\n", "\n").replace("\\\\", "\\")
        yield Turn(role, unescape(formatted[head + 1 : end]), head + 1, end)
        start = end + len(END)


def turn_tokens(definition: str) -> Callable[[str, str], Column]:
    """Counts the tokens of written turns from the columns of their roles and texts."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ids_of = text_encoder({}, definition)
        for roles, texts in batches:
            counts: list[int] = []
            for part in in_slices(texts):
                turns = zip(roles.slice(len(counts), len(part)).to_pylist(), part.to_pylist(), strict=True)
                counts += [len(ids_of("".join(write_turn(role, text)))) // 4 for role, text in turns]
            yield pa.array(counts, pa.int64())

    return counted


def _spans(turns: DataFrame, stride: int, definition: str) -> DataFrame:
    """Turns with ``before``, the tokens before them in their conversation, and the ``span`` that holds them.

    Sums run over blocks of turns first and inside each block then, so a very long conversation
    is not added up by one task.
    """
    order = [F.col("turn"), F.col("role"), F.col("text")]
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 62)))
    counted = turns.select("*", turn_tokens(definition)("role", "text").alias("tokens"), block.alias("block"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "block").orderBy(*order)
    numbered = counted.select(
        "*", F.row_number().over(within).alias("number"),
        (F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("inner"),
    )
    # Taken from the numbered turns, so that one shuffle, and one count of tokens, serves both.
    offsets = (
        numbered.groupBy("conv_id", "block")
        .agg(F.max(F.col("inner") + F.col("tokens")).alias("sum"))
        .select("conv_id", "block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    )
    placed = numbered.join(
        offsets.withColumnsRenamed({"conv_id": "c", "block": "b"}), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))
    )
    before = F.col("inner") + F.col("offset")
    first, last = F.floor(before / stride), F.floor((before + F.col("tokens") - 1) / stride)
    alone = (last > first) & (F.col("tokens") > stride // 2)
    return placed.select(
        "conv_id", "block", "number", "role", "text", "tokens", before.alias("before"), (2 * first + alone.cast("int")).alias("span")
    )


def format_conversations(
    turns: DataFrame, budget: int = 1_024, history: int = 128, definition: str | None = None
) -> DataFrame:
    """Windows ``(conv_id, window, text, loss, new_from)`` of ``turns (conv_id, turn, role, text)``.

    ``loss`` lists the code points to learn; what stands before ``new_from`` repeats earlier
    windows. ``budget`` and ``history`` are tokens of the tokenizer ``definition`` (default: the
    library's vocabulary).
    """
    clean = turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text"))
    placed = _spans(clean, budget // 2, definition or vocabulary())
    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    by_conversation = Window.partitionBy("conv_id").orderBy("span")
    spans = placed.groupBy("conv_id", "span").agg(
        F.min("before").alias("start"),
        F.sum("tokens").alias("length"),
        F.coalesce(F.max(F.when(is_system, F.col("tokens"))), F.lit(0)).alias("system"),
    )
    # The system turn lies in the first span.
    room = budget - F.first("system").over(by_conversation) - F.lead("length").over(by_conversation)
    spans = spans.select(
        F.col("conv_id").alias("c"), F.col("span").alias("s"), "start",
        F.lead("span").over(by_conversation).alias("next_span"), F.lead("start").over(by_conversation).alias("next_start"),
        F.least(F.lit(history), room).alias("room"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    with_next = placed.join(spans, same & (F.col("span") == F.col("s")))
    fields = ["conv_id", "block", "number", "role", "text"]
    own = placed.select(*fields, F.col("span").alias("window"), F.lit(2).alias("part"))
    repeated = with_next.where((F.col("next_start") - F.col("before") <= F.col("room")) & ~is_system)
    recent = repeated.select(*fields, F.col("next_span").alias("window"), F.lit(1).alias("part"))
    system = placed.where(is_system).join(spans.where("start > 0"), same)
    first = system.select(*fields, F.col("s").alias("window"), F.lit(0).alias("part"))

    turn = F.struct("part", "block", "number", "role", "text")
    windows = own.unionByName(recent).unionByName(first).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses, starts = [], [], []
            for window in batch.column(2).to_pylist():
                written, length, loss, new_from = [], 0, [], None
                for t in window:
                    if t["part"] == 2 and new_from is None:
                        new_from = length
                    head, text, end = write_turn(t["role"], t["text"])
                    if t["part"] == 2 and t["role"] == "assistant":
                        loss.append({"start": length + len(head), "end": length + len(head) + len(text)})
                    written += [head, text, end]
                    length += len(head) + len(text) + len(end)
                texts.append("".join(written))
                losses.append(loss)
                starts.append(new_from)
            loss_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(losses, loss_type), pa.array(starts, pa.int32())]
            yield pa.record_batch(columns, ["conv_id", "window", "text", "loss", "new_from"])

    return windows.mapInArrow(run, WINDOW)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their text and loss spans alone.

    Windows pass in order and are digested one by one, so a conversation of any length fits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv_id, state = None, None

        def closed() -> pa.RecordBatch:
            n, turns, chars, loss, formatted = state
            row = [conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), formatted]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv_id:
                    if state is not None:
                        yield closed()
                    conv_id, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in read_turns(row["text"], row["new_from"]):
                    state[0] += 1
                    state[1].update(f"{turn.role}\n{turn.text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["text"])
        if state is not None:
            yield closed()

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations of the folder as training windows."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
