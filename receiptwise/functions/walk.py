"""Exact walk of JSON containers left open by the column-based walk.

The column-based walk in :mod:`receiptwise.operators.raw_audit` unrolls a fixed
number of nesting levels. Containers nested deeper are finished here, in
``mapInPandas``, with the same rules: negative object members (numbers, or
strings that read as decimal numbers), scalars directly inside arrays skipped,
paths written ``a.b[0].c``. Rows that are already findings pass through.

Lines nested too deeply for Spark's recursive parser are read here too, without
recursion, and handed back with their depths cut off.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

# Same pattern as receiptwise.functions.json.NUMERIC_STRING.
NUMERIC_RE = re.compile(r"^[ \t\n\r\f\v]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t\n\r\f\v]*$")

COLUMNS = ["file_path", "line_no", "entity", "path", "value"]


def negative_scalar(x) -> float | None:
    """The value of a negative JSON number or numeric string; None otherwise (booleans never)."""
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x) if x < 0 else None
    if isinstance(x, str) and NUMERIC_RE.match(x):
        text = x.strip().lower().lstrip("+")
        if text in ("-inf", "-infinity"):
            return -math.inf
        try:
            n = float(text)
        except ValueError:
            return None
        return n if n < 0 else None
    return None


# One JSON token with the white space before it.
TOKEN = re.compile(
    r"""[ \t\r\n]*(?:(?P<mark>[\[\]{},:])
    |(?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")
    |(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)
    |(?P<word>true|false|null))""",
    re.VERBOSE,
)
WORDS = {"true": True, "false": False, "null": None}
# After a value comes a comma or the end of its container; after a bracket also an early end.
VALUE, ITEM, KEY, NAME, COLON, NEXT = "value", "value or ]", "key", "key or }", "colon", "comma or end"


def read_json(text: str, depth: float = math.inf) -> tuple[object, str]:
    """The one value of a JSON text, however deeply nested, and the text with all containers below ``depth`` emptied.

    A stack of open containers takes the place of recursion. Numbers are read as floats and a
    repeated key keeps its last value. Anything but exactly one value raises ``ValueError``.
    """
    holder: list = []
    stack, key, expected, at, pieces, copied = [holder], None, VALUE, 0, [], 0
    while token := TOKEN.match(text, at):
        at, kind = token.end(), token.lastgroup
        part, inside = token[kind], stack[-1]
        if kind == "mark" and part in "]}":
            if len(stack) == 1 or expected not in (NEXT, NAME if part == "}" else ITEM) or isinstance(inside, dict) != (part == "}"):
                break
            if len(stack) - 1 == depth + 1:
                copied = at - 1
            stack.pop()
            expected = NEXT
        elif expected == NEXT:
            if part != "," or len(stack) == 1:
                break
            expected = KEY if isinstance(inside, dict) else VALUE
        elif expected in (KEY, NAME):
            if kind != "string":
                break
            key, expected = json.loads(part), COLON
        elif expected == COLON:
            if part != ":":
                break
            expected = VALUE
        else:
            if kind == "mark" and part not in "[{":
                break
            value = (
                ([] if part == "[" else {}) if kind == "mark"
                else json.loads(part) if kind == "string"
                else float(part) if kind == "number"
                else WORDS[part]
            )
            if isinstance(inside, dict):
                inside[key] = value
            else:
                inside.append(value)
            expected = NEXT
            if kind == "mark":
                stack.append(value)
                expected = ITEM if part == "[" else NAME
                if len(stack) - 1 == depth + 1:
                    pieces.append(text[copied:at])
    else:
        if expected == NEXT and len(stack) == 1 and not text[at:].strip(" \t\r\n"):
            return holder[0], "".join(pieces) + text[copied:]
    raise ValueError("not exactly one JSON value")


def negative_members(value: object, path: str | None, depth: int = 0) -> list[tuple[str, float]]:
    """Paths and values of the negative object members that lie in containers below ``depth``."""
    out = []
    # A path is kept as its last part and the path before it, and written out for findings only.
    stack = [(value, (path, None), 1)]
    while stack:
        inside, place, level = stack.pop()
        is_object = isinstance(inside, dict)
        for part, x in inside.items() if is_object else enumerate(inside):
            if isinstance(x, (dict, list)):
                stack.append((x, (part, place), level + 1))
            elif is_object and level > depth and (n := negative_scalar(x)) is not None:
                out.append((written_path((part, place)), n))
    return out


def written_path(place: tuple | None) -> str:
    """Keys joined by points, positions in brackets."""
    parts = []
    while place is not None:
        part, place = place
        if part is not None:
            parts.append(f"[{part}]" if isinstance(part, int) else f".{part}")
    return "".join(reversed(parts))[1:]


def walk_json(text: str, path: str | None) -> list[tuple[str, float]]:
    """Negative object members below one JSON container."""
    value, _ = read_json(text)
    return negative_members(value, path) if isinstance(value, (dict, list)) else []


def shallow_lines(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Landing lines with ``shallow``, their text without what lies below ``depth``, and the negative members cut off with it.

    Both are NULL for lines that are not exactly one JSON value.
    """
    members = pa.list_(pa.struct([("path", pa.string()), ("value", pa.float64())]))
    for batch in batches:
        texts, cut = [], []
        for line in batch.column("line").to_pylist():
            try:
                value, text = read_json(line, depth)
            except ValueError:
                value, text = None, None
            found = negative_members(value, None, depth) if isinstance(value, (dict, list)) else []
            texts.append(text)
            cut.append([{"path": p, "value": n} for p, n in found] or None)
        columns = [batch.column(c) for c in ("file_path", "line_no", "line")]
        yield pa.record_batch([*columns, pa.array(texts, pa.string()), pa.array(cut, members)], [*batch.schema.names, "shallow", "cut_negatives"])


def finish_open_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass findings through; expand open containers into their negative members."""
    for pdf in batches:
        done = pdf[~pdf["open"]][COLUMNS]
        rows = []
        for r in pdf[pdf["open"]].itertuples(index=False):
            for p, value in walk_json(r.json, r.path):
                rows.append((r.file_path, r.line_no, r.entity, p, value))
        if rows:
            done = pd.concat([done, pd.DataFrame(rows, columns=COLUMNS)], ignore_index=True)
        yield done
