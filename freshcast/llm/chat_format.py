"""Chat conversations as training text that can be read back exactly.

A turn is written as ``### role: text </turn>`` and a line break. Each rendered turn is read by a
deterministic parser and compared with its source; while they differ, more of its control characters
are written as escapes: at first none, then those in control strings, then all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", " </turn>\n"
_CODES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_PLAIN = {code: char for char, code in _CODES.items()}
#: What each attempt escapes, from nothing to every control character.
_ATTEMPTS = (re.compile(r"(?!)"), re.compile(r"\\(?=[\\hlc])|<(?=/turn>)|:(?= )"), re.compile(r"[\\#<:]"))


def unescape(text: str) -> str:
    return re.sub(r"\\[\\hlc]", lambda m: _PLAIN[m[0]], text)


def parse(formatted: str) -> list[tuple[str, int, int]]:
    """(role, first, beyond) of each turn, with the characters its text takes. Raises ValueError on other text."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(HEAD, at):
            raise ValueError(f"no turn starts at character {at}")
        colon = formatted.index(COLON, at)
        end = formatted.index(END, colon + len(COLON))
        turns.append((unescape(formatted[at + len(HEAD):colon]), colon + len(COLON), end))
        at = end + len(END)
    return turns


def render(role: str, text: str) -> str:
    """One turn as text that parses to exactly this role and text."""
    for conflict in _ATTEMPTS:
        escape = lambda part: conflict.sub(lambda m: _CODES[m[0]], part)
        formatted = HEAD + escape(role) + COLON + escape(text) + END
        try:
            turns = parse(formatted)
        except ValueError:
            continue
        if [(r, unescape(formatted[a:b])) for r, a, b in turns] == [(role, text)]:
            return formatted
    raise AssertionError("escaping every control character leaves no conflict")


def format_chats(turns: DataFrame, loss_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col``, formatted, and loss_spans, the characters of ``loss_role``'s texts.

    Turns are rendered row by row and only then brought together, in order of turn, role and text (missing
    turn numbers first). Missing roles and texts count as empty; repeated rows are repeated turns; rows
    without a conversation id form one conversation. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [render(role, text) for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rendered, type=pa.string())], names=[*batch.schema.names, "rendered"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("beyond", pa.int64())]))
        for batch in batches:
            spans = [[{"first": a, "beyond": b} for role, a, b in parse(text) if role == loss_role] for text in batch.column("formatted").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, type=kind)], names=["conv", "formatted", "loss_spans"])

    kinds = [turns.schema[c].dataType.simpleString() for c in (conv_col, turn_col)]
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    written = rows.mapInArrow(write, f"conv {kinds[0]}, turn {kinds[1]}, role string, text string, rendered string").drop("text")
    parts = F.sort_array(F.collect_list(F.struct("turn", "role", "rendered")))
    whole = written.groupBy("conv").agg(F.array_join(F.transform(parts, lambda p: p["rendered"]), "").alias("formatted"))
    return (whole.mapInArrow(mark, f"conv {kinds[0]}, formatted string, loss_spans array<struct<first:bigint,beyond:bigint>>")
            .withColumnRenamed("conv", conv_col))


def chat_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a reader recovers from ``format_chats`` output: turns and loss text of each conversation, as digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = [(role, unescape(text[a:b])) for role, a, b in parse(text)]
                loss = "".join(unescape(text[s["first"]:s["beyond"]]) for s in spans)
                digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
                found.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
            columns = zip(*found) if found else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, type=t) for c, t in zip(columns, types))],
                                             names=[conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema[conv_col].dataType.simpleString()
    return formatted.select(conv_col, "formatted", "loss_spans").mapInArrow(
        read, f"{conv_col} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
