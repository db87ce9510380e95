"""Rebuild conversations from logged events and render them as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.functions.tasks import ship_package

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning to chat templates, this one's first; inside a text they are escaped.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED = "assistant"

_CONTROL = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"({re.escape(c[0])})\\(\\*)({re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string; one that has backslashes there gets one more."""
    return _CONTROL.sub(lambda m: "\\".join(_parts(m)), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "".join(_parts(m)), text)


def _parts(match: re.Match) -> tuple[str, str]:
    first, slashes, rest = (g for g in match.groups() if g is not None)
    return first, slashes + rest


def _role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where the learned texts stand in it (code points)."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head, text = f"{START}{_role(role)}\n", escape(text)
        if role == LEARNED:
            mask.append({"start": at + len(head), "stop": at + len(head) + len(text)})
        parts += [head, text, f"{END}\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text))
            for role, text in _TURN.findall(formatted)]


def fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """The final messages after all events of one conversation, in order of their first appearance."""
    order: list[list] = []
    known: dict = {}
    for event in events:
        kind, key, text = event["kind"], event["message"], event["text"] or ""
        message = known.get(key) if key is not None else None
        if message is None:  # a new message, or the first that is heard of one
            message = [event["role"] or "", []]
            order.append(message)
            if key is not None:
                known[key] = message
        elif kind != "delta":
            message[1] = []
            if kind == "regenerate":  # what followed the old answer is void
                later = next(i for i, m in enumerate(order) if m is message) + 1
                gone = {id(m) for m in order[later:]}
                del order[later:]
                known = {k: m for k, m in known.items() if id(m) not in gone}
        message[1].append(text)
    return [(role, "".join(texts)) for role, texts in order]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in batch.to_pylist())
    done: dict[str, list] = {"conv_id": [], "n_turns": [], "formatted": [], "loss_mask": []}
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, k) for v, k in zip(done.values(), kinds)], names=list(done))

    for conv_id, own in groupby(events, lambda event: event["conv_id"]):
        turns = fold(own)
        for values, value in zip(done.values(), (conv_id, len(turns), *render(turns))):
            values.append(value)
        if len(done["conv_id"]) == 1000:
            yield batch()
            for values in done.values():
                values.clear()
    yield batch()


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss_mask``.

    ``events`` has ``conv_id`` (integer), ``seq``, ``kind``, ``message``,
    ``role`` and ``text``; other columns are ignored.  Events apply in order of
    ``seq`` (null first; ties by message, role and text):

    * ``message`` starts a message, or replaces the text of the one it names;
    * ``delta`` adds to the text of its message;
    * ``edit`` replaces the text of its message;
    * ``regenerate`` replaces it too and drops all later messages.

    A null ``message`` always starts a new one; so does the first event of any
    kind that names a message.  Null roles and texts are empty, events without
    ``conv_id`` are one conversation, and repeated events apply repeatedly.
    ``loss_mask`` lists where the assistant's texts stand in ``formatted``.

    A task reads its conversations one after the other and holds the final
    messages of one at a time, however many events made them.
    """
    ship_package()
    columns = ["conv_id", "seq", "message", "role", "text", "kind"]
    return (
        events.select(F.col("conv_id").cast("bigint"), *columns[1:])
        .repartition("conv_id").sortWithinPartitions(*columns)
        .mapInArrow(_conversations, "conv_id bigint, n_turns bigint, formatted string, "
                                    "loss_mask array<struct<start: bigint, stop: bigint>>"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = parse(row["formatted"])
            learned = "".join(unescape(row["formatted"][m["start"] : m["stop"]]) for m in row["loss_mask"])
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(row["formatted"])})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def chat_checksums(chats: DataFrame) -> DataFrame:
    """Checksums of the turns and of the text under the loss mask, read back from formatted conversations."""
    ship_package()
    return chats.mapInArrow(_read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                        "loss_sha256 string, formatted_chars bigint")
