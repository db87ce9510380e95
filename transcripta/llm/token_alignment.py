"""Align the tokens of two tokenizers over a corpus, and count which ids go together.

Two tokens are linked where their bytes end at the same place.  One of them is
then the end of the other, so the pairs of ids that can ever be linked follow
from the vocabularies and are few.  A minimal perfect hash numbers them, each
task counts links in a dense vector by these numbers, and the vectors are
added up as a tree.  A second pass aligns the kept tokens again and looks the
counts up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import MIX, mix, slices

#: How byte-level vocabularies split text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts that both tokenizers encode alike alone and in a text: each begins with a space that follows a character other
#: than white space, where no token of either goes on.
_PARTS = re.compile(r"(?:\A|(?<=\S)) \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?")
_HELD = 3 << 20  # characters of distinct parts that a task remembers
_FAN_IN = 32  # vectors that one task adds up
_COUNTS = "part bigint, counts binary"


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary; special tokens have none."""
    # Bytes that print as themselves keep their character; the others take those from 256 on, in order.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printed}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
    parsed = json.loads(definition)
    special = {t["id"] for t in parsed["added_tokens"]}
    tokens = [b""] * (1 + max(*parsed["model"]["vocab"].values(), *special, 0))
    for token, number in parsed["model"]["vocab"].items():
        if number not in special:
            tokens[number] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each id of a sentence-piece vocabulary; control pieces have none."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    out = []
    for number in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            out.append(bytes([int(piece[1:-1], 16)]))
        else:
            silent = pieces.is_control(number) or pieces.is_unknown(number)
            out.append(b"" if silent else piece.replace("▁", " ").encode())
    return out


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids (that of ``a`` in the high 32 bits) of which one token is the end of the other."""
    by_bytes: dict[bytes, list[int]] = {}
    for number, token in enumerate(b):
        by_bytes.setdefault(token, []).append(number)
    pairs = {(x << 32) + y for x, token in enumerate(a) for i in range(len(token)) for y in by_bytes.get(token[i:], ())}
    own = {token: number for number, token in enumerate(a) if token}
    pairs |= {(own[token[i:]] << 32) + y for y, token in enumerate(b) for i in range(len(token)) if token[i:] in own}
    return np.array(sorted(pairs), np.uint64)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix((keys + np.uint64(level)) * MIX) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys: keys alone in their slot get the next numbers, the rest another level."""
    levels, given = [], 0
    while len(keys):
        slots = _slots(keys, len(levels), 2 * len(keys))
        alone = np.bincount(slots, minlength=2 * len(keys)) == 1
        level = np.full(2 * len(keys), -1, np.int32)
        level[alone] = given + np.arange(alone.sum())
        given += int(alone.sum())
        levels.append(level)
        keys = keys[~alone[slots]]
    return levels


def hash_numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key, from 0; a key that was not hashed gets any number or -1."""
    out = np.full(len(keys), -1, np.int32)
    left = np.arange(len(keys))
    for number, level in enumerate(levels):
        found = level[_slots(keys[left], number, len(level))]
        out[left] = found
        left = left[found < 0]
    return out


def _tokenize(batches: Iterator[pa.RecordBatch], definition: str, model: bytes, kind: str) -> Iterator[pa.RecordBatch]:
    """Ids of both tokenizers for each text, or none where its tokens don't give its bytes back."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_tokens, b_tokens = byte_level_tokens(definition), piece_tokens(model)
    quick = tiktoken.Encoding("a", pat_str=_SPLIT, special_tokens={},
                              mergeable_ranks={token: number for number, token in enumerate(a_tokens) if token})
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True  # their strings in a text are ordinary text
    pieces = SentencePieceProcessor(model_proto=model)
    crossing = any(re.search(rb"\S ", token) for token in b_tokens)  # then texts have no parts
    known: dict[str, tuple[bytes, bytes] | None] = {}

    def a_ids(part: str) -> list[int]:
        try:
            return quick.encode_ordinary(part)
        except ValueError:  # very long runs of white space
            return whole.encode(part, add_special_tokens=False).ids

    def learn(parts: list[str]) -> None:
        for part, b in zip(parts, pieces.encode([part[1:] for part in parts], num_threads=1)):
            a, data = a_ids(part), part.encode()
            given_back = b"".join([a_tokens[i] for i in a]) == data == b"".join([b_tokens[i] for i in b])
            known[part] = (array(kind, a).tobytes(), array(kind, b).tobytes()) if given_back else None

    held = 0
    for batch in slices(batches, 1, 2 << 20):
        if held > _HELD:
            known.clear()
            held = 0
        texts = [[] if not text else not crossing and _PARTS.findall(" " + text) or [" " + text]
                 for text in batch.column(1).to_pylist()]
        new = list(set(chain.from_iterable(texts)) - known.keys())
        held += sum(map(len, new))
        learn(new)
        ids = [[known[part] for part in parts] for parts in texts]
        a, b = ([b"" if None in parts else b"".join([part[side] for part in parts]) for parts in ids] for side in (0, 1))
        yield pa.record_batch([batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc_id", "a", "b"])


class _Aligned:
    """Tokens of all texts of a batch end to end, and which of them end where one of the other tokenizer ends.

    Both tokenizers give every text's bytes whole, so texts end together too.
    """

    def __init__(self, batch: pa.RecordBatch, kind: str, a_lengths: np.ndarray, b_lengths: np.ndarray):
        a, b = (column.to_pylist() for column in batch.columns[1:3])
        width = np.dtype(kind).itemsize
        self.n_a, self.n_b = (np.fromiter(map(len, x), np.int64, len(x)) // width for x in (a, b))
        self.a, self.b = (np.frombuffer(b"".join(x), kind).astype(np.int64) for x in (a, b))
        a_ends, b_ends = np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b])
        ends = np.zeros(1 + int(a_ends[-1]) if len(a_ends) else 1, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 2
        self.a_linked, self.b_linked = ends[a_ends] == 3, ends[b_ends] == 3
        self.pairs = (self.a[self.a_linked].astype(np.uint64) << np.uint64(32)) + self.b[self.b_linked].astype(np.uint64)


def _numbers(pairs: np.ndarray, levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    numbers = hash_numbers(levels, pairs)
    if (keys[numbers] != pairs).any():
        raise ValueError("linked tokens of which neither is the end of the other")
    return numbers


def _count(batches: Iterator[pa.RecordBatch], align: tuple, levels: list[np.ndarray], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(keys), np.int64)
    for batch in slices(batches, 1, 4 << 20):
        total += np.bincount(_numbers(_Aligned(batch, *align).pairs, levels, keys), minlength=len(keys))
    yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()], pa.binary())],
                          names=["part", "counts"])


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in group["counts"])
    return pa.table({"part": group["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _tree_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all vectors, a few in each task."""
    last = vectors.agg(F.max("part")).first()[0]
    while last:
        last //= _FAN_IN
        vectors = (vectors.select(F.expr(f"part div {_FAN_IN}").alias("part"), "counts")
                   .groupBy("part").applyInArrow(_add, _COUNTS))
    return sum((np.frombuffer(row["counts"], np.int64) for row in vectors.collect()), np.zeros(size, np.int64))


def _look_up(batches: Iterator[pa.RecordBatch], align: tuple, levels: list[np.ndarray], keys: np.ndarray, counts: np.ndarray,
             best: np.ndarray) -> Iterator[pa.RecordBatch]:
    n_a, n_b = len(align[1]), len(align[2])
    # What is written for an id of either tokenizer: first inside a group, then at the end of its side of one.
    written = [b"%d%c" % (i, mark) for n, marks in ((n_a, b",|"), (n_b, b",;")) for i in range(n) for mark in marks]
    for batch in slices(batches, 1, 2 << 20):
        t = _Aligned(batch, *align)
        numbers = _numbers(t.pairs, levels, keys)
        a_stops, b_stops = np.flatnonzero(t.a_linked) + 1, np.flatnonzero(t.b_linked) + 1
        # Groups alternate: an A token stands behind the B tokens of earlier groups, a B token behind the A tokens of its own.
        order = np.empty(len(t.a) + len(t.b), np.int64)
        earlier = np.concatenate(([0], b_stops))[np.cumsum(t.a_linked) - t.a_linked]
        order[np.arange(len(t.a)) + earlier] = 2 * t.a + t.a_linked
        order[np.arange(len(t.b)) + a_stops[np.cumsum(t.b_linked) - t.b_linked]] = 2 * (n_a + t.b) + t.b_linked
        stops = np.cumsum(t.n_a + t.n_b).tolist()
        groups = [b"".join([written[i] for i in order[start:stop].tolist()])[:-1] for start, stop in zip([0, *stops], stops)]
        links = np.searchsorted(a_stops, np.concatenate(([0], np.cumsum(t.n_a))), "right")

        def sums(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[links]))

        yield pa.record_batch(
            [batch.column(0), pa.array(t.n_a), pa.array(t.n_b), pa.array(np.diff(links)), sums(best[numbers].astype(np.int64)),
             sums(counts[numbers]), pa.array(groups, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align each text's tokens of a byte-level tokenizer (A) and a sentence-piece one (B).

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    A encodes a space and the text, B the text, before which it puts a space
    itself; strings of special tokens are ordinary text.  Where tokens of both
    end at the same byte, they are linked and a group ends.

    Returned per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_links``
    (also the number of groups), ``n_best`` (links whose pair of ids is linked
    most often, over all documents, among the pairs of its B id, ties
    included), ``count_sum`` (how often the pairs of its links are linked, over
    all documents) and ``groups``: the ids of each group as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or not given back byte
    by byte by both tokenizers has no tokens.  Repeated rows count each.  A
    text is tokenised whole, so one task needs memory for the tokens of the
    longest.

    ``byte_level`` and ``pieces`` are the tokenizers' files (default:
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``).
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    a, b = byte_level_tokens(definition), piece_tokens(model)
    kind = "H" if max(len(a), len(b)) <= 1 << 16 else "I"
    align = (kind, *(np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (a, b)))
    pairs = linkable_pairs(a, b)
    levels = perfect_hash(pairs)
    keys = np.empty_like(pairs)
    keys[hash_numbers(levels, pairs)] = pairs

    context = docs.sparkSession.sparkContext
    scratch = Scratch(docs.sparkSession, "token-alignment")
    files, table = context.broadcast((definition, model)), context.broadcast((align, levels, keys))
    tokens = scratch.keep(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _tokenize(batches, *files.value, kind), "doc_id bigint, a binary, b binary"))
    counts = _tree_sum(scratch.keep(tokens.mapInArrow(lambda batches: _count(batches, *table.value), _COUNTS)), len(keys))
    of_b = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(len(b), np.int64)
    np.maximum.at(most, of_b, counts)
    looked_up = context.broadcast((counts, counts == most[of_b]))
    return tokens.mapInArrow(lambda batches: _look_up(batches, *table.value, *looked_up.value),
                             "doc_id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
