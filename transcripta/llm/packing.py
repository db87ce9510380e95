"""Pack tokenised documents into as few training sequences of one length as possible.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most ``capacity`` entries whatever the corpus.  A configuration is a
multiset of lengths that fits one sequence.  The linear program "cover all
lengths with the fewest configurations" is solved by multiplicative weights:
lengths covered less so far are worth more, and a knapsack over the capacity
finds the configurations worth most.  Its rounded solution fills most
sequences; best fit places the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import NOT_SPACE, cut_words, hash_words, ragged, slices, text_bytes

CAPACITY = 2048
_ROUNDS = 150
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"
#: Lower-case Latin letters, then ASCII punctuation other than the apostrophe: two words to the tokenizer.
_PLAIN = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of words, each distinct word tokenised once.

    For tokenizers that drop white space, so that a text's ids are those of
    its words in turn.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.known: dict[int, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _whole_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, text: str) -> list[int]:
        """Ids of a run of letters: the model alone, without splitting rules."""
        if not text.isascii():
            text = self.whole.pre_tokenizer.pre_tokenize_str(text)[0][0]
        return [token.id for token in self.whole.model.tokenize(text)]

    def _learn(self, words: list[bytes]) -> list[list[int]]:
        out, other = [], []
        for at, word in enumerate(words):
            text = word.decode()
            plain = _PLAIN.fullmatch(text.lower())
            if plain is None:
                other.append(at)
                out.append([])
                continue
            letters, marks = plain.groups()
            ids = self._plain_ids(letters)
            if marks:
                if marks not in self.parts:
                    self.parts[marks] = self._whole_ids([marks])[0]
                ids = ids + self.parts[marks]
            out.append(ids)
        for at, ids in zip(other, self._whole_ids([words[i].decode() for i in other])):
            out[at] = ids
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and how many each row has."""
        begins, ends, first = cut_words(data, offsets, NOT_SPACE)
        keys, example, word = np.unique(hash_words(data, begins, ends), return_index=True, return_inverse=True)
        at = np.fromiter((self.known.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(at < 0)
        if len(new):
            raw = data.tobytes()
            ids = self._learn([raw[a:b] for a, b in zip(begins[example[new]].tolist(), ends[example[new]].tolist())])
            at[new] = np.arange(len(new)) + len(self.counts)
            self.known.update(zip(keys[new].tolist(), at[new].tolist()))
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))])
        which = at[word]
        before = np.concatenate(([0], np.cumsum(self.counts[which])))
        return self.ids[ragged(self.starts[which], self.counts[which])], np.diff(before[first])


def _cut(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document's ids; ``nth`` counts the earlier pieces of equal length in the task."""
    tokenize = WordTokenizer(definition)
    seen = np.zeros(capacity + 1, np.int64)
    part = TaskContext.get().partitionId()
    for batch in slices(batches, 1, 2 << 20):
        ids, counts = tokenize(*text_bytes(batch.column(1)))
        rows = np.repeat(np.arange(len(counts)), counts)
        whole = np.full(len(ids) + len(counts), end_id, np.uint32)
        whole[np.arange(len(ids)) + rows] = ids
        lengths = counts + 1
        pieces = -(-lengths // capacity)
        row, piece = np.repeat(np.arange(len(counts)), pieces), ragged(np.zeros(len(counts), np.int64), pieces)
        start = piece * capacity
        length = np.minimum(lengths[row] - start, capacity)
        order = np.argsort(length, kind="stable")
        by_length, groups = length[order], np.searchsorted(length[order], length[order])
        nth = np.empty(len(length), np.int64)
        nth[order] = seen[by_length] + np.arange(len(length)) - groups
        seen += np.bincount(length, minlength=capacity + 1)
        bounds = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
        yield pa.record_batch(
            [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
             pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(whole)]),
             pa.array(np.full(len(length), part, np.int32)), pa.array(nth)],
            names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])


def _configurations(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """Configurations worth nearly most (rows) as uses of each length: for each length, the best one that holds it."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        n = int(np.searchsorted(lengths, room, "right"))
        values = worth[:n] + best[room - lengths[:n]]
        at = int(values.argmax())
        best[room], choice[room] = values[at], at
    value = worth + best[capacity - lengths]
    good = np.flatnonzero(value >= 0.9 * value.max())
    uses = np.zeros((len(good), len(lengths)), np.int32)
    uses[np.arange(len(good)), good] = 1
    room = capacity - lengths[good]
    while len(rows := np.flatnonzero(choice[room] >= 0)):
        added = choice[room[rows]]
        uses[rows, added] += 1
        room[rows] -= lengths[added]
    return uses


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each of them), using up the whole histogram of lengths."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return plan
    need = left[lengths].astype(float)
    covered, use = np.zeros(len(lengths)), {}
    for _ in range(_ROUNDS):
        worth = np.exp(covered.min() - covered) / need
        good = _configurations(lengths, worth, capacity)
        step = (need / np.maximum(good, 1e-9)).min(1)
        step /= max(1e-12, (step @ good / need).max())
        covered += step @ good / need
        for config, times in zip(good, step.tolist()):
            key = config.tobytes()
            use[key] = use.get(key, 0.0) + times
    scale = covered.mean()
    open_rooms: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for key, times in sorted(use.items(), key=lambda x: (-x[1], x[0])):
        config = np.frombuffer(key, np.int32)
        held = np.flatnonzero(config)
        times = min(int(times / scale), int((left[lengths[held]] // config[held]).min()))
        if times:
            left[lengths[held]] -= times * config[held]
            filled = tuple(np.repeat(lengths[held], config[held]).tolist())
            open_rooms.setdefault(capacity - sum(filled), []).append((times, filled))
    for length in np.flatnonzero(left)[::-1].tolist():  # best fit, longest first, equal ones together
        count = int(left[length])
        while count:
            room = min((r for r in open_rooms if r >= length), default=None)
            if room is None:
                each = min(count, capacity // length)
                times = count // each
                open_rooms.setdefault(capacity - each * length, []).append((times, (length,) * each))
                count -= times * each
                continue
            times, filled = open_rooms[room].pop()
            if times > count:
                open_rooms[room].append((times - count, filled))
                times = count
            if not open_rooms[room]:
                del open_rooms[room]
            open_rooms.setdefault(room - length, []).append((times, (*filled, length)))
            count -= times
    return plan + [group for groups in open_rooms.values() for group in groups]


def _slots(plan: list[tuple[int, tuple[int, ...]]], capacity: int) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: key (length and first rank), first sequence and offset, by key."""
    used, sequence, rows = [0] * (capacity + 1), 0, []
    for times, filled in plan:
        offset = 0
        for length in filled:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    length, rank, sequence, offset = np.array(rows, np.int64).reshape(-1, 4).T
    return (length << 48) + rank, rank, sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenise all documents and give every piece its place in a sequence of ``capacity`` tokens.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    A document's tokens are its text's ids and then ``end_id``; a null or empty
    text has ``end_id`` only.  Documents longer than ``capacity`` are cut into
    pieces of that length, the last one may be shorter; shorter ones stay
    whole.  Returned per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    from 0 without gaps.  Rows are packed as they come: repeated ones each get
    a place.

    ``tokenizer`` is the definition file of a tokenizer that drops white space
    (default: ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    scratch = Scratch(docs.sparkSession, "packing")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(definition)
    pieces = scratch.keep(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _cut(batches, shared.value, capacity, end_id), _PIECES))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = context.broadcast(_slots(plan_sequences(counts, capacity), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks, sequences, offsets = slots.value
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.record_batch([*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
                               "sequence_id bigint, offset bigint"))
