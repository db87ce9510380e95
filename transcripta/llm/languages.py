"""Tell a text's language with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from transcripta.functions.tasks import ship_package
from transcripta.llm.words import mix, slices, text_bytes

UNKNOWN = "und"
GRAM = 4  # bytes of an n-gram: word beginnings and ends are n-grams with a space
_SLOT_BITS = 20
_HASHES = 2
_OWN = ("lang_pred", "score")
#: White space, digits and punctuation of ASCII stand for a space.
_LETTERS = np.array([b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i % 64 of a slot in row i // 64 belongs to the filter of ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_hits: np.ndarray  # share of n-grams that a filter reports without holding them


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of each row's letters, end to end, and where each row starts."""
    space = pa.scalar(" ", pa.large_string())
    column = pc.utf8_lower(column.cast(pa.large_string())).fill_null("")
    data, offsets = text_bytes(pc.binary_join_element_wise(space, column, space, pa.scalar("", pa.large_string())))
    data = _LETTERS[data].astype(np.uint32)
    if len(data) < GRAM:  # two rows of spaces at most
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    grams = data[: 1 - GRAM].copy()
    for i in range(1, GRAM):
        grams = grams << np.uint32(8) | data[i : len(data) - GRAM + 1 + i]
    inside = np.ones(len(grams), bool)
    for cut in offsets[1:-1]:
        inside[max(0, cut - GRAM + 1) : cut] = False
    inside &= grams != np.uint32(0x20202020)
    before = np.concatenate(([0], np.cumsum(inside)))
    return grams[inside], before[np.minimum(offsets, len(grams))]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(grams.astype(np.uint64) + np.uint64(1))
    for i in range(_HASHES):
        yield (hashed >> np.uint64(i * _SLOT_BITS)).astype(np.int64) & ((1 << _SLOT_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) over the rows of a task."""
    for batch in slices(batches, 1, 1 << 20):
        grams, first = _grams(batch.column(1))
        langs = batch.column(0).dictionary_encode()
        code = np.repeat(langs.indices.to_numpy(), np.diff(first))
        keys, counts = np.unique(code.astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
        yield pa.record_batch([langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                               pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                              names=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, most_rows: int = 20_000, share: float = 0.25, least_count: int = 3) -> LanguageFilters:
    """Learn the filters from rows with ``doc_id``, ``text`` and ``lang`` (null ones are passed over).

    About ``most_rows`` rows of each language, chosen by a hash of ``doc_id``,
    are counted; all where there are fewer, so a rare language is learned
    however large the table is.  A language's filter holds the n-grams that it
    uses at least ``share`` as often as the language that uses them most, seen
    ``least_count`` times or more.
    """
    ship_package()
    labelled = labelled.where("lang is not null and text is not null")
    rows = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not rows:
        return LanguageFilters((), np.zeros((0, 1 << _SLOT_BITS), np.uint64), np.zeros(0))
    below = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, int(min(1.0, most_rows / n) * (1 << 30)))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < below[F.col("lang")])
    counts = (sample.select("lang", "text").mapInArrow(_count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)).toArrow()
    languages = tuple(sorted(pc.unique(counts["lang"]).to_pylist()))
    code = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    grams, at = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    used = counts["n"].to_numpy() / np.bincount(code, counts["n"].to_numpy(), len(languages))[code]
    most = np.zeros(len(grams))
    np.maximum.at(most, at, used)
    held = used >= share * most[at]
    slots = np.zeros((-(-len(languages) // 64), 1 << _SLOT_BITS), np.uint64)
    filled = np.zeros(len(languages))
    for i in range(len(languages)):
        own, bit = slots[i // 64], np.uint64(i % 64)
        for slot in _slots(grams[at[held & (code == i)]].astype(np.uint32)):
            own[slot] |= np.uint64(1) << bit
        filled[i] = np.mean(own >> bit & np.uint64(1))
    return LanguageFilters(languages, slots, filled**_HASHES)


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by its whole ``text`` alone.

    Every n-gram of the text is looked up once and yields the set of languages
    that use it.  A language's hits, less the expected false hits of its
    filter, are its points; the most points win, and ties go to the first in
    alphabetical order.  The score is the winner's share of the n-grams.  A
    text that is null or has no letter is ``und`` with score 0; so is every
    text if the model has no language.  Input columns named like the new ones
    are replaced.
    """
    ship_package()
    docs = docs.drop(*_OWN)
    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    names, slots, false_hits = model.languages, docs.sparkSession.sparkContext.broadcast(model.slots), model.false_hits

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, 1 << 20):
            grams, first = _grams(batch.column(at))
            places = list(_slots(grams))
            total = np.maximum(np.diff(first), 1)
            points = np.zeros((batch.num_rows, len(names)))
            for i in range(len(names)):
                if i % 64 == 0:
                    found = np.bitwise_and.reduce([slots.value[i // 64][slot] for slot in places])
                hits = np.concatenate(([0], np.cumsum(found >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)))
                rate = (hits[first[1:]] - hits[first[:-1]]) / total
                points[:, i] = np.clip((rate - false_hits[i]) / (1 - false_hits[i]), 0, 1)
            letters = pc.fill_null(pc.match_substring_regex(batch.column(at), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if names:
                best, score = np.array(names, object)[points.argmax(1)], np.where(letters, points.max(1), 0.0)
                best[~letters] = UNKNOWN
            else:
                best, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names, *_OWN])

    return docs.mapInArrow(judge, schema)
