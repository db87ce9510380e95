"""Find licence notices in texts through a positional index of the notices' words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from transcripta.functions.tasks import ship_package
from transcripta.llm.words import LOWER, WORD_BYTES, cut_words, hash_words, ragged, slices, text_bytes

#: Names that mark a licence wherever their words follow each other.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Template:
    """A notice: its words, and phrases of it without which a text does not hold it."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Opening sentences of common notices, with the phrases that tell them apart.
TEMPLATES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted", ("distribute this software for any purpose", "with or without fee is hereby granted")),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License "
             "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
             ("unless required by applicable law or agreed to in writing", "without warranties or conditions of any kind")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation",
             ("gnu general public license as published by the free software foundation",)),
    Template("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             ("gnu lesser general public license",)),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("subject to the terms of the mozilla public license",)),
    Template("cc-by-nc", "licensed under CC BY-NC", ("cc by nc",)),
    Template("cc-by-sa", "licensed under CC BY-SA", ("cc by sa",)),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

_OWN = ("n_words", "n_names", "first_word", "last_word", "name_labels", "labels", "score", "notices")


def _hashes(text: str) -> np.ndarray:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    return hash_words(data, *cut_words(data, np.array([0, len(data)]), WORD_BYTES)[:2])


def _row_words(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(batch.column(at))
    data = LOWER[data]
    begins, ends, first = cut_words(data, offsets, WORD_BYTES)
    return hash_words(data, begins, ends), first


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of the (sorted) vocabulary stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches, 0):
            words, first = _row_words(batch, 0)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words)
            rows = np.searchsorted(first, known, "right") - 1
            found += np.bincount(np.unique(rows * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(vocabulary))), pa.array(found)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(vocabulary), np.int64)
    for row in rows:
        out[row["word"]] = row["n"]
    return out


class LicenceIndex:
    """Postings (template, position) of every word of the templates."""

    def __init__(self, templates: tuple[Template, ...], vocabulary: np.ndarray, idf: np.ndarray):
        self.vocabulary, self.idf = vocabulary, idf
        self.labels, self.words, self.weights, self.phrases, self.leads, postings = [], [], [], [], [], []
        names = [Template(label, name, (name,)) for name, label in NAMES.items()]
        for number, template in enumerate([*names, *templates]):
            words = _hashes(template.text)
            code = np.searchsorted(vocabulary, words)
            self.labels.append(template.label)
            self.words.append(words)
            self.weights.append(idf[code] / idf[code].sum())
            self.phrases.append([_hashes(p) for p in template.phrases])
            self.leads.append(int(_starts(words, self.phrases[-1][0])[0]))
            postings += [(int(c), number, position) for position, c in enumerate(code)]
        postings.sort()
        self.names = len(names)
        self.low = np.searchsorted([p[0] for p in postings], np.arange(len(vocabulary) + 1))
        self.places = np.array([p[1:] for p in postings], np.int64)

    def _looked_up(self, held: np.ndarray) -> np.ndarray:
        """Which of the words that each text holds are looked up.

        For each template whose mandatory words a text holds, that is the
        rarest word of the first phrase: wherever the phrase stands, so does it.
        """
        out = np.zeros_like(held)
        for phrases in self.phrases:
            own = np.searchsorted(self.vocabulary, np.concatenate(phrases))
            lead = own[: len(phrases[0])]
            out[held[:, own].all(1), lead[np.argmax(self.idf[lead])]] = True
        return out

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, template, start among the row's words, share of the template's weight that stands in place)."""
        code = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[code] == words)
        code, row = code[at], np.searchsorted(first, at, "right") - 1
        held = np.zeros((len(first) - 1, len(self.vocabulary)), bool)
        held[row, code] = True
        used = self._looked_up(held)[row, code]
        at, code, row = at[used], code[used], row[used]
        counts = self.low[code + 1] - self.low[code]
        posting = ragged(self.low[code], counts)
        template, start = self.places[posting, 0], np.repeat(at, counts) - self.places[posting, 1]
        row = np.repeat(row, counts)
        for number, own in enumerate(self.words):
            lead, phrase = self.leads[number], self.phrases[number][0]
            here = template == number
            rows, starts = row[here], start[here]
            inside = (starts + lead >= first[rows]) & (starts + lead + len(phrase) <= first[rows + 1])
            rows, starts = rows[inside], starts[inside]
            for i, word in enumerate(phrase):
                same = words[starts + lead + i] == word
                rows, starts = rows[same], starts[same]
            for r, s in np.unique(np.stack([rows, starts], 1), axis=0).tolist():
                low, high = int(first[r]), int(first[r + 1])
                begin, stop = max(s, low), min(s + len(own), high)
                # The other phrases stand no further off than the notice is long.
                near = words[max(low, s - len(own)) : min(high, s + 2 * len(own))]
                if all(len(_starts(near, other)) for other in self.phrases[number][1:]):
                    same = words[begin:stop] == own[begin - s : stop - s]
                    score = 1.0 if number < self.names else float(self.weights[number][begin - s : stop - s][same].sum())
                    yield r, number, begin - low, score


def _starts(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase stands among the words."""
    starts = np.arange(max(0, len(words) - len(phrase) + 1))
    for i, word in enumerate(phrase):
        starts = starts[words[starts + i] == word]
    return starts


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add to every row the licence names and notices found in its whole ``text``.

    Words are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z in lower case; a null text has none.  How rare a word is, is
    counted over all texts.  A text's rarest words of the templates that it may
    hold are looked up, and each template's mandatory phrases are verified
    where these words place it.  A notice counts wherever all its phrases
    stand, whatever the other words are and whatever other texts hold.

    New columns (input columns of these names are replaced): ``n_words``;
    ``n_names``, places of a licence name, with the smallest and largest start
    among the text's words, ``first_word`` and ``last_word`` (else null);
    ``name_labels`` and ``labels``, with the notices' labels too, distinct and
    sorted; ``score``, the best match from 0 to 1; ``notices``, each place with
    its label, start word and score.  Repeated rows are scanned alike.
    """
    ship_package()
    docs = docs.drop(*_OWN)
    texts = [*NAMES, *(t.text for t in templates), *(p for t in templates for p in t.phrases)]
    vocabulary = np.unique(np.concatenate([_hashes(t) for t in texts]))
    counts = _frequencies(docs, vocabulary)
    index = LicenceIndex(templates, vocabulary, np.log1p((counts.max() + 1) / (counts + 0.5)))
    column = docs.columns.index("text")
    notice = StructType([StructField("label", StringType()), StructField("start", LongType()), StructField("score", DoubleType())])
    new = StructType([*(StructField(n, LongType()) for n in _OWN[:4]), *(StructField(n, ArrayType(StringType())) for n in _OWN[4:6]),
                      StructField("score", DoubleType()), StructField("notices", ArrayType(notice))])
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [
        pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            words, first = _row_words(batch, column)
            names, notices = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for row, template, start, score in index.find(words, first):
                notices[row].append({"label": index.labels[template], "start": start, "score": score})
                if template < index.names:
                    names[row].append((start, index.labels[template]))
            values = [np.diff(first).tolist(), [len(n) for n in names], [min(n)[0] if n else None for n in names],
                      [max(n)[0] if n else None for n in names], [sorted({x[1] for x in n}) for n in names],
                      [sorted({x["label"] for x in n}) for n in notices],
                      [min(1.0, max((x["score"] for x in n), default=0.0)) for n in notices],
                      [sorted(n, key=lambda x: (x["start"], x["label"])) for n in notices]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v, k) for v, k in zip(values, kinds))],
                                             names=[*batch.schema.names, *_OWN])

    return docs.mapInArrow(scan, StructType([*docs.schema.fields, *new.fields]))
