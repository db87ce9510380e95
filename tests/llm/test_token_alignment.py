"""Aligned tokens against a plain-Python version on texts made up for the test."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transcripta.llm.token_alignment import align_tokens, byte_level_tokens, hash_numbers, perfect_hash, piece_tokens

ROWS = [
    (1, None), (2, ""), (3, " " * 300_000), (4, "<|endoftext|> </s> <unk> [INST]"), (5, "ﬁ ½ x²"), (6, "a\0b"), (7, "word " * 50_000),
    (8, "日本語 😀, naïve Ωμέγα"), (9, "The cat's hat isn't\tthere.\n\n  It was!"), (9, "The cat's hat isn't\tthere.\n\n  It was!"),
    (10, "  two spaces  "), (None, "the cat sat on the hat"),
] + [(20 + i, f"the {'very ' * (i % 7)}unbelievable cat number {i * 7919}") for i in range(80)]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 50_000)).astype(np.uint64)
    levels = perfect_hash(keys)
    assert sorted(hash_numbers(levels, keys).tolist()) == list(range(len(keys)))
    assert perfect_hash(keys[:0]) == []


def literal_alignment(rows, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        a_bytes, b_bytes = byte_level_tokens(a.read()), piece_tokens(b.read())
    found, counts = [], Counter()
    for doc, text in rows:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if any(b"".join(token[i] for i in ids) != f" {text}".encode() for token, ids in ((a_bytes, a), (b_bytes, b))):
            a = b = []
        ends = []
        for token, ids in ((a_bytes, a), (b_bytes, b)):
            at, own = 0, {}
            for place, i in enumerate(ids):
                at += len(token[i])
                own[at] = place
            ends.append(own)
        groups, links, a_at, b_at = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            a_to, b_to = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[a_at:a_to])) + "|" + ",".join(map(str, b[b_at:b_to])))
            links.append((a[a_to - 1], b[b_to - 1]))
            a_at, b_at = a_to, b_to
        counts.update(links)
        found.append((doc, len(a), len(b), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(doc, n_a, n_b, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for doc, n_a, n_b, links, groups in found]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizers' files")
def test_alignment(spark):
    # More partitions than one task adds up at once; extra columns with names that the operator uses itself.
    docs = spark.createDataFrame(ROWS, "doc_id int, text string").repartition(40).withColumn("a", F.lit(1)).withColumn("groups", F.lit(2))
    got = [tuple(r) for r in align_tokens(docs).collect()]
    want = literal_alignment(ROWS, os.environ["TOKENIZER_DIR"])
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [r[1] > 0 for r in want[:12]] == [False, False, True, True, True, True, True, True, True, True, True, True]
    assert align_tokens(docs.where("false")).collect() == []
