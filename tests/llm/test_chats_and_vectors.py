"""Chat formatting and near vectors on small rows made up for the tests."""

import pickle

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from transcripta.llm import near_vectors as near
from transcripta.llm import small_world
from transcripta.llm.chats import CONTROLS, LEARNED, escape, format_chats, parse, render, unescape
from transcripta.llm.near_vectors import near_vectors

TEXTS = st.lists(st.sampled_from([*CONTROLS, "\\", "<", "|", "[", "/", "s", ">", "\n", "%0A", "é"])).map("".join)


@given(TEXTS, TEXTS)
def test_any_text_is_read_back(role, text):
    formatted, mask = render([(role, text), (LEARNED, text)])
    assert parse(formatted) == [(role, text), (LEARNED, text)]
    assert unescape(formatted[mask[-1]["start"]:mask[-1]["stop"]]) == text
    assert not any(control in escape(text) for control in CONTROLS)


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame([
        (1, 0, "message", "q", "user", "hi"), (1, 1, "delta", "a", "assistant", "he"), (1, 2, "delta", "a", "assistant", "llo"),
        (1, 3, "edit", "q", "user", "hey"), (1, 4, "message", "b", "user", "void"), (1, 5, "regenerate", "a", "assistant", None),
        (1, 6, "delta", "a", "assistant", "new"), (2, None, "message", None, None, None),
    ], "conv_id int, seq int, kind string, message string, role string, text string")
    got = {r.conv_id: parse(r.formatted) for r in format_chats(events).collect()}
    assert got == {1: [("user", "hey"), ("assistant", "new")], 2: [("", "")]}
    assert format_chats(events.where("false")).collect() == []


def test_near_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.3]), (4, [0.8, 0.7]), (5, [0.0, 0.0]), (6, None), (7, [None, 1.0]),
            (8, [float("nan"), 1.0]), (9, [1.0]), (10, [-1.0, 0.0]), (11, [1.0, 0.0]), (11, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == {1: (3, 1), 2: (3, 1), 3: (4, 1), 4: (1, 1), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8), 9: (0, 9),
                   10: (0, 10), 11: (3, 1)}
    assert near_vectors(df.where("false")).collect() == []


class Forgetful:
    """A graph that finds its own vectors at any breadth, and what is near to others from 128 on."""

    def __init__(self, vectors):
        self.vectors = vectors.astype(np.float32)

    def search(self, queries, least, breadth):
        cosine = queries @ self.vectors.T
        return np.nonzero((cosine >= least) & ((breadth >= 128) | (cosine > 1 - 1e-6).any(1, keepdims=True)))


def test_breadth_suits_vectors_of_other_shards(monkeypatch):
    monkeypatch.setattr(near, "SmallWorld", Forgetful)
    vectors = np.random.default_rng(1).normal(size=(400, 32))  # no two of them are near each other
    shard = pa.table({"id": np.arange(400), "dims": pa.array([32] * 400, pa.int32()), "shard": np.zeros(400, np.int64),
                      "copies": np.ones(400, np.int64), "embedding": pa.array(list(vectors))})
    built = near._build(shard, shard.slice(0, 0), 0.9, 0.995)
    assert pickle.loads(built["graph"][0].as_py())[-1] == 128


def test_links_of_dense_groups_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 24))
    vectors = np.concatenate([centres[0] + 0.12 * draw.normal(size=(700, 24)),  # one large group of near copies
                              np.repeat(centres, 8, 0) + 0.25 * draw.normal(size=(320, 24)), draw.normal(size=(500, 24))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    want = linked.sum(1) - 1
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id int, embedding array<double>")
    got = np.array([r.n_links for r in sorted(near_vectors(df).collect())])
    assert want.max() > 600 and (got <= want).all() and got.sum() >= 0.99 * want.sum()


def test_points_that_no_other_links_to_are_found():
    """A beam of one finds a whole group, also the member to which all others dropped their links."""
    angle = np.linspace(0, 0.2, 20)
    vectors = np.stack([np.cos(angle), np.sin(angle)], 1)
    graph = small_world.SmallWorld(vectors)
    graph.layers[0][graph.layers[0] == 19] = small_world.NONE
    graph.starts = np.array([0])
    graph.first_back, graph.back = graph._back_links()
    _, found = graph.search(vectors[:1].astype(np.float32), 0.9, 1)
    assert sorted(found.tolist()) == list(range(20))
