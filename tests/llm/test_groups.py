"""Operators that link or mix rows, against plain comparisons of all pairs. All texts here are made up."""

import random

import numpy as np
import pytest

from corpus_pipeline import mix_sources
from lendscope.llm import embedding_index
from lendscope.llm import near_duplicates as near_duplicates_module
from lendscope.llm.components import component_labels
from lendscope.llm.conversations import quotation_threads
from lendscope.llm.embedding_index import near_vectors
from lendscope.llm.mixing import mixed_documents, source_weights
from lendscope.llm.near_duplicates import near_duplicates


def smallest_reachable(nodes, linked):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    got = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    known = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({n for p in known for n in p}, known)
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("members, shingles", [(20_000, 1_000_000), (3, 200)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, members, shingles):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", shingles)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " ", "a", "A", "a b c", "A  b\nc", "É x"]
    for size in (12, 60, 400):
        base = [draw.choice(words) for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 8, 10):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(size)] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]

    def shingle_set(text):
        own = [w.lower() if w.isascii() else w for w in (text or "").split()]
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())

    sets = [shingle_set(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, n int")
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))
    }
    assert near_duplicates(docs.limit(0)).count() == 0


def test_short_texts_with_a_word_more_are_linked(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(200) for n in (7, 8)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(400)}


def test_rows_that_repeat_an_id_share_its_component(spark):
    texts = ["a b c d e f g", "h i j k l m n", "o p q r s t u"]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[0]), (3, texts[1]), (3, None), (4, texts[2]), (4, texts[2])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (2, 1), (3, 1), (3, 1), (3, 1), (4, 4), (4, 4)]


def test_near_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(12, 64))
    vectors = [c + random_.normal(size=64) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3, 0.35)]
    rows = [(i, v.tolist(), i % 2 if i < 60 else 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] + [1.0] * 63]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    units = {i: np.asarray(v) / np.linalg.norm(v) for i, v in enumerate(vectors)}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a in units for b in range(a) if label[a] == label[b] and units[a] @ units[b] >= 0.93]
    want = smallest_reachable([r[0] for r in rows], linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (1500, 3):
        got = near_vectors(frame, block=block).collect()
        assert {r["vec_id"]: r["component_id"] for r in got} == want
        assert sum(r["n_links"] for r in got) == 2 * len(linked)


def test_copies_of_a_vector_are_linked_with_each_other_and_its_neighbours(spark):
    random_ = np.random.default_rng(4)
    one, other = random_.normal(size=(2, 32))
    rows = [(i, one.tolist(), "x") for i in range(50)] + [(90, (one + other * 0.1).tolist(), "x"), (91, one.tolist(), "y"), (92, other.tolist(), "x")]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    want = {**dict.fromkeys(range(50), (50, 0)), 90: (50, 0), 91: (0, 91), 92: (0, 92)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


@pytest.mark.parametrize("dimensions", [8, 64])
def test_larger_tables_need_no_more_comparisons_and_lose_no_links(dimensions):
    """Pairs at the threshold, with the pivots of a table of a thousand and of a million vectors."""
    random_ = np.random.default_rng(6)
    a, b = random_.normal(size=(2, 4000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    for size in (1000, 1_000_000):
        points = embedding_index.pivots(dimensions, embedding_index.pivot_count(size, dimensions))
        near = [np.argsort(-(x @ points), axis=1)[:, : embedding_index.NEAREST] for x in (a, b)]
        shared = lambda x, y: (x[:, :, None] == y[:, None, :]).sum((1, 2))
        assert (shared(*near) >= 2).mean() >= 0.99
        if dimensions == 64:
            met = sum((n := shared(near[0], np.roll(near[0], k, axis=0))) @ (n - 1) / 2 for k in range(1, 40)) / 39 / len(a)
            assert met * size <= 3 * embedding_index.CANDIDATES


def test_mixture_meets_budgets_and_repeats(spark):
    sizes = {"big": 600, "mid": 200, "small": 50, None: 20}
    rows = [(i, "word " * (1 + i % 7), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = {s: sum(1 + i % 7 for i, _, x in rows if x == s) for s in sizes}
    got = mixed_documents(docs, budget_share=1.0, max_epochs=3.0).collect()
    read = {s: sum(1 + r["doc_id"] % 7 for r in got if r["source"] == s) for s in sizes}
    assert max(r["mix_epoch"] for r in got) <= 2
    assert read["big"] < tokens["big"] and read["small"] > tokens["small"]
    assert 0.97 * sum(tokens.values()) <= sum(read.values()) <= sum(tokens.values())
    once = mixed_documents(docs, budget_share=0.5, max_epochs=1.0).collect()
    assert len({r["doc_id"] for r in once}) == len(once)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_the_pipeline_mixes_without_losing_documents(spark):
    sources = ["big"] * 300 + ["mid"] * 40 + ["long"] + [f"site{i}" for i in range(20)]
    rows = [(i, "word " * (900 if source == "long" else 1 + i % 7), source) for i, source in enumerate(sources)]
    got = [r["doc_id"] for r in mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()]
    assert set(got) == set(range(len(rows)))
    assert got.count(0) == 1 and 2 <= got.count(len(rows) - 1) <= 4


def test_weights_meet_a_target_entropy(spark):
    tokens = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    weights = np.array([r["weight"] for r in source_weights(tokens, target_entropy=1.2).collect()])
    assert abs(-(weights * np.log2(weights)).sum() - 1.2) < 1e-3


def test_quotes_become_replies(spark):
    rows = [
        (1, 1, "Shall we meet on Monday?\nThe room is free."),
        (2, 2, "> Shall we meet on Monday?\nYes, gladly."),
        (3, 3, ">> shall we  meet on Monday?\n> Yes, gladly.\nThen at noon."),
        (4, 4, "> Nobody ever wrote this.\nHello"),
        (5, 5, None),
        (6, 6, ">"),
        (None, 7, "lost"),
    ]
    got = {r["message_id"]: r for r in quotation_threads(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert {i: (r["conversation_id"], r["reply_to"], r["depth"]) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (6, None, 0),
    }
    assert got[3]["text"] == "Then at noon."


def test_quotes_are_found_when_wrapped_anew_or_written_twice(spark):
    rows = [
        (1, 1, "The old mill by the river will be opened again\nto all visitors in the first week of May."),
        (2, 2, "> The old mill by the river will be\n> opened again to all visitors in the first\n> week of May.\nGood news."),
        (3, 3, "Is the library open today?"),
        (4, 4, "Is the harbour open today?"),
        (5, 5, "> Is the library open today?\nYes, until six."),
        (6, 6, "> Is the harbour open today?\nYes, until six."),
        (7, 7, ">> Is the harbour open today?\n> Yes, until six.\nThank you."),
    ]
    got = quotation_threads(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in got} == {1: None, 2: 1, 3: None, 4: None, 5: 3, 6: 4, 7: 6}


def test_undated_messages_change_no_link(spark):
    rows = [(1, 1, "Shall we meet on Monday?"), (2, 2, "> Shall we meet on Monday?\nYes."), (3, None, "Shall we meet on Monday?"), (2, 2, "> Shall we meet on Monday?\nYes.")]
    got = quotation_threads(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r["message_id"]: (r["reply_to"], r["text"]) for r in got} == {
        1: (None, "Shall we meet on Monday?"), 2: (1, "Yes."), 3: (None, "Shall we meet on Monday?"),
    }
    assert len(got) == 3


def test_long_quotes_are_linked_however_they_are_wrapped(spark):
    """Made-up messages, each quoting a stretch of an earlier one in lines of another length."""
    draw = random.Random(8)
    texts = [[f"w{draw.randrange(900)}" for _ in range(60)] for _ in range(30)]
    lines = lambda words, width, mark: "\n".join(mark + " ".join(words[i : i + width]) for i in range(0, len(words), width))
    rows, expected = [], {}
    for i, own in enumerate(texts):
        of = draw.randrange(i) if i else None
        quote = lines(texts[of][(k := draw.randrange(40)) : k + 20], draw.randrange(3, 12), "> ") + "\n" if i else ""
        rows.append((i, i, quote + lines(own, 9, "")))
        expected[i] = of
    got = quotation_threads(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in got} == expected
