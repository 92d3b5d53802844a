"""Repeated passages against a plain search. All texts here are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from lendscope.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, start string, prefix string"


def plain_search(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    times = Counter(r for own in runs for r in own)
    out = {}
    for k, (own, found) in enumerate(zip(words, runs)):
        covered = {i + j for i, r in enumerate(found) if times[r] > 1 for j in range(window)}
        kept = " ".join(w for i, w in enumerate(own) if i not in covered)
        out[k] = (len(own), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    return out


def corpus(seed):
    draw = random.Random(seed)
    prose = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    shared, short, line = prose(60), prose(34), prose(35)
    texts = [" ".join(prose(draw.randrange(120))) for _ in range(40)]
    texts += [" ".join(prose(draw.randrange(30)) + shared + prose(9)) for _ in range(12)]
    texts += [" ".join(prose(8) + short + prose(8)) for _ in range(4)] + ["\n ".join(prose(3) + line), "\t".join(line + prose(2))]
    texts += ["same text " * 30] * 5 + ["a b " * 40, "a " * 35, "a " * 36, "one copy", "one copy", None, "", " \n", None]
    near = prose(200)
    for k in range(10):
        texts.append(" ".join(near[:k * 19] + ["changed"] + near[k * 19 :]))
    whole = prose(50)
    return texts + [" ".join(whole), "  ".join(whole), " ".join(whole), "é\x85x " * 40]


def test_equals_a_plain_search_whatever_the_size_of_trees(spark):
    texts = corpus(3)
    docs = spark.createDataFrame([(i, t, "s", "p") for i, t in enumerate(texts)], SCHEMA)
    for window, room in ((35, 100_000), (35, 4), (5, 50)):
        found = rp.without_repeated_passages(docs, window=window, room=room).collect()
        assert len(found) == len(texts)
        assert {r[0]: tuple(r[1:]) for r in found} == plain_search(texts, window)


def test_passages_are_maximal(spark):
    passage = [f"p{i}" for i in range(50)]
    docs = spark.createDataFrame([(1, " ".join(["x", *passage, "y"])), (2, " ".join([*passage, "z"]))], "doc_id long, text string")
    found = {r["kept"]: r["passages"] for r in rp.repeated_passages(docs).collect()}
    assert found == {"x y": [[1, 51]], "z": [[0, 50]]}


def test_leaves_below_deep_nodes():
    symbols = np.array([[1, 2], [3, 1], [1, 2], [1, 3], [3, 1], [3, 1], [0, 0]])
    assert rp.deep_leaves(symbols).tolist() == [True, True, True, False, True, True, False]
    assert rp.deep_leaves(symbols[:0]).tolist() == []


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert rp.without_repeated_passages(docs).count() == 0
