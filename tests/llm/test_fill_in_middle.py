"""Fill-in-the-middle texts against a plain version. All texts here are made up."""

import hashlib
import random
import re

import zstandard

from lendscope.llm.fill_in_middle import fill_in_middle, framed_texts, original_order, stream_digests

TEXTS = [
    None, "", "a", "é", "  ", "one two  three", "ab1cd é日本 x\n\ny", "x" * 3000, "w " * 3000, "has <S> inside", "<P>",
    "< P>", "日" * 500, *(" ".join(random.Random(k).choices(["un", "deux.", "3", "—", "Zoë"], k=k)) for k in range(1, 90)),
]
SCHEMA = "doc_id long, text string, form string, frames string"


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_for_any_frame_size(spark):
    rows = [(i, t, "f", "x") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for frame_bytes in (1, 7, 1 << 16):
        made = fill_in_middle(framed_texts(docs, frame_bytes))
        found = made.collect()
        assert len(found) == len(rows)
        for r in found:
            text = rows[r["doc_id"]][1]
            output = b"".join(zstandard.ZstdDecompressor().decompress(f) for f in r["output"]).decode()
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], output) == plain_version(r["doc_id"], text)
            assert b"".join(original_order(r["output"], r["form"])).decode() == (text or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in stream_digests(made).collect():
        text = rows[r["doc_id"]][1]
        assert r["output_sha256"] == hashlib.sha256(plain_version(r["doc_id"], text)[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_joined_frames_are_one_stream(spark):
    docs = spark.createDataFrame([(1, "many words here " * 40)], "doc_id long, text string")
    output = fill_in_middle(framed_texts(docs, 50), plain_percent=0).first()["output"]
    reader = zstandard.ZstdDecompressor().stream_reader(b"".join(output), read_across_frames=True)
    assert reader.read().startswith((b"<P>", b"<S>"))


def test_no_rows_and_no_id(spark):
    docs = spark.createDataFrame([(None, "a text"), (None, None)], "doc_id long, text string")
    assert stream_digests(fill_in_middle(framed_texts(docs))).count() == 2
    assert stream_digests(fill_in_middle(framed_texts(docs.limit(0)))).count() == 0
