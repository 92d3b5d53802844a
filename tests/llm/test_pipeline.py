"""The whole pipeline over small made-up tables."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        fields = "doc_id long, text string, lang string, source string, _hash string, `a.b` int, mix_epoch int, kept_id long, quality int"
        docs = [(i, text, None, source, "h", 1, 2, 3, 4) for i, text, source in rows]
        spark.createDataFrame(docs, fields).write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, int(i % 4 > 0)) for i, _, _ in rows]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_all_stages_take_odd_rows_and_columns(spark, tables):
    draw = random.Random(5)
    words = ["".join(draw.choice("aeinorst") for _ in range(5)) for _ in range(3000)]
    good = [" ".join(draw.choice(words) for _ in range(120)) for _ in range(90)]
    bad = [" ".join(draw.choice(["BUY", "NOW", "$$$", "###", *words[:60]]).upper() for _ in range(120)) for _ in range(30)]
    texts = [bad.pop() if i % 4 == 0 else good.pop() for i in range(120)]
    copy = texts[1] + " again"
    rows = [*((i, text, "big" if i % 3 else None) for i, text in enumerate(texts)), (1001, copy, "big"), (1002, None, "big"), (1005, "", None), (1006, "a b", "x")]
    pieces = corpus_pipeline.run(spark, tables(rows)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= set(range(120)) and 1 in kept
    assert len(kept & {i for i in range(120) if i % 4}) >= 85 and len(kept & set(range(0, 120, 4))) <= 3


def test_an_empty_table_stays_empty(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
