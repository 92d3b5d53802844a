"""Operators on whole texts, over small rows that each test builds. All texts here are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm import language_id, license_scan, quality_classifier, quality_rules
from lendscope.llm.packing import cut_documents, fill_sequences
from lendscope.llm.tokens import BatchEncoder, default_vocabulary

ODD_TEXTS = [None, "", " ", "\n\n", "a", "naïve  café x 　y", "x " * 20_000, "日本語 の 文", "don't <|endoftext|> stop \n ", "\x85 \x1c z"]
SCHEMA = "doc_id long, text string, lang string, source string, start string, share string"


def documents(spark, texts, lang=None):
    """Rows with repeated texts and columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, None, "s", "h") for i, t in enumerate(texts)], SCHEMA)


def prose(words, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n))


def test_ids_equal_those_of_the_public_tokenizer():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = [t or "" for t in ODD_TEXTS]
    ids, ends = BatchEncoder(default_vocabulary()).encode(texts)
    begins = [0, *ends[:-1]]
    for text, a, b in zip(texts, begins, ends):
        assert ids[a:b].tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(spark):
    texts = ODD_TEXTS + [prose(["one", "two", "three", "fourteen"], n, n) for n in range(1, 1500, 60)]
    docs = documents(spark, texts)
    pieces = fill_sequences(cut_documents(docs, default_vocabulary()), share=40).toPandas()
    ids, ends = BatchEncoder(default_vocabulary()).encode([t or "" for t in texts])
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        begin = ends[doc - 1] if doc else 0
        assert b"".join(own["ids"]) == ids[begin : ends[doc]].astype("<u4").tobytes() + b"\0" * 4
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 1024
    assert fill_sequences(cut_documents(docs.limit(0), default_vocabulary())).count() == 0


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_count(spark):
    texts = ODD_TEXTS + ["a b c a b c\n#x | y\n#x | y\n \n ", prose("the old river ran past mills".split(), 90, 1)]
    rows = quality_rules.quality_verdicts(documents(spark, texts), default_vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = counted(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_text_unlike_its_language_is_rejected(spark):
    letters = random.Random(4)
    words = ["".join(letters.choice("aeinorst") for _ in range(5)) for _ in range(4000)]
    usual = [prose(words, 200, n) for n in range(40)]
    noise = "".join(chr(letters.randrange(0x4E00, 0x9000)) + " " for _ in range(200))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(documents(spark, [*usual, noise], "xx"), default_vocabulary()).collect()}
    assert all(kept[i] for i in range(40)) and not kept[40]


def test_classifier_separates_held_out_text(spark):
    good = [prose("the old river ran past many quiet mills and farms".split(), 60, n) + "." for n in range(150)]
    bad = [prose("BUY NOW!!! $$$ *** CHEAP ### %%%".split(), 60, n) for n in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(i, 0) for i in range(150, 180)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.quality_scores(docs, model).collect()}
    assert all(scores[i] >= 0.3 for i in range(100, 150)) and all(scores[i] < 0.3 for i in range(180, 210))
    odd = quality_classifier.quality_scores(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_classifier.fit_quality(docs, labels.limit(0)) is None


def test_classifier_learns_from_rare_positives(spark, monkeypatch):
    docs = documents(spark, [f"text number {i}" for i in range(2000)])
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality_classifier, "fit_non_negative", lambda *found: fitted.append(found))
    quality_classifier.fit_quality(docs, labels, sample=50)
    positive, mixture, prior = fitted[0]
    assert len(positive) == 30 and 20 < len(mixture) < 100 and prior == 0.5


def test_language_of_held_out_text(spark):
    words = {"en": "the and river with thing when they would".split(), "de": "der und nicht über straße wenn schön ich".split()}
    texts = [(i, prose(words[lang], 30, i), lang) for i, lang in enumerate(["en", "de"] * 20)]
    learned = language_id.fit_languages(spark.createDataFrame(texts[:30], "doc_id long, text string, lang string"))
    for _, text, lang in texts[30:]:
        assert learned.best(text)[0] == lang
    rows = language_id.predicted_languages(documents(spark, ODD_TEXTS), learned).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] < 4} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = spark.range(40_000).selectExpr("id as doc_id", "if(id % 10000 = 7, 'schön über', 'the river') as text", "if(id % 10000 = 7, concat('x', id), 'en') as lang")
    assert language_id.fit_languages(rows).names == ["en", "x10007", "x20007", "x30007", "x7"]


def test_licence_notices_with_changes_are_found(spark):
    mit = dict((len(t), t) for n, t in license_scan.TEMPLATES if n == "MIT")
    whole = mit[max(mit)]
    changed = "Intro words here. " + whole.replace("free of charge", "at no cost").replace("merge, ", "") + " Then code."
    texts = ODD_TEXTS + [changed, "This is a plain text about free software."]
    rows = license_scan.license_matches(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["license"]) for r in rows] == [(len(ODD_TEXTS), "MIT")]
    assert 0.9 < rows[0]["coverage"] < 1 and rows[0]["first_word"] == 3


def test_each_licence_is_told_from_its_relatives():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    notices = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the ISC License.": "ISC",
    }
    for text, name in notices.items():
        assert [m[0] for m in index.matches(f"Some words before. {text} And some after it.")] == [name]
    for name, text in license_scan.TEMPLATES:
        assert [m[0] for m in index.matches(f"Some words before. {text} And some after it.")] == [name], text[:80]


@pytest.mark.parametrize("count", [20, 200])
def test_whole_licences_are_named_once_however_they_were_changed(count):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    draw = random.Random(count)
    for name, text in license_scan.TEMPLATES:
        words = re.findall("[A-Za-z0-9]+", text)
        if len(words) < 150:
            continue
        at = len(words) // 3
        new = [draw.choice(["the", "of", "you", f"q{draw.randrange(900)}"]) for _ in range(count)]
        longer = index.matches(" ".join(["Intro", *words[:at], *new, *words[at:], "End"]))
        assert [(m[0], m[3]) for m in longer] == [(name, 1)] and longer[0][2] >= 0.99 * len(words)
        if len(words) > 4 * count:
            for changed in (words[:at] + words[at + count :], words[:at] + words[at + count :] + words[at : at + count]):
                assert [m[0] for m in index.matches(" ".join(changed))] == [name]


def test_alignment_equals_a_plain_table():
    draw = np.random.default_rng(3)
    for _ in range(60):
        a, b = (draw.integers(1, 5, draw.integers(1, 8)).astype(np.uint64) for _ in range(2))
        table = {(i, j): (-i - j, 0) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                same = int(a[i - 1] == b[j - 1])
                steps = [(*table[i - 1, j - 1], 2 * same - 1, same), (*table[i - 1, j], -1, 0), (*table[i, j - 1], -1, 0)]
                table[i, j] = max((score + s, matched + m) for score, matched, s, m in steps)
        assert license_scan.aligned(a, b, whole=True)[0] == table[len(a), len(b)][1]
        assert license_scan.aligned(a, b, whole=False)[0] == max(table.values())[1]


def test_scripts_count_every_letter():
    assert quality_rules.script_of("abc " * 80 + "д" * 241) == "CYRILLIC"
    assert quality_rules.script_of("д" * 300 + " x" * 299) == "CYRILLIC"
    assert [quality_rules.script_of(t) for t in ("", "12 ?!", "aд")] == ["NONE", "NONE", "CYRILLIC"]


def test_letter_profiles_equal_a_sum_over_runs(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 7)
    first, second, third = language_id._letter_vectors()
    text = " the old mill über the river "
    want = sum(first[ord(a)].astype(int) * second[ord(b)] * third[ord(c)] for a, b, c in zip(text, text[1:], text[2:]))
    assert (language_id.profile("The old, MILL über the river!") == want).all()


@pytest.mark.parametrize("tokens", [1, 700, 1023])
def test_cut_plan_covers_the_rest(tokens):
    from lendscope.llm.packing import cut_plan

    assert sum(length for length, _ in cut_plan(1024, 8)[tokens]) == tokens
