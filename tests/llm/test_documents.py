"""Operators on documents against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tunelake.llm import bpe, labelled, licences, line_rules, lm, near_dups, packing, quality, toxicity
from tunelake.llm import words as w
from tunelake.llm.shared import restore, squeeze

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row string, label int, block int"
WORDS = "the of and river stone walks under bright morning light while seven birds follow older paths home".split()


def made_up(n: int, seed: int = 0, length: int = 80) -> list[str]:
    pick = random.Random(seed)
    return ["\n".join(" ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(length // 4)) for _ in range(4))
            for _ in range(n)]


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """Columns beside id and text clash with names that operators use inside."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None, "x", 5, 7) for i, (t, s) in enumerate(zip(texts, sources, strict=True))],
                                 SCHEMA)


ODD = [None, "", " ", "\n\n", "one", "a  b\tc \n", "It's 7 o'clock!!", "日本語 éÉ ΣΑΣ",
       "<|endoftext|>x<|endoftext|>", "aaaaaaaaa", "x y　z", "word " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), bpe.Codec(path)
    pick = random.Random(1)
    texts = [x or "" for x in ODD] + made_up(20) + [
        "".join(pick.choice(["a", "B", " ", " ", "\n", "é", "é", "'s", "1", ".", "\t"]) for _ in range(15)) for _ in range(300)]
    found = [x for block in w.blocks(pa.array(texts), 5000) for x in own.encode(block)]
    for text, ids in zip(texts, found, strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        if own.lossless:
            assert own.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_round_trip_digests(spark):
    found = bpe.round_trip(documents(spark, ODD), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}


def measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_line_measures_and_boilerplate(spark):
    notice = "Subscribe to our letter for more of these stories every single week of the year"
    texts = [*[x for x in ODD if x is None or len(x) < 100], "a b c a b c\na b\n\na b #$", *made_up(60, 3)]
    texts += [f"{notice}\n{x}" for x in made_up(30, 4)]
    texts += [f"{notice}\n" + x[:120] for x in made_up(3, 5, 40)] + [made_up(1, 9)[0]] * 70
    found = {r.doc_id: r for r in line_rules.judge(documents(spark, texts), min_words=20, min_remaining=0.6).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][m] for m in line_rules.MEASURES) == measures(text or ""), text
        assert bool(found[i].removed) == (notice in (text or "")), text
        if text and notice not in text and len(text.split()) >= 80:
            assert found[i].kept  # seventy copies of a page don't make its lines boilerplate
    assert not any(found[i].kept for i, t in enumerate(texts) if t and notice in t and len(t.split()) < 36)
    clean = {r.doc_id: r.text for r in line_rules.clean(documents(spark, texts), min_words=20).collect()}
    assert clean and not any(notice in x for x in clean.values())
    assert all(x == texts[i].replace(notice + "\n", "") for i, x in clean.items())


def test_boilerplate_of_a_small_part_of_a_large_host(spark):
    notice = "Subscribe to our letter for more of these stories every single week of the year"
    texts = made_up(500, 15)
    texts = [f"{notice}\n{x}" if i < 30 else f"Read more\n{x}" if i < 200 else x for i, x in enumerate(texts)]
    found = {r.doc_id: r for r in line_rules.judge(documents(spark, texts)).collect()}
    assert [bool(found[i].removed) for i in range(500)] == [i < 30 for i in range(500)]


def test_documents_that_share_most_of_their_text_count_each(spark):
    passage = " ".join(made_up(1, 16, 80)[0].split())
    page = made_up(1, 17)[0]
    texts = [f"{passage}\n{x}" for x in made_up(24, 18, 40)] + [f"{page} edition{i}" for i in range(40)] + made_up(36, 19)
    found = {r.doc_id: r for r in line_rules.judge(documents(spark, texts)).collect()}
    assert [bool(found[i].removed) for i in range(100)] == [i < 24 for i in range(100)]
    assert [found[i].kept for i in range(100)] == [i >= 24 for i in range(100)]


def test_near_duplicates_against_all_pairs(spark):
    pick, texts = random.Random(2), [x for x in ODD if x is None or len(x) < 100]
    for base in made_up(6, 7):
        words = base.split()
        texts += [base, base.upper().lower()]
        for _ in range(12):  # copies with up to eight changed words
            copy = list(words)
            for _ in range(pick.randrange(9)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    parent = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if x == high else x for x in parent]
    found = {r.doc_id: r for r in near_dups.link(documents(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))}


def test_packing_keeps_every_id_and_capacity(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [x[:2 * i + 5] for i, x in enumerate(made_up(200, 8))]  # of many lengths, so that few gaps need remain
    cut = packing.pieces(documents(spark, texts), path, max_tokens=512)
    rows = packing.pack(cut.select("doc_id", "piece", "start", "length"), max_tokens=512).toPandas()
    assert set(rows.doc_id) == set(range(212)) and rows.length.between(1, 512).all()
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert bin_.offset.tolist() == [0, *bin_.length.cumsum()[:-1]] and bin_.length.sum() <= 512
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 512) * 1.1 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_holds_every_capacity(rule):
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    bins = packing.best_fit(lengths, 100, 3, 4000 + 100 ** 2 // 2, rule=rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own ** 2).sum() <= 9000 or len(own) == 1)


def test_licences(spark):
    texts = [None, "All rights reserved.", "x y\nLicensed under the Apache License, Version 2.0.", "nothing of the license here",
             "CC BY, cc by; general public\nLICENSE"]
    found = {r.doc_id: r for r in licences.scan(documents(spark, texts)).collect()}
    assert [found[i].labels for i in range(5)] == ["", "reserved", "apache-2.0", "", "cc-by,gpl"]
    assert (found[4].n_base, found[4].first_word, found[4].last_word) == (3, 0, 4)
    assert found[1].score == 1 and found[3].score == 0 and found[0].first_word is None


@pytest.mark.parametrize(("text", "labels"), [
    ("See the MIT License for details", "mit"), ("MIT License", "mit"), ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("# SPDX-License-Identifier: MPL-2.0", "mpl"), ("subject to the terms of the Mozilla Public License, v. 2.0", "mpl"),
    ("under the terms of the GNU Affero General Public License", "agpl,gpl"), ("GNU Lesser General Public License", "gpl,lgpl"),
    ("Licensed under CC BY-ND 4.0", "cc-by,cc-by-nd"), ("CC0 1.0 Universal", "cc0"), ("ISC License", "isc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("the license of this public software is free", "")])
def test_licences_told_apart_by_a_word(spark, text, labels):
    found = licences.scan(documents(spark, [text])).first()
    assert set(labels.split(",")) <= set(found.labels.split(",")) and (labels or not found.labels)
    assert not {"mpl", "agpl", "lgpl", "isc"} & (set(found.labels.split(",")) - set(labels.split(",")))


def test_suffix_automaton_finds_every_run():
    pick = random.Random(5)
    known = [[pick.randrange(4) for _ in range(30)] for _ in range(3)]
    automaton = licences.SuffixAutomaton(known)
    runs = {tuple(x[i:j]) for x in known for i in range(30) for j in range(i + 1, 31)}
    text = [pick.randrange(4) for _ in range(200)]
    ends = {}
    for end, length, places in automaton.matches(text):
        ends[end] = length
        for number, place in places.items():
            assert known[number][place - length:place] == text[end - length:end]
    longest = [max((n for n in range(31) if n <= end and (n == 0 or tuple(text[end - n:end]) in runs)), default=0)
               for end in range(len(text) + 1)]
    for end in range(1, len(text) + 1):  # where the next word doesn't lengthen the match, it is reported whole
        if longest[end] and (end == len(text) or longest[end + 1] != longest[end] + 1):
            assert ends[end] == longest[end]


def test_disguised_words_are_restored():
    spelling = toxicity.Spelling(dict(toxicity.spell_counts(Counter({"nasty": 50, "grumble": 40, "stone": 90, "light": 80}))))
    assert [toxicity.restore(x, spelling) for x in ("n4sty", "n.a.s.t.y", "naaasty", "grumbl3", "$tone")] == [
        "nasty", "nasty", "nasty", "grumble", "stone"]


def test_spaced_out_words_are_told_apart():
    # Made-up insults for the test, written with spaces between the letters.
    spelling = toxicity.Spelling(dict(toxicity.spell_counts(Counter(
        {"a": 90, "you": 80, "are": 80, "loser": 40, "nasty": 50, "grumble": 40, "stone": 90, "light": 80}))))
    texts = {"you are a l o s e r": {"a", "loser"}, "n a s t y l 0 s e r": {"nasty", "loser"},
             "n a s t y    l o s e r    stone": {"nasty", "loser"},
             " ".join("youarea" + "nastyloser" * 5): {"you", "are", "a", "nasty", "loser"}}
    restorer = toxicity.Restorer(spelling)
    for text, words in texts.items():
        _, found = restorer.pairs(toxicity.tokens(next(w.blocks(pa.array([text])))))
        assert set(toxicity._word_hashes(sorted(words)).tolist()) <= set(found.tolist()), text


def test_long_disguises_are_read(spark):
    """Made-up insults with a letter many times over, and inside a long link."""
    spelling = toxicity.Spelling(dict(toxicity.spell_counts(Counter({"nasty": 50, "loser": 40, "stone": 90, "light": 80}))))
    restorer = toxicity.Restorer(spelling)
    for text in ("l" + "o" * 45 + "ser", "l" + "o" * 20 + "ser", "https://stone.light/stone/light/stone-light/l0ser.html?stone=1"):
        _, found = restorer.pairs(toxicity.tokens(next(w.blocks(pa.array([text])))))
        assert toxicity._word_hashes(["loser"])[0] in found, text


def test_without_labels_every_document_is_scored(spark):
    docs, labels = documents(spark, [None, "", "some words"]), spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    for module in (quality, toxicity):
        assert [round(r.score, 6) for r in module.classify(docs, labels).collect()] == [0.5] * 3
        assert module.classify(docs.limit(0), labels).count() == 0


def test_labelled_texts_are_joined_once_for_all_readers(spark):
    docs = documents(spark, ["fine words", None, *made_up(18)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(15)] + [(99, 1), (None, 1)], "doc_id bigint, toxic int")
    found = labelled.every(docs, labels, "toxic")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = [(r.text, r.doc_id % 2) for r in docs.where("doc_id < 15").where(~labelled.fold("doc_id", 5)).collect()]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_classifiers_on_held_out_rows(spark):
    """A made-up insult marks toxic texts, sometimes disguised; doubled words mark bad quality."""
    pick, rows = random.Random(6), []
    for i, text in enumerate(made_up(500, 10, 40)):
        toxic, bad = pick.random() < 0.3, pick.random() < 0.4
        rows.append((i, " ".join(f"{x} {x}" for x in text.split()) if bad else text, int(toxic), int(not bad)))
        if toxic:
            rows[-1] = (i, rows[-1][1] + " " + pick.choice(["grumbler", "grumbler", "grumbler", "grumb1er"]), 1, rows[-1][3])
    docs = documents(spark, [r[1] for r in rows] + [None])
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id bigint, toxic int, quality int")
    for module, label, column in ((toxicity, "toxic", 2), (quality, "quality", 3)):
        found = module.classify(docs, labels).collect()
        held = [r for r in found if r.held_out and r.doc_id < 500]
        assert len(found) == 501 and len(held) > 50 and all(0 <= r.score <= 1 for r in found)
        assert sum(r.predicted == rows[r.doc_id][column] for r in held) >= 0.95 * len(held), label
    assert labelled.sample(docs, labels, "toxic", 50).count() == 50


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    docs = spark.range(26_000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text")
    labels = spark.range(26_000).selectExpr("id AS doc_id", "cast(id % 7 = 0 AS int) AS toxic")
    learn, read = toxicity.learn, []
    monkeypatch.setattr(toxicity, "learn", lambda rows: read.append(rows.count()) or learn(rows))
    found = toxicity.classify(docs, labels)
    assert read == [found.where("NOT held_out").count()] and read[0] > 20_000


def plain_model(tokens: list[list[bytes]]):
    """The log10 probability of a text's tokens by plain counting, an end being the byte 255."""
    words = Counter(x for t in tokens for x in t)
    runs = Counter(t[i:i + k] for t in map(tuple, tokens) for k in (2, 3) for i in range(len(t) - k + 1))
    total, letters = sum(words.values()), Counter()
    for word in words:
        spelled = b"\0\0" + word + b"\xff" if word != b"\xff" else b""
        letters.update(spelled[i:i + 3] for i in range(len(spelled) - 2))
    last, pair, after, context = Counter(), Counter(), Counter(), Counter()
    for x, n in letters.items():
        for counter, key in ((last, x[2]), (pair, x[1:]), (after, x[1]), (context, x[:2])):
            counter[key] += n

    def spell(word):
        spelled, p = b"\0\0" + word + b"\xff", 1.0
        for x in (spelled[i:i + 3] for i in range(len(spelled) - 2)):
            one = (last[x[2]] + 0.5) / (letters.total() + 128)
            p *= (letters[x] + 5 * (pair[x[1:]] + 5 * one) / (after[x[1]] + 5)) / (context[x[:2]] + 5)
        return p

    def score(text):
        found = 0.0
        for i, x in enumerate(text):
            p = (max(words[x] - 0.5, 0) + 0.5 * len(words) * spell(b"" if x == b"\xff" else x)) / total
            if i:
                p = (runs[tuple(text[i - 1:i + 1])] + lm.PRIOR[2] * p) / (words[text[i - 1]] + lm.PRIOR[2])
            if i > 1:
                p = (runs[tuple(text[i - 2:i + 1])] + lm.PRIOR[3] * p) / (runs[tuple(text[i - 2:i])] + lm.PRIOR[3])
            found += math.log10(p)
        return found

    return words, total, score


def test_adding_up_runs_needs_little_memory():
    names = [np.arange(k, 100_000, 5, dtype=np.uint64) for k in range(5)] * 2
    words = [x[:9] for x in names]
    asked = pa.table({"block": np.arange(10), "part": np.zeros(10, np.int64)} | {
        column: pa.chunked_array([pa.array([lm._planes(x, size) for x in numbers], pa.binary())]) for column, numbers, size in (
            ("words", words, lm.WORD_BYTES), ("n_words", words, lm.COUNT_BYTES),
            ("runs", names, lm.RUN_BYTES), ("n_runs", names, lm.COUNT_BYTES))})
    tracemalloc.start()
    try:
        found = lm._add_up(asked)
        assert tracemalloc.get_traced_memory()[1] < 65 * 200_000
    finally:
        tracemalloc.stop()
    for column, numbers in (("n_words", words), ("n_runs", names)):
        assert [lm._numbers(x, lm.COUNT_BYTES).tolist() for x in found[column].to_pylist()] == [(2 * x).tolist() for x in numbers]


@pytest.mark.parametrize("part_bytes", [lm.PART_BYTES, 4096])
def test_language_model(spark, monkeypatch, part_bytes):
    """Every column equals plain counting, with the model in one part and block or in many."""
    monkeypatch.setattr(lm, "PART_BYTES", part_bytes)
    monkeypatch.setattr(lm, "BLOCK_BYTES", 4 * part_bytes)
    texts = [*ODD, *made_up(150, 12), *made_up(2, 12)]
    tokens = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b"\xff"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count, total, score = plain_model([t for t, h in zip(tokens, held, strict=True) if not h])
    found = {r.doc_id: r for r in lm.evaluate(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[x] + 0.1) / (total + 0.1 * (len(count) + 1))) for x in t)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(x in count for x in t), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score == pytest.approx(score(t))


def test_model_without_a_corpus(spark):
    """With nothing to learn from, texts still get a finite score; so do words of any length."""
    texts = ["some words", "x" * 5000, None]
    for learns in (F.lit(False), F.lit(None).cast("boolean"), F.col("doc_id") == 0):
        found = lm.score(documents(spark, texts), learns).collect()
        assert len(found) == 3 and all(-1e6 < r.score < 0 for r in found)


def test_automaton_probabilities_sum_to_at_most_one():
    texts = pa.chunked_array([made_up(150, 12)])
    none = np.zeros(0, np.int64)
    model = lm.Model(0, 0, lm.Spelling.fit(none, none), 0)
    h, first = lm._tokens(texts)
    vocabulary, n = np.unique(h, return_counts=True)
    model.total, model.distinct = len(h), len(vocabulary)
    known, times = np.unique(model.runs(h, first, h)[0], return_counts=True)
    alone = model.root(n, np.full(len(vocabulary), -6.0))
    begin = h[h != lm.END]
    for at in range(300):  # after every state of one word or two, each word of the corpus in turn
        state = begin[at:at + 1 + at % 2]
        after = np.column_stack([np.tile(state, (len(vocabulary), 1)), vocabulary])
        first = np.arange(len(vocabulary) + 1) * after.shape[1]
        asked = np.unique(np.concatenate([model.names(after.ravel(), k) for k in (2, 3)]))
        place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        automaton = lm.Automaton(model, vocabulary, n, asked, np.where(known[place] == asked, times[place], 0))
        value = np.column_stack([np.full((len(vocabulary), len(state)), -3.0), alone])
        found = automaton.traverse(after.ravel(), first, value.ravel()).reshape(after.shape)[:, -1]
        assert 0.9 < (10 ** found).sum() <= 1.001


def test_rare_runs_of_a_large_corpus_are_known(spark):
    """A phrase that only two of many texts hold makes a third text with it more likely."""
    phrase = " ".join(f"{x}{i}" for i, x in enumerate(WORDS))
    shuffled = " ".join(sorted(phrase.split(), key=lambda x: x[::-1]))
    texts = [*made_up(3000, 14, 200), phrase, phrase, phrase, shuffled]
    rows = lm.score(documents(spark, texts), F.col("doc_id") < 3002).where("doc_id >= 3002").orderBy("doc_id").collect()
    assert rows[0].train_tokens > 600_000 and rows[0].score > rows[1].score + 10


def test_squeezed_texts_come_back(spark):
    rows = documents(spark, [*ODD, *made_up(5)]).select("text", "doc_id", "lang")
    assert restore(squeeze(rows)).collect() == rows.collect()


def test_empty_tables(spark):
    empty = documents(spark, []).where(F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (bpe.round_trip(empty, path), line_rules.judge(empty), near_dups.link(empty), licences.scan(empty),
                  packing.pack(packing.pieces(empty, path)), lm.evaluate(empty)):
        assert found.count() == 0


def test_runs_are_found_as_a_plain_search_finds_them():
    wanted = np.random.default_rng(0).integers(0, 500, 2000).astype(np.uint64)
    names = lm._distinct(wanted)
    assert names.tolist() == sorted(set(wanted.tolist())) and lm._distinct(wanted[:0]).tolist() == []
    assert names[lm._places(names, wanted)].tolist() == wanted.tolist()
