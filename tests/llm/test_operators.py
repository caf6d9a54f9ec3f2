"""The corpus operators on small tables made up for the tests, with nulls, empty texts, repeats and ties."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (boosting, decontaminate, graph, language, packing, quality, queries, repeats, scoring, simhash,
                        toxicity, urls, warc)
from quarry.llm.sample import sample_per_value

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# A made-up column name that the operators use inside must not disturb them.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, fingerprint string"


def prose(rng: random.Random, words: int, stock: str = "lorem") -> str:
    return " ".join(f"{stock}{rng.randrange(400)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    long, shared, copy = prose(rng, 6000), prose(rng, 60, "shared"), prose(rng, 80)
    texts = [None, "", " \n ", "one", "one two", long, copy, copy, copy + " end", prose(rng, 50) + " " + shared,
             shared + "\n" + prose(rng, 50), "Ünï cödé\x0bx", *(prose(rng, rng.randrange(20, 200)) for _ in range(20))]
    made = [(i, t, None if i % 7 == 3 else "en" if i % 2 else "fr", None, None, "k", "f") for i, t in enumerate(texts)]
    return [*made, made[6], (None, copy, "en", "s", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def labels(spark, rows):
    marks = [(r[0], r[0] % 2, int(r[0] % 3 == 0)) for r in rows if r[0] is not None]
    return spark.createDataFrame([*marks, (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")


def test_repeated_words_match_brute_force(docs, rows):
    words = {r[1] or "": (r[1] or "").encode().split() for r in rows}
    starts = Counter(b" ".join(w[i:i + 35]) for r in rows for w in [words[r[1] or ""]] for i in range(len(w) - 34))
    found = docs.select(repeats.text_key("text").alias("k"), "text").join(repeats.without_repeats(docs).withColumnRenamed("key", "k"), "k").collect()
    assert len(found) == len(rows)
    for row in found:
        w = words[row["text"] or ""]
        gone = {j for i in range(len(w) - 34) if starts[b" ".join(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert row["kept"].encode().split() == [x for i, x in enumerate(w) if i not in gone]
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))


def test_removal_keeps_rows_and_columns(docs, nothing, rows):
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns and out.count() == len(rows)
    assert out.where("text is null").count() == 1
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_match_brute_force(spark, docs, rows, nothing):
    found = simhash.near_duplicates(docs).collect()
    assert Counter(r["id"] for r in found) == Counter(r[0] for r in rows)
    prints = {r["id"]: r["fingerprint"] % 2**64 for r in found if r["id"] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r["id"]: r["component"] for r in found if r["id"] is not None} == group
    assert prints[0] == prints[1] == prints[2] == 0
    kept = simhash.keep_one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(group.values()))
    assert kept.columns == docs.columns and simhash.keep_one_per_group(nothing).count() == 0


def test_one_row_stays_per_group_when_ids_repeat_or_lack(spark):
    rng = random.Random(21)
    a, b, c = (prose(rng, 80) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (None, c), (None, c)], "doc_id long, text string")
    assert sorted(r["text"] for r in simhash.keep_one_per_group(docs).collect()) == sorted([a, b, c])


def test_anchors_bring_all_close_fingerprints_together():
    rng = np.random.default_rng(1)
    for _ in range(40):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        flips = rng.choice(64, rng.integers(0, 3), replace=False)
        b = a ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64)) if len(flips) else a
        row, anchor, home = simhash.anchors(np.array([a, b]), 2)
        assert home.sum() == 2
        assert anchor[home & (row == 0)][0] in anchor[row == 1] and anchor[home & (row == 1)][0] in anchor[row == 0]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(5, 40)] + [(7, 7), (50, 51), (51, 50)]
    found = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {1: 1} | {i: 1 for i in range(5, 40)} | {50: 50, 51: 50}


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs, nothing):
    rng = random.Random(9)
    passages = [prose(rng, 30, "quiz") for _ in range(12)]
    changed = [" ".join("other" if i % 9 == 4 else w for i, w in enumerate(p.upper().split())) for p in passages]
    texts = [prose(rng, 40) + ". " + p + ", " + prose(rng, 40) for p in changed]
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    tests = spark.createDataFrame([*enumerate(passages), (0, passages[0]), (98, None), (99, "too short")], "item_id long, text string")
    found = decontaminate.overlaps(mixed, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000 + i, i) for i in range(12)}
    assert {r["first_word"] for r in found} == {40}
    assert decontaminate.drop_contaminated(mixed, tests).count() == docs.count()
    assert decontaminate.overlaps(nothing, tests).count() == 0 == decontaminate.overlaps(mixed, tests.limit(0)).count()


def test_benchmark_masks_fit_between_any_replaced_words():
    for length in range(1, decontaminate.WINDOW + 1):
        replaced = length + -8 * length // 10
        for gone in itertools.combinations(range(length), replaced):
            text = "".join("0" if i in gone else "1" for i in range(length))
            assert any(all(text[at + i] == "1" for i, bit in enumerate(mask) if bit == "1")
                       for mask in decontaminate._masks(length) for at in range(length - len(mask) + 1)), (length, gone)


def test_short_and_unspaced_benchmark_passages_are_found(spark):
    # Made-up passages: one to seven words, thirty words, and clauses without spaces.
    long = [f"item{i}" for i in range(30)]
    tests = [(1, "zebra"), (2, "Blue, moon"), (4, "four words stand here"), (5, "now five words stand here"), (7, "a b c d e f g"),
             (8, "今天天气很好。我们去公园散步吧"), (9, "สวัสดีครับวันนี้อากาศดีมาก"), (30, " ".join(long)), (31, "..."), (32, None)]
    held = [(1, "one zebra ran"), (2, "a blue moon"), (3, "blue sky and moon"), (4, "four words stand here"), (5, "now five WORLDS stand here"),
            (6, "five stand"), (7, "x b c d e f g"), (8, "他说今天天气真好,我们去公园散步吧!"), (9, "xสวัสดีครับวันนี้อากาศดีมากx"),
            (30, " ".join("other" if i % 4 == 3 else w for i, w in enumerate(long))), (31, "..."), (32, None)]
    found = decontaminate.overlaps(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in (1, 2, 4, 5, 7, 8, 9, 30)}


def test_a_long_text_full_of_benchmark_passages_fits_in_memory(spark):
    passage = " ".join(f"word{i}" for i in range(16))
    docs = spark.createDataFrame([(1, " ".join([passage] * 2500)), (2, "漢字" * 20000 + passage)], "doc_id long, text string")
    found = decontaminate.overlaps(docs, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0, 1.0), (2, 7, 40000, 1.0)]


def test_words_are_the_same_however_a_text_is_cut(spark, monkeypatch):
    texts = spark.createDataFrame([("One twenty-second, ΟΔΟΣ 漢字kana 😀a😀 " + "x" * 50 + "  .",), ("...",), ("",), (None,)], "text string")
    whole = texts.select(decontaminate._words("text")).collect()
    assert [len(r[0]) for r in whole] == [9, 0, 0, 0]
    for chars in (1, 2, 7):
        monkeypatch.setattr(decontaminate, "PIECE_CHARS", chars)
        assert texts.select(decontaminate._words("text")).collect() == whole


def test_packing_holds_every_token_once(docs, rows, nothing):
    encoder = Tokenizer.from_file(TOKENIZER)
    found = packing.pack(docs, TOKENIZER, length=512, with_ids=True).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    taken, sequences = {}, {}
    for r in found:
        taken.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
    for doc_id, parts in taken.items():
        assert sum((parts[s] for s in sorted(parts)), []) == encoder.encode(texts[doc_id], add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.random.default_rng(4).integers(1, 100, 300)
    room, want = [100] * 300, {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        at = next(b for b in range(300) if room[b] >= lengths[i])
        want[i] = (at, 100 - room[at])
        room[at] -= lengths[i]
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    assert {i: (s, o) for i, (s, o) in enumerate(zip(sequence.tolist(), offset.tolist()))} == want


def test_trees_learn_and_keep_constraints():
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(4000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + rng.normal(0, 0.1, 4000) > 0.5).astype(float)
    forest = boosting.fit(x[:3000], y[:3000], [1, 0])
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert (np.diff(forest.margin(line)) >= -1e-9).all()


def test_quality_of_odd_texts(docs, labels, nothing, rows):
    found = quality.judge(docs, labels).collect()
    assert len(found) == len(rows)
    assert all(r["base_failed"] and not r["kept"] for r in found if r["doc_id"] in (0, 1, 2, 3))
    counts = quality.statistics(pa.array(["a b c a b c\n\na b\na b\n", "x #*é <y>", None]))
    assert {k: v.tolist() for k, v in counts.items() if k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} == {
        "n_words": [10, 3, 0], "word_chars": [10, 7, 0], "n_symbols": [0, 4, 0], "n_dup_lines": [1, 0, 0], "n_repeat_words": [8, 0, 0]}
    assert quality.judge(nothing, labels.limit(0)).count() == 0


def test_languages_are_told_apart_on_unseen_texts():
    rng = random.Random(6)
    stocks = {"de": ["der", "und", "nicht", "schön", "straße"], "fr": ["le", "et", "pas", "où", "être"], "en": ["the", "and", "not", "where", "being"]}
    made = [(k, " ".join(rng.choices(w, k=12))) for k, w in stocks.items() for _ in range(120)]
    rng.shuffle(made)
    model = language.fit(pa.array([t for _, t in made[:300]]), [k for k, _ in made[:300]])
    best, score, _ = model.scores(pa.array([t for _, t in made[300:]]))
    assert [model.languages[i] for i in best] == [k for k, _ in made[300:]] and score.min() > 0.5


def test_language_of_odd_texts(docs, nothing, rows):
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["lang_score"] == 0 for i in (0, 1, 2))
    assert language.keep_identified(docs).columns == docs.columns
    assert language.identify(nothing).count() == 0


def test_rare_languages_are_learned(spark):
    rng = random.Random(12)
    common = [(prose(rng, 30), "aa") for _ in range(3000)] + [("the same text", "aa")] * 500
    rare = [(prose(rng, 30, "щука"), "bb") for _ in range(2)]
    docs = spark.createDataFrame(common + rare, "text string, lang string")
    sample = sample_per_value(docs, "text", "lang", 100).collect()
    assert Counter(r["lang"] for r in sample) == {"aa": 98, "bb": 2} and len({r["text"] for r in sample}) == 100
    assert len(sample_per_value(docs, "text", "lang", 1).collect()) == 2
    assert language.train(docs, 100).languages == ["aa", "bb"]


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([("plain words", None), ("слово", None), ("12 34", None), ("", None), (None, None)], "text string, lang string")
    assert {r["text"] for r in language.keep_identified(docs).collect()} == {"plain words", "слово"}


def test_toxicity_reaches_unseen_misspellings():
    rng = random.Random(8)
    # Made-up insults: a fixed stem with varying endings.
    insult = lambda: f"grumbl{rng.choice('aeiou')}{rng.choice('xyzkw')}{rng.randrange(99)}"
    clean = [prose(rng, 150) for _ in range(200)]
    toxic = [prose(rng, 150) + " " + insult() + " " + prose(rng, 30) for _ in range(200)]
    model = toxicity.fit(pa.array(clean[:150] + toxic[:150]), np.repeat([0.0, 1.0], 150))
    assert (model.scores(pa.array(clean[150:])) < 0.5).all() and (model.scores(pa.array(toxic[150:])) > 0.5).all()
    assert np.isfinite(model.scores(pa.array(["", None, "a"]))).all()


def test_toxicity_of_odd_tables(docs, labels, nothing, rows):
    assert toxicity.score(docs, labels).where("score between 0 and 1").count() == len(rows)
    assert toxicity.score(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.score(nothing, labels).count() == 0


def test_base_scores_match_word_counts(docs, rows, nothing):
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), b"\n"] for r in rows}
    counts = Counter(t for r in rows for t in tokens[r[0]])
    total = sum(counts.values())
    found = scoring.score(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert scoring.score(nothing).count() == 0


def test_urls_go_by_the_longest_rule_or_the_models(spark):
    plain = [(i, f"https://shop{i}.com/page/{i}") for i in range(30)] + [(100 + i, f"http://x{i}.net/es/casino-{i}") for i in range(30)]
    odd = [(200, None), (201, ""), (202, "no scheme"), (203, "HTTP://WWW.Example.COM/en/a?b"), (204, "http://example.com/en/"),
           (205, "http://notexample.net/fr"), (206, "http://y.org/es/casino-7"), (207, "http://shop9.org/page/4"), (207, "http://shop9.org/page/4")]
    pages = spark.createDataFrame([(*r, "s") for r in plain + odd], "page_id long, url string, score string")
    found = {r["page_id"]: r for r in urls.judge(pages, queries.URL_RULES).collect()}
    assert [found[i]["rule"] for i in (3, 101, 203, 204, 205)] == ["com/", "net/es/", "www.example.com/en/", "example.com/en/", None]
    assert [found[i]["verdict"] for i in (3, 101, 203, 204, 206, 207)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert (found[203]["host"], found[203]["path"], found[202]["host"], found[200]["path"]) == ("www.example.com", "/en/a", "", "")
    assert urls.judge(pages, queries.URL_RULES).count() == len(plain + odd)
    assert urls.judge(pages.limit(0), queries.URL_RULES).count() == 0


def test_archives_return_what_was_written(spark):
    big = "é" * 800
    pages = [(1, "http://a/ü b\r\nX: y", big), (2, None, big), (3, "u", big), (4, "u", None), (5, "u", ""), (6, "u", "x" * 999), (7, "u", "x" * 999),
             (8, "u", "\r\n\r\nWARC/1.1\r\n" * 90)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    found = {r["page_id"]: r for r in warc.archive_pages(frame).collect()}
    assert {i: found[i]["refers_to"] for i in found} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[page]["record_type"] == "revisit" or bytes(found[page]["payload"]) == data
    assert warc.archive_pages(frame.limit(0)).count() == 0


def test_pipeline_on_odd_tables(spark, docs, tmp_path):
    docs.drop("key", "fingerprint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 20


def test_short_answers_drop_no_text_and_callers_columns_stay(spark):
    rng = random.Random(30)
    passage = prose(rng, 20, "exam")
    rows = [(1, prose(rng, 60) + " the end", "a", 7, "x"), (2, "so " + passage + " it went", "b", 8, "y"), (3, "the", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, ID_KEY int, url_key string")
    tests = spark.createDataFrame([(1, "the"), (2, passage), (3, None)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.drop_contaminated(docs, tests).collect())) == [rows[0], rows[2]]
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect())) == rows
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == rows
    judged = urls.judge(docs.withColumnRenamed("text", "url"), queries.URL_RULES)
    assert sorted(r["url_key"] or "" for r in judged.collect()) == ["", "x", "y"]


def test_long_texts_are_tokenized_in_parts(spark):
    rng = random.Random(31)
    text = "\t".join(prose(rng, 1000) for _ in range(150)) + " <|endoftext|> É" + "w" * 5000
    assert len(text) > 1 << 20
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    found = packing.pack(docs, TOKENIZER, with_ids=True).where("doc_id = 1").orderBy("start").collect()
    ids = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert sum((r["ids"] for r in found), []) == ids + [2]
