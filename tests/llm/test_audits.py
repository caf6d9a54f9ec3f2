"""Licence search, source divergence and whitening against plain versions on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import divergence, licenses, queries, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def licensed() -> list[tuple]:
    rng = random.Random(4)
    filler = lambda n: " ".join(f"w{rng.randrange(90)}" for _ in range(n))
    notice = licenses.NOTICES[0][1]
    texts = [None, "", " .,; ", "Released under the MIT License.", "cc BY-NC cc by nc", "under the mit license under the mit license",
             "Under the mit licenses", "é under the Apache License, Version 2.0", "Kelvin under the MIT\nlicense", filler(900),
             filler(700) + "\n" + notice + ".\n" + filler(300), filler(40) + notice.replace("charge", "cost").replace("\n", " "),
             " ".join(notice.split()[:14]), "This work is licensed under the GNU General Public License, version 3.",
             "general work this public licensed is the under", (filler(5) + " apache license version 2 ") * 200]
    return [(i, t, "x", 7) for i, t in enumerate(texts)] + [(3, "Released under the MIT License.", "x", 7), (None, notice, None, None)]


def test_license_phrases_and_notices_match_plain_search(spark, licensed):
    docs = spark.createDataFrame(licensed, "doc_id long, text string, key string, notices int")
    found = licenses.find_licenses(docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in licensed)
    texts = {r[0]: r[1] for r in licensed}
    table = licenses._notice_table(licenses.NOTICES, 0.9)
    stride = 2 * max(len(n["words"]) for n in table)
    for r in found:
        words = words_of(texts[r["doc_id"]])
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_phrases"], r["phrase_labels"]) == (len(words), len(places), sorted({x for _, x in places})), r
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        best = {}
        for start in range(0, max(1, len(words) - stride), stride):
            block = set(words[start:start + 2 * stride])
            for n in table:
                share = len(block & set(n["words"])) / len(n["words"])
                if len(block & set(n["words"])) >= n["least"]:
                    best[n["label"]] = max(best.get(n["label"], (0, 0)), (share, -start))
        assert {(n["label"], n["share"], -n["start"]) for n in r["notices"]} == {(k, *v) for k, v in best.items()}
    labels = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in found}
    assert labels[10] == labels[11] == labels[None] == ["mit"] and labels[13] == ["gnu"] and not labels[9] and not labels[14]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    count, held, total = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(SMALL))
        count[lang, source].update(terms)
        held[lang].update(set(terms))
        total[lang].update(terms)
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        whole, own = share(total[lang]), {s: share(c) for (k, s), c in count.items() if k == lang}
        for s, p in own.items():
            parts = {"pair": {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in own.items() if o != s},
                     "term": {t: p[t] - whole[t] for t in kept if count[lang, s][t] and p[t] > whole[t]}}
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, i + 1) for i, (item, v) in enumerate(ranked[:top if part == "term" else None])}
    return out


@pytest.mark.parametrize("blocks", [256, 2])
def test_divergence_matches_plain_arithmetic(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", blocks)
    monkeypatch.setattr(divergence, "SLICE_ROWS", 100 * blocks)
    rng = random.Random(5)
    vocabulary = ["É", "é", "zoo", "Ünï", "𐐀", "￮", *(chr(97 + i // 26) + chr(97 + i % 26) for i in range(150))]
    text = lambda: " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=60)).title()
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None, "hot", "hot", "hot"])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("1 2 3", "en", "digits"), ("only here", "xx", "one"), ("", None, None), rows[0], ("a b. " * 9000, "de", "a")]
    frame = spark.createDataFrame([(*r, "t") for r in rows], "text string, lang string, source string, term string")
    found = divergence.audit(frame, min_docs=5, top=7).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain_audit(rows, 5, 7)
    assert divergence.audit(frame.limit(0)).count() == 0


def test_skyband_keeps_all_that_fewer_than_k_beat():
    rng = np.random.default_rng(1)
    more, less = rng.integers(0, 30, 900), rng.integers(0, 30, 900)
    want = [i for i in range(900) if ((more[:i] >= more[i]) & (less[:i] <= less[i])).sum() < 4]
    assert divergence.skyband(more, less, 4).tolist() == want


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    for low, high in ((-3, 4), (0, 1), (-2**31, 2**31)):
        x = rng.integers(low, high, (130, 5))
        assert (whitening.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_match_direct_computation(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 19, [float("nan")] * 20, [None] + [0.0] * 19, [float("inf")] + [0.0] * 19]
    rows = [(i, v, 1) for i, v in enumerate(made + made[:90] + [made[0]] * 50 + odd)] + [(0, made[0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(frame, "vec_id", "embedding", 16).collect()
    x = np.floor(64 * np.array(made, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 16 * (300 + 90 + 50 + 1)
    for r in found:
        i, k = r["vec_id"], r["component"]
        own = x[i if i < 300 else i - 300 if i < 390 else 0]
        want = (own - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert (r["n"], r["deviation"]) == (n, sum(int(n * a - s) ** 2 for a, s in zip(own, sums)))
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-6)
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-6) and r["identity_error"] < 1e-6
    assert whitening.whiten(frame.limit(0), "vec_id", "embedding").count() == 0
    assert whitening.whiten(frame.where("vec_id = 1"), "vec_id", "embedding").count() == 0


def test_audit_queries_read_whole_tables(spark, data_dir, licensed):
    root = str(data_dir / "sf0.001")
    docs = queries.documents(spark, root).collect()
    found = {r["doc_id"]: r for r in queries.document_licenses(spark, root).collect()}
    assert len(found) == len(docs) and all(r["n_words"] == len(words_of(d["text"])) for d in docs for r in [found[d["doc_id"]]])
    rows = [(d["text"], d["lang"], d["source"]) for d in docs]
    assert set(map(tuple, queries.source_divergence(spark, root).collect())) == plain_audit(rows, 30, 50)
    assert queries.whitened_embeddings(spark, root).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
