"""License scans, ranked search and hard negatives against plain versions, with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from folio.llm import hard_negatives, licenses, ranking
from folio.llm.license_texts import PHRASES, TEMPLATES
from folio.llm.suffix_automaton import SuffixAutomaton
from folio.llm.words import lower_words
from plain_versions import lower_terms

NAN, INF = float("nan"), float("inf")


def test_words_part_at_ascii_signs_only():
    text = "Ab-c_D\x00é1 ÉÜ x [y]{z}~\x7f\n\x1fO'k"
    assert [w.decode() for w in lower_words(text.encode())] == lower_terms(text)
    assert lower_words(b"") == lower_words(b" ,.\n") == []


def test_matching_statistics_equal_a_search_of_every_run():
    choose = random.Random(3)
    for _ in range(60):
        texts = [[choose.randrange(3) for _ in range(choose.randrange(1, 12))] for _ in range(3)]
        document = [choose.randrange(4) for _ in range(30)]
        machine = SuffixAutomaton(texts)
        for end, (length, state) in enumerate(machine.matches(document), start=1):
            def places(n):
                run = document[end - n : end]
                return {(t, i) for t, text in enumerate(texts) for i in range(n, len(text) + 1) if text[i - n : i] == run}

            longest = max(n for n in range(end + 1) if n == 0 or places(n))
            assert length == longest
            if length:
                assert set(machine.ends[state]) == places(length) and len(machine.ends[state]) == len(places(length))


def plain_phrases(text):
    words = lower_terms(text)
    return [(label, i) for i in range(len(words)) for label, p in PHRASES if words[i : i + len(p.split())] == p.split()]


def test_licenses_and_phrases_of_documents(spark):
    mit = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    filled = mit.replace("Software", "Program").replace("merge, ", "")
    texts = {
        1: "We wrote this. Released under the MIT License. Licensed under CC BY-NC 4.0! And more",
        2: f"Copyright 2020 Nobody\n{filled}\nmain()",
        3: "the mit general public apache license mit-license MIT\nLICENSE licensed under the",
        4: "",
        5: None,
        6: "Licensed under the Apache License, Version 2.0. " * 3000,
        7: "unrelated words " * 50_000,
    }
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(1, texts[1], "x", 0), (None, texts[1], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, phrases string, spans int")
    found = licenses.find_licenses(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    for r in found:
        text = texts[r.doc_id or 1]
        assert r.n_words == len(lower_terms(text))
        assert sorted((p.label, p.start) for p in r.phrases) == sorted(plain_phrases(text))
    spans = {r.doc_id: [(s.label, s.start, s.end, s.share) for s in r.spans] for r in found}
    assert spans[1] == [("mit", 3, 8, 1.0), ("cc-by-nc", 8, 15, 1.0)]
    ((label, start, end, share),) = spans[2]
    assert (label, start, end) == ("mit", 3, 3 + len(lower_terms(filled))) and 0.85 < share < 1
    assert spans[3] == spans[4] == spans[5] == spans[7] == []
    assert len(spans[6]) == 3000 and {s[3] for s in spans[6]} == {1.0}
    assert licenses.find_licenses(docs.where("false")).count() == 0


def plain_ranking(docs, items, k=10):
    counts = [(doc_id, Counter(lower_terms(text))) for doc_id, text in docs if doc_id is not None]
    filled, all_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding, asked, out = Counter(t for _, c in counts for t in c), {}, []
    for item_id, text in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(lower_terms(text))
    for item_id, terms in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * filled) // all_terms
            weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) for t in terms if c[t]}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc_id))
        out += [(item_id, i, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(x for x in scores if x[0])[:k], start=1)]
    return sorted(out)


@pytest.mark.parametrize("postings", [40, ranking.BLOCK_POSTINGS])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranking, "_FIRST_DOCUMENTS", 16)
    choose = random.Random(5)
    words = [f"w{min(i, 60)}" for i in (int(choose.expovariate(0.08)) for _ in range(40_000))]
    docs = [(i, " ".join(words[i * 40 : i * 40 + choose.randrange(1, 40)])) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # many ties
    docs += [(2000, None), (2001, ""), (None, docs[7][1]), (2002, "w1 " * 30_000), (3, docs[3][1])]
    items = [(i, " ".join(words[i * 9 : i * 9 + 25])) for i in range(40)]
    items += [(7, "w50 w51"), (None, "w1"), (90, None), (91, "never seen"), (92, docs[7][1]), (0, items[0][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    found = ranking.rank_documents(table, asked).collect()
    assert sorted(map(tuple, found)) == plain_ranking(docs, items)
    assert ranking.rank_documents(table.where("false"), asked).count() == 0
    assert ranking.rank_documents(table, asked.where("false")).count() == 0


def plain_negatives(rows, anchors, n_positives=5, k=10):
    valid = {i: (label, np.floor(256 * np.array(v))) for i, label, v in rows if None not in (i, label, v) and len(v) == 12 and None not in v and np.isfinite(v).all()}
    out = []
    for a in sorted(set(anchors) & set(valid)):
        label, vector = valid[a]
        ranked = sorted((-int(v @ vector), i, other) for i, (other, v) in valid.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:n_positives]:
            inside = [(i, -t) for t, i, other in ranked if other != label and -30 * s <= -100 * t <= -90 * s][:k]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(inside, start=1)]
    return sorted(out)


def test_hard_negatives_equal_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS_AT_ONCE", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 2000)
    made = np.random.default_rng(4).normal(size=(700, 12)).astype(np.float32).astype(float)
    made[200:500:2] = made[200]  # many equal vectors, of all labels
    made[600:] *= 1e-3
    rows = [(i, i % 3 if i < 650 else 9, v.tolist()) for i, v in enumerate(made)]
    rows += [(800, None, rows[0][2]), (801, 1, None), (802, 1, [1.0] * 11 + [None]), (803, 1, [NAN] * 12), (804, 1, [INF] * 12)]
    rows += [(None, 1, rows[0][2]), (805, 1, [1.0]), (806, 1, []), (807, 2, [0.0] * 12), rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(4)
    asked = table.where("vec_id % 20 = 0 or vec_id > 790")
    found = hard_negatives.hard_negatives(table, asked).collect()
    expected = plain_negatives(rows, [r.vec_id for r in asked.select("vec_id").collect()])
    assert expected and sorted(map(tuple, found)) == expected
    assert hard_negatives.hard_negatives(table.where("false"), asked).count() == 0
    assert hard_negatives.hard_negatives(table, asked.where("false")).count() == 0


def test_index_finds_every_row_at_the_threshold():
    made = np.floor(np.random.default_rng(6).normal(size=(500, 20)) * 50)
    for share in (0.6, 0.3, 0.1):
        index = hard_negatives.ThresholdIndex(made, share)
        for anchor, candidates in zip(made, index.candidates(made[:20])):
            scores = made @ anchor
            wanted = np.flatnonzero(scores >= index.least * np.linalg.norm(anchor))
            assert set(wanted) <= set(candidates) and (share < 0.5 or len(candidates) < 250)
