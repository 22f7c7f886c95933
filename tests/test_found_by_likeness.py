"""Jobs that find what is alike but not equal: linked rows, repeated passages, misread terms, matched columns and consensus."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from folio.operators import consensus, linking, misreads, page_runs
from folio.operators.numbering import run_totals_within_groups


def test_rows_with_other_keys_are_linked(spark):
    choose = random.Random(8)
    made = lambda i: (f"Name {choose.randrange(10**6)}", f"Town {i % 12}", choose.choice("xyz"), f"{choose.randrange(20)}", f"d{choose.randrange(3000)}")
    firms = {i: made(i) for i in range(600)}
    a = [(i, f" {i}.0", *firm, 1) for i, firm in firms.items() if i < 400]
    b = [(2000 + i, f"0{i}" if i % 3 else None, *firm, 2.5) for i, firm in firms.items() if i >= 150]
    change = lambda row, at, value: (*row[:at], value, *row[at + 1 :])
    b = [change(r, 2 + n % 5, [None, "  ", r[2 + n % 5].upper() + " ", "other"][n % 4]) if n % 2 else r for n, r in enumerate(b)]
    same = ("Twin", "Town 1", "x", "7", "d1")
    a += [(1000 + i, None, *same, 1) for i in range(300)]  # rows that can't be told apart
    b += [(5000 + i, "", *same, 1.5) for i in range(200)]
    columns = "row_pos long, id string, name string, town string, kind string, staff string, opened string"
    left, right = spark.createDataFrame(a, columns + ", only_a int"), spark.createDataFrame(b, columns + ", only_b double")
    found = linking.link_unmatched(left, right, "id").collect()
    assert len({r.row_pos_a for r in found}) == len({r.row_pos_b for r in found}) == len(found)
    assert all(0.5 <= r.probability <= 1 for r in found)
    twins = [(r.row_pos_a, r.row_pos_b) for r in found if r.row_pos_a >= 1000]
    assert sorted(twins) == [(1000 + i, 5000 + i) for i in range(200)]
    pairs = {(r.row_pos_a, r.row_pos_b - 2000) for r in found if r.row_pos_a < 1000}
    wrong = sum(x != y for x, y in pairs)
    assert wrong <= 0.05 * len(pairs) and len(pairs) - wrong >= 0.95 * 250
    assert linking.link_unmatched(left.where("false"), right, "id").count() == 0


def plain_runs(docs):
    for a in docs:
        for b in (b for b in docs if a < b):
            for shift in range(-len(docs[b]), len(docs[a])):
                run = []
                for i in range(len(docs[a]) + 1):
                    j = i - shift
                    if i < len(docs[a]) and 0 <= j < len(docs[b]) and docs[a][i][1] == docs[b][j][1]:
                        run.append((i, j))
                    else:
                        if sum(docs[a][i][1] != "" for i, _ in run) >= 3:
                            yield a, docs[a][run[0][0]][0], b, docs[b][run[0][1]][0], len(run)
                        run = []


def test_repeated_passages_equal_comparing_all_documents(spark, monkeypatch):
    monkeypatch.setattr(page_runs, "_BLOCK", 8)
    choose = random.Random(9)
    pages = [(f"d{d}", 3 * n + choose.randrange(3), choose.choice(["", "a", "b", "c", "d"])) for d in range(14) for n in range(choose.randrange(2, 40))]
    docs = defaultdict(list)
    for path, page_no, text in sorted(pages):
        docs[path].append((page_no, text))
    rows = [(p, n, " ".join(t) + "\n" if t else choose.choice([None, "  "]), "x") for p, n, t in pages]
    table = spark.createDataFrame([*rows, rows[0]], "path string, page_no int, text string, place string")
    expected = sorted(plain_runs(docs))
    assert len(expected) > 40 and sorted(map(tuple, page_runs.repeated_runs(table).collect())) == expected
    assert page_runs.repeated_runs(table.where("false")).count() == 0


def changed_once(text, want):
    shorter = lambda long, short: any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    if len(text) == len(want):
        return sum(x != y for x, y in zip(text, want)) == 1
    return (len(text) == len(want) + 1 and shorter(text, want)) or (len(text) == len(want) - 1 and shorter(want, text))


def test_misread_terms_equal_trying_every_substring(spark):
    choose = random.Random(10)
    made = lambda n: "".join(choose.choice("12é") for _ in range(n))
    needles = [made(choose.choice([7, 8, 9, 11])) for _ in range(40)]
    dictionary = [(n, f"{n[:2]}.{n[2:]}") for n in needles] + [(n, n) for n in needles[:20]]
    pages = [("p", i, made(choose.randrange(0, 60))) for i in range(120)] + [("p", 500, None), ("p", 501, needles[3][1:])]
    expected = set()
    for _, page_no, text in pages:
        for needle, term in dictionary:
            parts = [(text or "")[i : i + n] for n in range(len(needle) - 1, len(needle) + 2) for i in range(len(text or "") - n + 1)]
            if len(needle) >= 8 and needle not in (text or "") and any(changed_once(p, needle) for p in parts):
                expected.add((term, page_no))
    tables = spark.createDataFrame(pages + pages[:5], "path string, page_no int, text string"), spark.createDataFrame(dictionary, "needle string, term string")
    found = misreads.misread_hits(*tables).collect()
    assert len(expected) > 100 and sorted((r.term, r.page_no) for r in found) == sorted(expected)
    texts = {n: t for _, n, t in pages}
    assert all(r.found in texts[r.page_no] and changed_once(r.found, r.term.replace(".", "")) for r in found)
    assert misreads.misread_hits(tables[0], tables[1].where("false")).count() == 0


def test_runs_across_partitions(spark):
    choose = random.Random(11)
    rows = [(choose.choice("abbbbb"), i, choose.choice(["x", "y", None]), choose.randrange(5)) for i in range(400)]
    expected, totals = [], Counter()
    for group, i, same, value in sorted(rows):
        totals[group] += value
        following = [r for r in rows if r[0] == group and r[1] > i]
        if not following or following[0][2] != same:
            expected.append((group, i, same, value, totals[group]))
    table = spark.createDataFrame(rows, "g string, at int, same string, value int").repartition(5)
    assert sorted(map(tuple, run_totals_within_groups(table, ["g"], ["at"], "same", "value").collect())) == expected


def plain_consensus(reviews, rounds=20):
    r = defaultdict(lambda: 0.8)

    def shares(given):
        p = [math.prod(r[who] if angle == a else (1 - r[who]) / 3 for who, angle in given) for a in (0, 90, 180, 270)]
        return [x / sum(p) for x in p]

    for _ in range(rounds):
        right, n = Counter(), Counter()
        for given in reviews.values():
            for who, angle in given if len(given) > 1 else []:
                right[who] += shares(given)[angle // 90]
                n[who] += 1
        r = defaultdict(lambda: 0.8, {who: (4 + right[who]) / (5 + n[who]) for who in n})
    return {path: shares(given) for path, given in reviews.items()}, r


def test_consensus_equals_the_model_worked_out_plainly(spark):
    # Made-up reviews: "bad" turns pages at random.
    choose = random.Random(12)
    log = [(i, f"d{choose.randrange(40)}", choose.choice([90, 180, 270, -90, 360]) if who == "bad" else 90, i // 2, who) for i, who in enumerate(choose.choices(["ann", "bob", None, "bad"], k=160))]
    log += [log[3], (900, "d1", None, 999, "ann"), (901, "d1", 45, 999, "ann"), (902, "alone", 450, 1, "new")]
    reviews, last, total = defaultdict(list), {}, Counter()
    for fix_id, path, degrees, _, who in sorted(set(log), key=lambda e: (e[3], e[0])):
        if degrees is not None and degrees % 90 == 0:
            total[path] += degrees
            if last.get(path, "") == who:
                reviews[path].pop()
            reviews[path].append((who, total[path] % 360))
            last[path] = who
    shares, reliability = plain_consensus(reviews)
    table = spark.createDataFrame(log, "fix_id long, path string, degrees int, reviewed_at int, reviewer string")
    found, reviewers = consensus.consensus(table)
    rows = {r.path: r for r in found.collect()}
    assert rows.keys() == shares.keys()
    for path, p in shares.items():
        best = next(a for a, x in zip((0, 90, 180, 270), p) if x >= max(p) - 1e-6)
        assert (rows[path].n_reviews, rows[path].angle) == (len(reviews[path]), best)
        assert rows[path].probability == pytest.approx(max(p), abs=1e-9)
    known = {r.reviewer: r.reliability for r in reviewers.collect()}
    assert known.keys() == {"ann", "bob", None, "bad"} and known == pytest.approx({who: reliability[who] for who in known})
