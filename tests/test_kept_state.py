"""Jobs that keep what they learned: the standing search, delivery digests and shared chunks, against plain versions."""

from __future__ import annotations

import hashlib
import random

import pytest

from folio.operators import chunking, digests, page_index
from folio.operators.standing_search import latest_version, update_search
from folio.sources.terms import terms_from_lines


def search_form(text):
    return "".join(c for c in text or "" if c not in ".-" and not c.isspace())


def made_text(choose, size):
    return "".join(choose.choice("aab1 .-é一\U0001f600￿") for _ in range(size))


def test_standing_search_equals_full_searches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(page_index, "_UNITS_AT_ONCE", 500)
    choose = random.Random(1)
    pages = [(f"d{i % 7}/x.pdf", i, made_text(choose, choose.choice([0, 1, 3, 60]))) for i in range(220)]
    pages += [("n.pdf", 1, None), pages[5]]
    lines = [(i, ",".join(made_text(choose, choose.randrange(1, 11)) for _ in range(3))) for i in range(60)]
    lines += [(90, "-.-, ,,"), (91, None), (92, lines[0][1])]

    def hits(some_pages, some_lines):
        terms = {piece.strip() for _, line in some_lines if line for piece in line.split(",")}
        return {(t, p, n) for t in terms if search_form(t) for p, n, text in some_pages if search_form(t) in search_form(text)}

    before = set()
    states = [(pages[:120], lines[:40]), (pages, lines[20:]), (pages[:3], lines[10:30]), (pages, [])]
    known = []
    for version, (some_pages, some_lines) in enumerate(states):
        known += some_pages
        table = spark.createDataFrame(some_pages, "path string, page_no int, text string")
        terms = terms_from_lines(spark.createDataFrame(some_lines, "term_pos long, line string"))
        found = [tuple(r) for r in update_search(table, terms, scratch_dir).collect()]
        now = hits(known, some_lines)
        change = lambda h: "kept" if h in now and h in before else "added" if h in now else "withdrawn"
        assert sorted(found) == sorted((*h, change(h)) for h in now | before)
        assert latest_version(spark, scratch_dir) == version
        before = now


def test_page_index_takes_few_bytes_and_keeps_pages_apart(spark, scratch_dir):
    choose = random.Random(2)
    words = ["".join(choose.choice("abcdefgh") for _ in range(7)) for _ in range(300)]
    texts = ["".join(choose.choice(words) for _ in range(60)) for _ in range(1500)] + ["x" * 9000 + "endwxyz", "startxx", "endw", "xyz"]
    pages = spark.createDataFrame([("d.pdf", i, text) for i, text in enumerate(texts)], "path string, page_no int, stext string")
    page_index.add_to_index(pages.coalesce(1), scratch_dir, 0)
    # A place within its block takes three bytes; most are kept as a distance of one or two.
    stored = spark.read.parquet(f"{scratch_dir}/runs").selectExpr("sum(octet_length(places))").first()[0]
    assert stored < 2 * sum(map(len, texts))
    needles = ["endwxyz", "wstar", "zstartxx", "xxxx", words[0] + words[1][:2], "yz"]
    found = page_index.find_in_index(spark.createDataFrame([(n,) for n in needles], "needle string"), scratch_dir, 0)
    assert sorted(map(tuple, found.collect())) == sorted((n, "d.pdf", i) for n in needles for i, text in enumerate(texts) if n in text)


@pytest.mark.parametrize("numbers", [[], [0], [127, 128, 0, 16383, 16384, 1 << 40, 5]])
def test_packed_numbers_come_back(numbers):
    packed, sizes = page_index.pack(page_index.np.array(numbers, "int64"))
    assert len(packed) == sizes.sum()
    assert not numbers or page_index.unpack(packed.tobytes()).tolist() == numbers


def test_digests_find_every_change(spark, scratch_dir):
    rows = {f"k{i:04d}": (str(i % 9), None if i % 5 else "x") for i in range(900)}
    later = {k: v for k, v in rows.items() if k[-1] != "7"} | {"k0500": ("x", "5"), "new": ("", ""), "k0001": ("1", ""), "": ("", "")}
    rows["k0501"], later["k0501"] = ("ab", "c"), ("a", "bc")

    def store(table, name, like=None):
        data = spark.createDataFrame([(k, *v) for k, v in table.items()], "id_key string, a string, `b.c` string")
        digests.store_digests(data.repartition(3), ["a", "b.c"], f"{scratch_dir}/{name}", like and f"{scratch_dir}/{like}")

    store(rows, "old")
    store(later, "new", like="old")
    store(rows, "same", like="old")
    store({}, "none", like="old")
    plain = lambda cells: [c or "" for c in cells]
    expected = {k: "removed" if k not in later else "added" if k not in rows else "changed" for k in rows | later if k not in rows or k not in later or plain(rows[k]) != plain(later[k])}
    compare = lambda a, b: dict(map(tuple, digests.compare_deliveries(spark, f"{scratch_dir}/{a}", f"{scratch_dir}/{b}").collect()))
    assert compare("old", "new") == expected and "k0501" in expected and "k0001" not in expected
    assert compare("old", "same") == {}
    assert compare("none", "old") == {k: "added" for k in rows}
    store({"a": ("", "")}, "other")
    with pytest.raises(ValueError):
        digests.compare_deliveries(spark, f"{scratch_dir}/old", f"{scratch_dir}/other")


def plain_chunks(data):
    start, h = 0, 0
    for i, byte in enumerate(data):
        h = (h * 263 + byte - (data[i - 48] * pow(263, 48) if i >= 48 else 0)) % 2**32
        if (i - start >= 255 and h < 2**22) or i - start == 16383 or i == len(data) - 1:
            yield data[start : i + 1]
            start = i + 1


def test_chunks_are_shared_and_give_payloads_back(spark, scratch_dir):
    data = random.Random(2).randbytes(40_000)
    payloads = {1: data, 2: data[:9000] + b"one more" + data[9000:], 3: data, 4: b"\0" * 40_000, 5: b"a", 6: data[:255], 7: data[:256]}
    rows = [(i, True, p) for i, p in payloads.items()] + [(8, False, data), (9, None, data), (10, True, None), (11, True, b"")]
    chunking.write_chunks(spark.createDataFrame(rows, "asset_id long, referenced boolean, payload binary"), f"{scratch_dir}/c")
    seen, expected = set(), []
    for asset_id, payload in payloads.items():
        for n, chunk in enumerate(plain_chunks(payload), start=1):
            digest = hashlib.sha256(chunk).hexdigest()
            expected.append((asset_id, n, len(chunk), digest, digest not in seen))
            seen.add(digest)
    assert sorted(map(tuple, chunking.read_recipes(spark, f"{scratch_dir}/c").collect())) == expected
    assert spark.read.parquet(f"{scratch_dir}/c/chunks").count() == len(seen) < len(expected) / 2
    assert {r.asset_id: bytes(r.payload) for r in chunking.read_payloads(spark, f"{scratch_dir}/c").collect()} == payloads
