"""Corpus operators on documents whose ids, texts or column names clash, and secrets of learned formats."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

from pyspark.sql import functions as F

from folio.llm import mixing, quality, secrets, simhash


def test_no_distinct_text_is_lost_among_near_duplicates(spark):
    text = lambda k: " ".join(f"w{i * k % 101}" for i in range(80))
    rows = [(1, text(3)), (1, text(5)), (1, text(3)), (2, text(3)), (None, text(3)), (None, text(7)), (None, text(7)), (4, text(9) + " end"), (3, text(9))]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n int").repartition(3)
    kept = simhash.keep_one_of_each_group(docs.drop("n")).collect()
    assert Counter(r.text for r in kept) == Counter([text(3), text(5), text(7), text(9)])
    assert Counter(r.doc_id for r in kept) == Counter([1, 1, None, 3])
    assert simhash.keep_one_of_each_group(docs).columns == docs.columns


def test_columns_named_like_those_made_inside(spark):
    rows = [(i, f"the text of {i} and more of it", "s", 0.5, "x", "y", "z") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate double, words string, lines string, `a.b` string")
    mixed = mixing.mix_sources(docs, epochs=2.0)
    assert mixed.columns == [*docs.columns, "copy"]
    assert {tuple(r)[:-1] for r in mixed.collect()} <= set(rows) and mixed.count() > 400
    judged = quality.judged(docs)
    assert judged.columns[: len(docs.columns)] == docs.columns
    assert {tuple(r)[: len(docs.columns)] for r in judged.collect()} == set(rows)


def test_repetitions_invert_the_poisson_distribution(spark):
    def plain(mean, uniform):
        n, p = 0, math.exp(-mean)
        below = p
        while below <= uniform and n < 100:
            n += 1
            p *= mean / n
            below += p
        return n

    ids = spark.range(2000).select("id", (F.col("id") % 7 * 0.6).alias("rate"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.lit(1), "id"), 11) / F.lit(2.0**53)
    rows = ids.select("rate", uniform.alias("u"), mixing.repetitions(F.col("rate"), 5, F.col("id")).alias("n")).collect()
    assert all(0 <= r.u < 1 and r.n == plain(r.rate, r.u) for r in rows) and max(r.n for r in rows) > 8


def test_every_string_is_judged_by_the_learned_formats():
    # Made-up credentials: 12 letters and digits, and 20 letters.
    made = lambda i, letters, n: "".join(letters[b % len(letters)] for b in hashlib.sha512(str(i).encode()).digest()[:n])
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    short, long = [made(i, letters + "0123456789", 12) for i in range(400)], [made(i, letters, 20) for i in range(400)]
    words = [made(i, "aeioulnrst", 6 + i % 14) for i in range(400)]
    formats = secrets.Formats(short[:300] + long[:300], words[:300])
    text = f"{short[350]}, {long[350]} and {words[350]}. token={short[351]} " + " ".join(words[300:])
    found = secrets.secrets_in(text, formats)
    strings = [m for m in secrets._CANDIDATE.finditer(text) if formats.margin(m[0]) >= secrets.MARGIN]
    assert {text[s[0] : s[2]] for s in found if s[1] == 3} >= {short[350], long[350]}
    assert {(m.start(), m.end()) for m in strings if f"token={short[351]}" not in m[0]} == {(s[0], s[2]) for s in found if s[1] == 3}
    assert not any(word in {s[3] for s in found} for word in words)


def test_nothing_of_a_longer_string_around_a_known_secret_stays():
    made = lambda i: hashlib.sha512(str(i).encode()).hexdigest()[:24]
    letters = lambda i: "".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"[b % 36] for b in hashlib.sha256(str(i).encode()).digest()[:10])
    formats = secrets.Formats([made(i) + letters(i) for i in range(300)], ["riverside", "landscape", "together", "yesterday"] * 50)
    whole = made(900) + letters(900)
    text = f"see {whole} there"
    assert secrets.redacted(text, secrets.secrets_in(text, None)) != "see <secret> there"
    assert secrets.redacted(text, secrets.secrets_in(text, formats)) == "see <secret> there"
