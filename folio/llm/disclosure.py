"""Personal data in documents, and the words that give it away.

Addresses and numbers are found by their format. Other words can still tell whose they are: a word
that the corpus shows almost only in documents with one address reveals that address even where it
is blanked out. Over all documents, a word's disclosure of a protected value is the share of
the value's information that the word carries,

    ln(p(value | word) / p(value)) / -ln p(value),

which is near 1 for a word that never appears without the value and 0 for an unrelated one. Words
beyond a threshold are marked for removal too, wherever they stand in the corpus. So that values of one or two documents are judged as
well, p(value | word) is estimated as if one more document held the word, with the value as likely
there as in any document. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.positions import let, matches
from folio.llm.tables import stored

#: Share of a value's information from which on a word is removed.
THRESHOLD = 0.9
#: A word in more than this share of all documents is common. There are at most 500 times as many
#: common words as a document has distinct words on average, however large the corpus.
COMMON = 1 / 500

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_TERM, _BETWEEN_TERMS = r"[\p{L}\p{M}\p{N}]+", r"[^\p{L}\p{M}\p{N}]+"
#: The kinds of personal data, in order: a pattern and a string that each match holds. A look-behind
#: only keeps a search from starting anew inside a run that has already failed.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def personal_data(text: Column) -> dict[str, Column]:
    """For each of :data:`KINDS` the array of its matches in ``text``.

    Internet addresses have four parts of at most 255; payment cards 14 to 19 digits with a right
    check digit; telephone numbers a plus sign and 10 to 15 digits.
    """
    return {
        "email": matches(text, _EMAIL, "@"),
        "ip": F.filter(matches(text, _IP, "."), lambda m: m["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(
            matches(text, _CARD, ""),
            lambda m: (F.length(_digits(m["value"])) <= 19) & F.call_function("luhn_check", _digits(m["value"])),
        ),
        "phone": F.filter(
            matches(text, _PHONE, "+"), lambda m: F.length(_digits(m["value"])).between(10, 15)
        ),
    }


def _spans(kind: str, order: int, found: Column) -> Column:
    """``found`` as ``(start, order of the kind, end, kind)``, which sorts as spans are listed."""
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then in the order of their kinds."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _lowered(words: Column) -> Column:
    return F.array_distinct(F.transform(words, F.lower))


def _terms(text: Column) -> Column:
    """The distinct lower-cased words of ``text``."""
    return F.array_remove(_lowered(F.split(F.coalesce(text, F.lit("")), _BETWEEN_TERMS)), "")


def _apart(words: Column, spans: Column) -> Column:
    """Those of ``words`` that touch none of ``spans``."""
    touch = lambda w, s: (s["start"] < w["end"]) & (w["start"] < s["end"])
    return let(spans, lambda every: F.filter(words, lambda w: ~F.exists(every, lambda s: touch(w, s))))


def documents_with_term(docs: DataFrame) -> DataFrame:
    """``(term, n_term)``: in how many documents each lower-cased word of the corpus occurs."""
    return docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))


def revealing_terms(docs: DataFrame, counts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(value, term, disclosure)`` for words that disclose a protected value beyond ``threshold``.

    ``counts`` are the :func:`documents_with_term` of ``docs``. Counts are numbers of documents, each row of ``docs`` being one: those holding the word, the
    value, and both. Parts of protected values are no words of the documents with the value.
    """
    total = docs.count()
    protected = docs.select("text", F.concat(*personal_data(F.col("text")).values()).alias("found")).where(F.size("found") > 0)
    values, words = F.col("found")["value"], _apart(matches(F.col("text"), _TERM), F.col("found"))["value"]
    held = stored(protected.select(_lowered(values).alias("values"), _lowered(words).alias("terms")), "personal-data")
    each = held.select(F.explode("values").alias("value"), "terms")
    together = each.select("value", F.explode("terms").alias("term")).groupBy("value", "term").agg(F.count("*").alias("n_both"))
    counted = together.join(each.groupBy("value").agg(F.count("*").alias("n_value")), "value").join(counts, "term")
    likely = F.col("n_value") / F.lit(float(total))
    information = -F.log(likely)
    given = (F.col("n_both") + likely) / (F.col("n_term") + 1)
    share = F.when(information > 0, (F.log(given) + information) / information).otherwise(0.0)
    return counted.withColumn("disclosure", share).where(F.col("disclosure") >= threshold).select("value", "term", "disclosure")


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, base, added)`` of every row of ``docs``: spans of personal data and of words revealing it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both results are arrays of
    ``(start, order, end, kind)``. ``added`` holds every occurrence of a word that discloses some
    protected value of the corpus beyond ``threshold``, except inside personal data. A null text is
    empty. Rows repeating a ``doc_id`` or without one are searched like all others.
    """
    counts = stored(documents_with_term(docs), "documents-with-term")
    revealing = stored(revealing_terms(docs, counts, threshold).select("term").distinct(), "revealing-terms")
    # Most words of a text are common ones that reveal nothing; they are left out before the rest is shuffled.
    common = counts.where(F.col("n_term") > COMMON * docs.count()).join(revealing, "term", "left_anti").select("term")
    # Rows that share a key only offer each other words that they do not hold.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    words = rows.select("key", F.explode(_terms(F.col("text"))).alias("term")).join(F.broadcast(common), "term", "left_anti")
    held = stored(words.join(revealing, "term").groupBy("key").agg(F.collect_set("term").alias("terms")), "terms-held")
    base = F.concat(*[_spans(kind, i, found) for i, (kind, found) in enumerate(personal_data(F.col("text")).items())])
    found = rows.join(held, "key", "left").select("doc_id", "text", "terms", base.alias("base"))
    marked = F.filter(matches(F.col("text"), _TERM), lambda w: F.array_contains("terms", F.lower(w["value"])))
    added = F.when(F.col("terms").isNotNull(), _spans("term", len(KINDS), _apart(marked, F.col("base"))))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return found.select("doc_id", "base", F.coalesce(added, none).alias("added"))


def sanitized(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans of :func:`find_personal_data` taken out of ``text``.

    A protected value is generalised to its kind in angle brackets, a revealing word is removed;
    where spans overlap, the first one stands for all. ``spans`` has one row for each ``doc_id``.
    """
    every = spans.select("doc_id", F.sort_array(F.concat("base", "added")).alias("_spans"))
    reached = lambda i: F.coalesce(F.array_max(F.transform(F.slice("_spans", F.lit(1), i), lambda s: s["end"])), F.lit(0))
    sign = lambda s: F.when(s["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
    parts = F.transform(
        "_spans",
        lambda s, i: F.when(
            s["start"] >= reached(i),
            F.concat(F.substring("text", reached(i) + 1, s["start"] - reached(i)), sign(s)),
        ).otherwise(""),
    )
    rest = F.substring("text", reached(F.size("_spans")) + 1, F.length("text"))
    clean = F.when(F.size("_spans") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col("text"))
    return docs.join(every, "doc_id", "left").withColumn("text", clean).select(*docs.columns)
