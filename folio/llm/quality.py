"""Quality rules for documents as one table of thresholds, compiled into one projection.

Every rule bounds a ratio of counts that built-in functions take from the text: how long the text
and its words are, how many symbols it has, how many of its words are common ones, and how much
of it repeats. No user function runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.positions import let

#: Very common words of English, German, French and Spanish, counted as written here.
STOP_WORDS = (
    "the of and to a in is that it for was on are as with be by this an at from or "
    "der die das und ist in zu den von mit nicht ein eine auf für im dem des sich als auch "
    "le la les de des du et un une est en que qui dans pour par sur au pas avec ce "
    "el los las del y que en un una es por con no se su para al lo como"
).split()

#: A text fails where a ratio lies outside its bounds; None leaves a side open. The first two hold
#: for every text that is kept, whatever other thresholds are given.
BASE_RULES = (
    ("words", 50, None),
    ("repeated words per word", None, 0.5),
)
RULES = (
    ("characters per word", 2, 12),
    ("symbols per word", None, 0.1),
    ("stop words per word", 0.02, None),
    ("repeated lines per line", None, 0.4),
)

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        # Sorted, equal runs are neighbours.
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        repeated = let(
            placed,
            lambda all_runs: F.filter(
                all_runs,
                lambda r, i: (r["run"] == F.get(all_runs, i - 1)["run"]).eqNullSafe(True)
                | (r["run"] == F.get(all_runs, i + 1)["run"]).eqNullSafe(True),
            ),
        )
        # Each run covers three words, less those that the next repeated run covers too.
        return let(
            F.sort_array(F.transform(repeated, lambda r: r["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def repeated_in(all_words: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(all_words) - 3),
            lambda i: F.xxhash64(all_words[i], all_words[i + 1], all_words[i + 2]),
        )
        some = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
        return F.when(F.size(all_words) < 3, F.lit(0)).otherwise(some)

    return let(words, repeated_in)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``words`` and the counts that the rules use, from ``text`` (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("words", F.array_remove(F.split(text, _SPACE), "")).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    )
    return split.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, _SPACE, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("words")).cast("long"),
            "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long"),
        }
    ).drop("lines")


def _ratios() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "words": F.col("n_words"),
        "repeated words per word": F.col("n_repeat_words") / words,
        "characters per word": F.col("word_chars") / words,
        "symbols per word": F.col("n_symbols") / words,
        "stop words per word": F.col("n_stop_words") / words,
        "repeated lines per line": F.col("n_dup_lines") / lines,
    }


def _within(rules: tuple) -> Column:
    ratios = _ratios()
    bounds = [ratios[name] >= low for name, low, _ in rules if low is not None]
    bounds += [ratios[name] <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def judged(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``docs`` with the counts of their texts and two verdicts.

    ``base_failed`` is true where :data:`BASE_RULES` reject the text; ``kept`` is false there and
    else tells whether the text satisfies every one of ``rules``. Columns of ``docs`` with the
    name of a count or verdict are replaced. A null text counts as empty, which fails.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in {*names, "base_failed", "kept"}]
    counted = with_counts(docs.select(F.struct(*others).alias("document"), "text"))
    verdicts = counted.withColumn("base_failed", ~_within(BASE_RULES))
    kept = (~F.col("base_failed") & _within(rules)).alias("kept")
    return verdicts.select("document.*", *names, "base_failed", kept)


def keep_good(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and ``rules``, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    return judged(docs.select(row, "text"), rules).where("kept").select("document.*")
