"""Positions of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def running_totals(lengths: Column) -> Column:
    """For each element of an integer array the sum of all elements before it.

    Sums of whole runs are added up first, so the work stays near the array's length.
    """

    def before(values: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(values) / _RUN).cast("int")),
            lambda r: _total(F.slice(values, r * _RUN + 1, F.lit(_RUN))),
        )
        return let(
            runs,
            lambda sums: let(
                F.transform(sums, lambda _, r: _total(F.slice(sums, F.lit(1), r))),
                lambda starts: F.transform(
                    values,
                    lambda _, i: starts[F.floor(i / _RUN).cast("int")]
                    + _total(F.slice(values, F.floor(i / _RUN).cast("int") * _RUN + 1, i % _RUN)),
                ),
            ),
        )

    return let(lengths, before)


def matches(text: Column, pattern: str, hint: str = "") -> Column:
    """The leftmost non-overlapping matches of ``pattern``, which never matches an empty string.

    An array of ``(start, end, value)`` in order; offsets count code points from 0 and ``end`` is
    exclusive. ``hint`` is a string that every match holds; it only saves time. A null text has no
    matches.
    """
    whole = F.coalesce(text, F.lit(""))

    def located(values: Column, gaps: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda g, v: F.length(g) + F.length(v))
        return let(
            running_totals(lengths),
            lambda starts: F.transform(
                values,
                lambda v, i: F.struct(
                    (starts[i] + F.length(gaps[i])).alias("start"),
                    (starts[i] + F.length(gaps[i]) + F.length(v)).alias("end"),
                    v.alias("value"),
                ),
            ),
        )

    found = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(
        F.contains(whole, F.lit(hint)) & whole.rlike(pattern),
        let(found, lambda values: let(F.split(whole, pattern, -1), lambda gaps: located(values, gaps))),
    ).otherwise(none)
