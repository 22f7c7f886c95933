"""The turn each document really needs where its reviewers disagree, and how reliable each reviewer is.

Both are estimated together by expectation-maximisation (the model of Dawid and Skene with one number
for each reviewer): documents weigh their reviewers' votes by reliability, and reviewers are as
reliable as their votes agree with the documents'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.numbering import run_totals_within_groups
from folio.operators.rotation import valid_events
from folio.session import checkpoint_dir, ship_package

ANGLES = (0, 90, 180, 270)
START, ROUNDS = 0.8, 20
#: What a reviewer's reliability starts from: as if this many votes had been right, of this many.
RIGHT_BEFORE, VOTES_BEFORE = 4, 5
_TIE = 1e-6


def votes(log: DataFrame) -> DataFrame:
    """``(path, reviewer, angle)``: one row for each review, the turn that the document had after it.

    A review is a longest run of successive turns of a document by one reviewer; turns add up.
    """
    turns = valid_events(log.select("fix_id", "path", "degrees", "reviewed_at", "reviewer"))
    ends = run_totals_within_groups(turns, ["path"], ["reviewed_at", "fix_id"], "reviewer", "degrees")
    return ends.select("path", "reviewer", F.pmod("total", F.lit(360)).cast("int").alias("angle"))


def _probabilities(batch: pa.RecordBatch, reliability: dict[str | None, float]) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
    """The probability of each angle for each document of a batch, its votes, and the row of each vote."""
    lists = batch.column(1)
    given, rows = lists.flatten(), np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
    r = np.array([reliability.get(name, START) for name in given.field("reviewer").to_pylist()])
    times, angle = given.field("n").to_numpy(), given.field("angle").to_numpy() // 90
    logs = np.zeros((batch.num_rows, len(ANGLES)))
    wrong = np.log((1 - r) / 3)
    np.add.at(logs, rows, (times * wrong)[:, None])
    np.add.at(logs, (rows, angle), times * (np.log(r) - wrong))
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True), given, rows


def _agreements(reliability: dict[str | None, float]):
    """Arrow function: documents to each reviewer's votes and how far these are right."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, given, rows = _probabilities(batch, reliability)
            times = given.field("n").to_numpy()
            right = times * shares[rows, given.field("angle").to_numpy() // 90]
            yield pa.RecordBatch.from_arrays([given.field("reviewer"), pa.array(right), pa.array(times)], ["reviewer", "right", "n"])

    return run


def _best_angles(reliability: dict[str | None, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, given, rows = _probabilities(batch, reliability)
            highest = shares.max(axis=1)
            angle = np.array(ANGLES, np.int32)[(shares >= highest[:, None] - _TIE).argmax(axis=1)]
            n_reviews = np.zeros(batch.num_rows, np.int64)
            np.add.at(n_reviews, rows, given.field("n").to_numpy())
            columns = [batch.column(0), pa.array(n_reviews), pa.array(angle), pa.array(highest)]
            yield pa.RecordBatch.from_arrays(columns, ["path", "n_reviews", "angle", "probability"])

    return run


def consensus(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(path, n_reviews, angle, probability)`` per document and ``(reviewer, reliability, n_votes)`` per reviewer.

    A reviewer's reliability is learned from documents with several reviews; one number for each
    reviewer goes through Spark's driver in each round. Turns that aren't a multiple of 90 degrees
    don't count, and rows with the same ``fix_id`` are one. Of angles that are as probable the
    smallest is given.
    """
    spark = log.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    # Equal votes are counted before they are brought together, so a document has four for each reviewer at most.
    counted = votes(log).groupBy("path", "reviewer", "angle").agg(F.count(F.lit(1)).alias("n"))
    documents = counted.groupBy("path").agg(F.collect_list(F.struct("reviewer", "angle", "n")).alias("votes")).checkpoint(eager=True)
    several = documents.where(F.aggregate("votes", F.lit(0).cast("long"), lambda total, v: total + v["n"]) > 1).checkpoint(eager=True)
    reliability, n_votes = {}, {}
    for _ in range(ROUNDS):
        sums = several.mapInArrow(_agreements(reliability), "reviewer string, right double, n long")
        rows = sums.groupBy("reviewer").agg(F.sum("right"), F.sum("n")).collect()
        reliability = {name: (RIGHT_BEFORE + right) / (VOTES_BEFORE + n) for name, right, n in rows}
        n_votes = {name: n for name, _, n in rows}
    found = documents.mapInArrow(_best_angles(reliability), "path string, n_reviews long, angle int, probability double")
    reviewers = [(name, r, n_votes[name]) for name, r in reliability.items()]
    return found, spark.createDataFrame(reviewers, "reviewer string, reliability double, n_votes long")
