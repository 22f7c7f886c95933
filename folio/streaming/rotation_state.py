"""Running net rotation per document from a stream of review events.

Events are deduplicated by ``fix_id`` across the whole stream (a re-sent event counts once) and
are never dropped for lateness, so there is no watermark: the state keeps every ``fix_id`` seen
and one aggregate per document. Invalid events (null degrees or not a multiple of 90) go to a
quarantine table. Valid ones update a per-document aggregate; every micro-batch writes the
documents it changed to ``updates/batch_id=N``, replacing that folder if the batch is replayed
after a failure, so the state table is exactly-once. :func:`read_state` gives the current state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.rotation import is_valid_turn
from folio.sources.tables import read_written

UPDATES_SCHEMA = "path string, n_corrections long, delta long, last_reviewed_at timestamp, batch_id int"
LOG_SCHEMA = "fix_id long, path string, degrees int, reviewed_at timestamp, reviewer string"


def log_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", schema: str = LOG_SCHEMA) -> DataFrame:
    """Parquet review-log files arriving in ``source_dir`` (those matching ``glob``) as a stream."""
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(source_dir)


def running_turns(events: DataFrame) -> DataFrame:
    """``(path, n_corrections, delta, last_reviewed_at)`` over the valid, deduplicated events so far."""
    valid = events.dropDuplicates(["fix_id"]).where(is_valid_turn(F.col("degrees")))
    return valid.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_corrections"),
        F.sum("degrees").cast("long").alias("delta"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )


def quarantined(events: DataFrame) -> DataFrame:
    """Invalid events, each once."""
    return events.dropDuplicates(["fix_id"]).where(~is_valid_turn(F.col("degrees")))


@dataclass
class RotationStateQueries:
    state: StreamingQuery
    quarantine: StreamingQuery

    def wait(self) -> None:
        self.state.awaitTermination()
        self.quarantine.awaitTermination()


def start_rotation_state(events: DataFrame, out_dir: str, checkpoint_root: str, once: bool = False) -> RotationStateQueries:
    """Start the state and quarantine queries writing under ``out_dir``."""
    updates_dir = f"{out_dir}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    def trigger(w):
        return w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")

    state = trigger(
        running_turns(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_root}/state")
        .foreachBatch(write_updates)
    ).start()
    quarantine = trigger(
        quarantined(events)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
    ).start(f"{out_dir}/quarantine")
    return RotationStateQueries(state=state, quarantine=quarantine)


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(path, n_corrections, delta, net, last_reviewed_at)``: the latest aggregate of each document.

    A partial aggregate per path picks the row of the highest batch id.
    """
    updates = read_written(spark, f"{out_dir}/updates", UPDATES_SCHEMA)
    latest = updates.groupBy("path").agg(
        F.max_by(F.struct("n_corrections", "delta", "last_reviewed_at"), "batch_id").alias("s")
    )
    return latest.select(
        "path",
        "s.n_corrections",
        "s.delta",
        F.pmod(F.col("s.delta"), F.lit(360)).cast("int").alias("net"),
        "s.last_reviewed_at",
    )
