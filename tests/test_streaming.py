"""Streaming jobs: the result over the whole stream equals the batch result, whatever the batch
boundaries, with pages and events delivered twice, and across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import normalize, table_dir
from folio.operators import search as S
from folio.plans.search import load_pages, load_terms
from folio.streaming import rotation_state as RS
from folio.streaming import term_hits as TH


def _drop_in(df, folder, name):
    """Commit ``df`` as one more Parquet file of the source folder (written elsewhere, then moved in)."""
    staging = f"{folder}-staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(f"{staging}/{part}", f"{folder}/{name}.parquet")


def test_page_hits_survive_restart_and_duplicates(spark, scratch_dir):
    root = table_dir("sf0.001")
    pages = load_pages(spark, root).withColumn("rotation", F.lit(None).cast("int"))
    terms = load_terms(spark, root)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    first, second = pages.where("page_no % 2 = 0"), pages.where("page_no % 2 = 1")
    _drop_in(first, source, "part1")
    out, ck = f"{scratch_dir}/hits", f"{scratch_dir}/ck"
    TH.start_hits_query(TH.page_stream(spark, source), terms, out, ck, once=True).awaitTermination()
    # The second delivery repeats every page of the first one.
    _drop_in(second.unionByName(first), source, "part2")
    TH.start_hits_query(TH.page_stream(spark, source), terms, out, ck, once=True).awaitTermination()
    TH.start_hits_query(TH.page_stream(spark, source), terms, out, ck, once=True).awaitTermination()
    streamed = spark.read.schema("term string, path string, page_no int").parquet(out)
    batch = S.match_terms(load_pages(spark, root), terms, "digits")
    assert streamed.count() == streamed.distinct().count()
    assert normalize(streamed.collect()) == normalize(batch.collect())


def test_rotation_state_counts_each_event_once(spark, scratch_dir):
    root = table_dir("sf0.001")
    log = spark.read.parquet(f"{root}/rotation_log.parquet")
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    late, early = log.where("fix_id % 3 = 0"), log.where("fix_id % 3 <> 0")
    _drop_in(early, source, "part1")
    out, ck = f"{scratch_dir}/tables", f"{scratch_dir}/ck"
    RS.start_rotation_state(RS.log_stream(spark, source), out, ck, once=True).wait()
    # Later files re-send events already counted and bring events reviewed earlier.
    _drop_in(late.unionByName(early.limit(20)), source, "part2")
    RS.start_rotation_state(RS.log_stream(spark, source), out, ck, once=True).wait()
    state = RS.read_state(spark, out)
    events = log.dropDuplicates(["fix_id"]).where("degrees is not null and pmod(degrees, 90) = 0")
    expected = events.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("degrees").alias("delta"), F.max("reviewed_at").alias("last")
    )
    got = {r.path: (r.n_corrections, r.delta, r.net, r.last_reviewed_at) for r in state.collect()}
    want = {r.path: (r.n, r.delta, r.delta % 360, r.last) for r in expected.collect()}
    assert got == want
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.select("fix_id").distinct().count()


def test_tables_stored_as_folders_stream_like_single_files(spark, scratch_dir):
    from folio.plans import streaming

    single, folder = table_dir("sf0.001"), f"{scratch_dir}/tables"
    for name in ("doc_pages", "rotation_log", "search_terms"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streaming.streaming_page_term_hits, streaming.streaming_rotation_state):
        found = job(spark, folder).collect()
        assert found and sorted(map(repr, found)) == sorted(map(repr, job(spark, single).collect()))


def test_terms_that_all_normalise_to_nothing_give_no_stream_hits(spark, scratch_dir):
    from folio.plans import streaming

    spark.read.parquet(f"{table_dir('sf0.001')}/doc_pages.parquet").write.parquet(f"{scratch_dir}/t/doc_pages.parquet")
    terms = spark.createDataFrame([(1, "-.-")], "term_pos long, line string")
    terms.write.parquet(f"{scratch_dir}/t/search_terms.parquet")
    assert streaming.streaming_page_term_hits(spark, f"{scratch_dir}/t").count() == 0
