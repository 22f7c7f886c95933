"""Physical plans: no row-at-a-time Python UDF anywhere, Python only as Arrow batch maps in the jobs
that need it, and scans that read only the columns and rows a job uses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from folio.operators import rotation as RO
from folio.plans import assemble, assets, catalog, inbox, layout, reconcile, rotation, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (search, "match_terms"),
    (search, "term_postings"),
    (search, "batch_pages"),
    (search, "registration_cross_references"),
    (reconcile, "diff_cells"),
    (reconcile, "diff_summary"),
    (catalog, "rename_summary"),
    (assemble, "plan_merge_groups"),
    (assemble, "merge_summary"),
    (layout, "validate_hierarchy"),
    (assets, "compact_assets"),
    (inbox, "split_summary"),
]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_row_at_a_time_python(spark, mod, name):
    plan = _plan(getattr(mod, name)(spark, table_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_python_only_in_matching_and_only_as_arrow_maps(spark):
    plan = _plan(search.match_terms(spark, table_dir("sf0.001")))
    assert "MapInArrow" in plan
    jvm_only = _plan(reconcile.diff_cells(spark, table_dir("sf0.001")))
    assert "MapInArrow" not in jvm_only and "Python" not in jvm_only


def test_rotation_reads_first_pages_only(spark):
    root = table_dir("sf0.001")
    pages = spark.read.parquet(f"{root}/doc_pages.parquet")
    log = spark.read.parquet(f"{root}/rotation_log.parquet")
    plan = _plan(RO.corrected_first_pages(pages, log))
    assert "EqualTo(page_no,1)" in plan
    assert "struct<path:string,page_no:int,rotation:int>" in plan


def test_scans_are_pruned(spark):
    plan = _plan(search.match_terms(spark, table_dir("sf0.001")))
    assert "struct<path:string,page_no:int,text:string>" in plan
    assert "rotation" not in plan
    merge_plan = _plan(assemble.merge_summary(spark, table_dir("sf0.001")))
    assert "struct<path:string>" in merge_plan


def test_rotation_job_runs_whole(spark, scratch_dir):
    out = rotation.apply_rotation_log(spark, table_dir("sf0.001"), scratch_dir)
    n_first = spark.read.parquet(f"{table_dir('sf0.001')}/doc_pages.parquet").where("page_no = 1").select("path").distinct()
    assert out.count() <= n_first.count()
    written = spark.read.parquet(f"{scratch_dir}/documents")
    pages = spark.read.parquet(f"{table_dir('sf0.001')}/doc_pages.parquet").join(out.select("path"), "path", "left_semi")
    assert written.count() == pages.count() > 0
    later = written.where(F.col("page_no") != 1)
    before = pages.select(*written.columns).where(F.col("page_no") != 1)
    assert later.exceptAll(before).count() == before.exceptAll(later).count() == 0
    turned = written.where(F.col("page_no") == 1).select("path", "rotation").distinct()
    assert turned.exceptAll(out.select("path", "rotation")).count() == 0


@pytest.mark.parametrize("name", ["normalize_search_text", "split_documents_by_page"])
def test_page_copies_are_removed_by_hash_not_sort(spark, scratch_dir, name):
    if name == "split_documents_by_page":
        plan = _plan(assemble.run_split(assemble.load_pages(spark, table_dir("sf0.001")), None).pages)
    else:
        plan = _plan(search.normalize_search_text(spark, table_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_cross_reference_windows_meet_counted_numbers_in_a_broadcast(spark):
    plan = _plan(search.registration_cross_references(spark, table_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "array_distinct" in plan


def test_layout_writes_each_folder_from_one_task(spark, scratch_dir):
    import os

    from folio.operators import layout as L

    plan = spark.read.parquet(f"{table_dir('sf0.001')}/folder_plan.parquet")
    paths = L.layout_paths(plan)
    L.write_layout(paths, scratch_dir)
    folders = {}
    for base, _, files in os.walk(scratch_dir):
        data = [f for f in files if f.endswith(".parquet")]
        if data:
            folders[base] = len(data)
    assert len(folders) == paths.select("level1", "level2", "workbook").distinct().count()
    assert set(folders.values()) == {1}


def test_presence_is_found_by_many_tasks(spark):
    from folio.operators import reconcile as R

    side = spark.range(50_000).selectExpr("concat('k', id) AS id_key")
    only = R.keys_only_in(side, side.where("id_key <> 'k7'"), "a", "b", ranked=False)
    shares = R._presence(side, side).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [r.id_estab for r in only.collect()] == ["k7"]
