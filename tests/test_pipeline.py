"""The restartable whole run: resume, interruption, refresh after new workbooks."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tagtally.operators.items import sheet_item_counts
from tagtally.plans.inputs import KeywordJob
from tagtally.plans.pipeline import STEPS, KeywordRun

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def snapshot(run, name):
    return sorted(map(tuple, run.spark.read.parquet(run.path(name)).collect()), key=str)


def test_run_then_resume_reuses_everything(spark, golden, scratch):
    first = KeywordRun(golden, f"{scratch}/out")
    first.run()
    assert first.result.written == list(STEPS)
    assert sorted(first.result.token_counts) == [("product_description", 29, 24),
                                                 ("style_name", 14, 14)]
    assert {(r.rev_word, r.number_items_containing) for r in first.pattern_report().collect()} == {
        ("FLORAL", 3), ("PAISLEY", 1)}
    exported = {(r.sub_tag, r.rev_word, r.number_items_containing)
                for r in first.exported_reports().collect()}
    assert ("Pattern", "FLORAL", 2) in exported and ("Part", "SLEEVE", 3) in exported
    again = KeywordRun(golden, f"{scratch}/out")
    again.run()
    assert again.result.reused == list(STEPS) and again.result.written == []


def test_interrupted_run_resumes_to_the_same_outputs(spark, golden, scratch):
    whole = KeywordRun(golden, f"{scratch}/whole")
    whole.run()
    part = KeywordRun(golden, f"{scratch}/part")
    part.run(stop_after="style_words")
    with pytest.raises(FileNotFoundError):
        part.path("matches")
    # Made-up leftovers of a write that died midway.
    os.makedirs(f"{scratch}/part/versions/description_words-dead", exist_ok=True)
    open(f"{scratch}/part/versions/description_words-dead/part-0.parquet", "w").close()
    resumed = KeywordRun(golden, f"{scratch}/part")
    resumed.run()
    assert resumed.result.reused == ["items", "style_words"]
    for name in ("items", "quarantine", "style_words", "description_words", "matches"):
        assert snapshot(resumed, name) == snapshot(whole, name)


def test_refresh_after_new_workbook_rebuilds(spark, golden_dir, scratch):
    full = KeywordJob.from_folder(spark, golden_dir)
    earlier = KeywordJob(spark, full.sheet_files.where(F.col("sheet_name") != "sheet1.xlsx"),
                         full.listings, full.stopwords, full.lexicon)
    out = f"{scratch}/out"
    KeywordRun(earlier, out).run()
    old_ids = {(r.sheet_name, r.sheet_id) for r in KeywordRun(earlier, out).items().collect()}
    assert ("sheet2.xlsx", 1) in old_ids
    run = KeywordRun(full, out)
    run.run()
    assert run.result.reused == []
    counts = {(r.sheet_id, r.items) for r in sheet_item_counts(full.catalog, run.items()).collect()}
    fresh = {(r.sheet_id, r.items) for r in sheet_item_counts(full.catalog, full.items).collect()}
    assert counts == fresh
    assert {r.sheet_id for r in run.items().where("sheet_name = 'sheet2.xlsx'").collect()} == {2}
    versions = [v for v in os.listdir(f"{out}/versions") if v.startswith("items-")]
    assert len(versions) == 2 and os.path.basename(run.path("items")) in versions


def test_snapshots_have_no_folder_for_each_workbook(golden, scratch):
    run = KeywordRun(golden, f"{scratch}/out")
    run.run()
    for name in ("items", "quarantine", "style_words", "description_words", "matches"):
        assert not [entry for entry in os.scandir(run.path(name)) if entry.is_dir()]


RUN_IN_A_PROCESS = """
import sys
from tagtally.plans.inputs import KeywordJob
from tagtally.plans.pipeline import KeywordRun
from tagtally.session import build_session

tables, out, stop_after = sys.argv[1:]
spark = build_session("local[2]", conf={"spark.ui.enabled": "false", "spark.checkpoint.dir": f"file://{out}/checkpoints"})
run = KeywordRun(KeywordJob.from_folder(spark, tables), f"file://{out}/run")
run.run(stop_after or None)
print("REUSED", *run.result.reused)
"""


def test_another_process_resumes_the_run(golden_dir, scratch):
    def start(stop_after):
        done = subprocess.run([sys.executable, "-c", RUN_IN_A_PROCESS, golden_dir, scratch, stop_after],
                              capture_output=True, text=True, check=True, cwd=ROOT)
        return done.stdout.partition("REUSED")[2].split()
    assert start("style_words") == []
    assert start("") == ["items", "style_words"]


INGEST_ELSEWHERE = """
import sys
root, tables, out = sys.argv[1:]
sys.path.insert(0, root)
from tagtally.plans import jobs
from tagtally.session import build_session

spark = build_session("local[2]", conf={"spark.ui.enabled": "false", "spark.checkpoint.dir": f"file://{out}/checkpoints"})
print("ITEMS", jobs.ingest_listings(spark, tables).count())
"""


def test_executors_get_the_package(golden, golden_dir, scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", INGEST_ELSEWHERE, ROOT, golden_dir, scratch],
                          capture_output=True, text=True, check=True, cwd=scratch, env=env)
    assert done.stdout.split()[-2:] == ["ITEMS", str(KeywordJob.from_folder(golden.spark, golden_dir).items.count())]
