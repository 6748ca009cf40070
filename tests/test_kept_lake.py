"""Lakes and replay states that are kept between runs: resuming, repeating a run, and reading what the lake holds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeshore.operators.headers import file_layouts
from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.plans import kept_lake, merge_reports, replay
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.schemas import CUSTOMER_SUMMARY_SCHEMA, FACT_COLUMNS, PRODUCT_SUMMARY_SCHEMA
from lakeshore.sources.tables import read_table

from .test_replay import _canon, _model


def _loads(spark, small):
    """Two files that load, one whose column names collide and, if there is one, a file that breaks the upsert."""
    layouts = {r["file_name"]: r for r in file_layouts(landing_files(spark, small)).collect()}
    failing = {r["file_name"] for r in merge_reports.merge_plan_counts(spark, small).where("fails").collect()}
    clean = [r for r in layouts.values() if r["silver_ok"] and r["file_name"] not in failing]
    clean = sorted(clean, key=lambda r: r["landed_at"])[-2:]
    bad = [r for r in layouts.values() if not r["bronze_ok"]][:1] + [r for r in layouts.values() if r["silver_ok"] and r["file_name"] in failing][:1]
    chosen = [clean[0], *bad, clean[1]]
    return [(r["file_name"], dt.datetime(2025, 3, 1 + i, 6)) for i, r in enumerate(chosen)]


def _same(a, b, columns=FACT_COLUMNS):
    return a.select(*columns).exceptAll(b.select(*columns)).count() == 0 and b.select(*columns).exceptAll(a.select(*columns)).count() == 0


def test_days_load_one_after_the_other_and_resume(spark, small, tmp_path, monkeypatch):
    loads = _loads(spark, small)
    listing, lines = landing_files(spark, small), landing_sales(spark, small)
    source = [r.asDict() for r in merge_reports.incoming(listing, lines).where(F.col("file_name").isin([n for n, _ in loads])).collect()]
    accepted = {r["file_name"] for r in file_layouts(listing).where("silver_ok").collect()}
    apps = [{"position": i, "run_id": i, "file_name": name, "load_time": at} for i, (name, at) in enumerate(loads)]
    expected, _ = _model([r.asDict() for r in fact_base(spark, small).collect()], source, accepted, apps)

    lake = f"{tmp_path}/lake"
    commit, stopped = kept_lake._commit, []

    def stop_once(session, root, load, stage, rejected=None):
        if stage == "gold" and rejected is None and load == loads[-1] and not stopped:
            stopped.append(load)
            raise KeyboardInterrupt  # the fact is written, but the log doesn't say so yet
        commit(session, root, load, stage, rejected)

    kept_lake.load_days_into_kept_lake(spark, small, loads[:1], lake, "kept_a")
    monkeypatch.setattr(kept_lake, "_commit", stop_once)
    with pytest.raises(KeyboardInterrupt):
        kept_lake.load_days_into_kept_lake(spark, small, loads, lake, "kept_a")
    fact = kept_lake.load_days_into_kept_lake(spark, small, loads, lake, "kept_a")
    assert _canon([r.asDict() for r in fact.collect()]) == _canon(expected)

    log = kept_lake.load_log(spark, lake)
    assert [r["stage"] for r in log if r["file_name"] == loads[0][0]] == list(kept_lake.STAGES)
    assert [r["stage"] for r in log if r["rejected"]] == ["bronze", "gold"][: len(loads) - 2]
    for name, summary, schema in (("customer", customer_summary, CUSTOMER_SUMMARY_SCHEMA), ("product", product_summary, PRODUCT_SUMMARY_SCHEMA)):
        columns = [schema.names[0], "total_orders", "total_quantity"]
        assert _same(read_table(spark, f"{lake}/gold/tb_{name}_summary", schema), summary(fact), columns)
        assert spark.table(f"kept_a_gold.tb_{name}_summary").count() == summary(fact).count()
    assert spark.table("kept_a_gold.tb_fact_sales").count() == fact.count()


def test_history_of_a_kept_state_has_each_run_once(spark, small, tmp_path, monkeypatch):
    every = replay.log_applications(spark, small)
    later = [dict(a, position=i) for i, a in enumerate(every[1:], start=1)]
    monkeypatch.setattr(replay, "log_applications", lambda *_: later)
    assert replay.fact_history_by_run(spark, small, f"{tmp_path}/state").count() == len(later)
    monkeypatch.setattr(replay, "log_applications", lambda *_: every)  # the first run turned successful since
    history = replay.fact_history_by_run(spark, small, f"{tmp_path}/state").collect()
    assert sorted(r["run_id"] for r in history) == sorted(a["run_id"] for a in every)
    fresh = {r["run_id"]: r for r in replay.fact_history_by_run(spark, small).collect()}
    assert all(fresh[r["run_id"]]["fact_rows"] == r["fact_rows"] for r in history)
