"""The block-wise run-log replay against a brute-force model that applies every run one at a time."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from lakeshore.operators.headers import file_layouts
from lakeshore.plans import replay as R
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.plans.merge_reports import incoming
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, STANDARD_COLUMNS, UPDATED_COLUMNS


def _model(base_rows, source_rows, accepted, apps):
    """Apply each run in order exactly as the daily upsert does, one run at a time, on plain Python rows."""
    fact = [dict(r) for r in base_rows]
    by_file = {}
    for r in source_rows:
        by_file.setdefault(r["file_name"], []).append(r)
    history = []
    for app in apps:
        name = app["file_name"]
        src = [dict(r, sys_imported_at=app["load_time"]) for r in by_file.get(name, [])] if name in accepted else None
        applied, inserted, updated = False, 0, 0
        if src is not None:
            index = {}
            for i, row in enumerate(fact):
                key = tuple(row[k] for k in FACT_KEY)
                if None not in key:
                    index.setdefault(key, []).append(i)
            counts = Counter(tuple(r[k] for k in FACT_KEY) for r in src if None not in (r[k] for k in FACT_KEY))
            if not any(n > 1 and key in index for key, n in counts.items()):
                applied = True
                new_rows = []
                for r in src:
                    key = tuple(r[k] for k in FACT_KEY)
                    if None not in key and key in index:
                        for i in index[key]:
                            for c in UPDATED_COLUMNS:
                                fact[i][c] = r[c]
                            fact[i]["sys_updated_at"] = r["sys_imported_at"]
                            updated += 1
                    else:
                        new_rows.append({c: r[c] for c in FACT_COLUMNS})
                inserted = len(new_rows)
                fact.extend(new_rows)
        totals = [r["total_price"] for r in fact if r["total_price"] is not None]
        history.append((app["run_id"], app["position"], name, applied, inserted, updated, len(fact), math.fsum(totals) if totals else None))
    return fact, history


def _canon(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        return v

    return Counter(tuple(norm(r[c]) for c in FACT_COLUMNS) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_one_run_at_a_time(spark, data_root, scale):
    source_dir = f"{data_root}/{scale}"
    listing, lines = landing_files(spark, source_dir), landing_sales(spark, source_dir)
    base = [r.asDict() for r in fact_base(spark, source_dir).collect()]
    source = [r.asDict() for r in incoming(listing, lines).collect()]
    accepted = {r["file_name"] for r in file_layouts(listing).where("silver_ok").collect()}
    apps = R.log_applications(spark, source_dir)
    expected_fact, expected_history = _model(base, source, accepted, apps)

    state = tempfile.mkdtemp(prefix="replay-")
    # Blocks of 150 runs with a stop after the first block, then a resume, exercise the ledger.
    R.replay(spark, fact_base(spark, source_dir), listing, lines, apps, state, block_runs=150, stop_after_blocks=1)
    ledger = R.replay(spark, fact_base(spark, source_dir), listing, lines, apps, state, block_runs=150)
    assert [r["position"] for r in ledger] == [a["position"] for a in apps]

    actual_fact = [r.asDict() for r in R._final_fact(spark, ledger, None).collect()]
    assert _canon(actual_fact) == _canon(expected_fact)
    for got, want in zip(ledger, expected_history):
        assert (got["run_id"], got["position"], got["file_name"], got["applied"], got["inserted"], got["updated"],
                got["fact_rows"]) == want[:7]
        assert (got["fact_revenue"] is None) == (want[7] is None)
        if want[7] is not None:
            assert math.isclose(got["fact_revenue"], want[7], rel_tol=1e-9) or (
                math.isnan(got["fact_revenue"]) and math.isnan(want[7])
            )


def test_incoming_rows_are_stored_without_what_follows_from_them(spark, small, tmp_path):
    R.replay_run_log(spark, small, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/incoming/*").columns == ["file_name", *STANDARD_COLUMNS]
