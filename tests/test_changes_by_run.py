"""What the run log changes: summary measures run by run, rows to publish, and sales recovered from rejected files, each
against plain Python over the replayed fact."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.headers import file_layouts
from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.plans import publish_changes, recovery, replay, summary_drift
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.plans.merge_reports import incoming
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA, STANDARD_COLUMNS
from lakeshore.sources.tables import read_table


@pytest.fixture(scope="module")
def states(tmp_path_factory):
    """A state folder for each scale, so that the log is replayed once and then read back."""
    return defaultdict(lambda: str(tmp_path_factory.mktemp("replay")))


def _key(row):
    return tuple(row[k] for k in FACT_KEY)


def _rows(df) -> Counter:
    """Rows as a multiset; NaN equals NaN."""
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*FACT_COLUMNS).collect())


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def _measures(lines, others):
    """A summary's measures over some fact lines; ``others`` names the distinct counts."""
    def column(c):
        return [r[c] for r in lines if r[c] is not None]

    def add(values):
        return sum(values) if values else None

    def ratio(a, b):
        return None if a is None or not b else a / b

    quantity, price, total = column("quantity"), column("price"), column("total_price")
    unit = [r["total_price"] / r["quantity"] for r in lines if r["total_price"] is not None and r["quantity"]]
    orders = len(set(column("order_id")))
    found = {
        "total_orders": orders, "total_quantity": add(quantity), "avg_price": ratio(add(price), len(price)),
        "revenue": add(total), "avg_total": ratio(add(total), len(total)), "avg_unit": ratio(add(unit), len(unit)),
    }
    if others == "customer":
        return {
            "total_orders": orders, "avg_price": found["avg_price"], "total_quantity": found["total_quantity"], "revenue": found["revenue"],
            "avg_items_per_order": ratio(found["total_quantity"], orders), "avg_price_per_order": found["avg_total"],
            "avg_price_per_product": found["avg_unit"],
        }
    return {
        "total_orders": orders, "total_customers": len(set(column("customer_id"))), "total_quantity": found["total_quantity"],
        "avg_quantity": ratio(found["total_quantity"], len(quantity)), "avg_price": found["avg_price"],
        "avg_price_per_order": ratio(found["revenue"], found["total_quantity"]), "total_revenue": found["revenue"],
        "avg_revenue_per_order": found["avg_total"], "avg_revenue_per_unit": found["avg_unit"],
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summaries_drift_as_if_computed_after_each_run(spark, data_root, scale, states):
    source_dir = f"{data_root}/{scale}"
    found = {tuple(r)[:4]: r for r in summary_drift.summary_drift_between_runs(spark, source_dir, states[scale]).collect()}
    lines = defaultdict(list)
    for r in incoming(landing_files(spark, source_dir), landing_sales(spark, source_dir)).collect():
        lines[r["file_name"]].append(r.asDict())
    ids = {"customer": defaultdict(list), "product": defaultdict(list)}
    by_key = defaultdict(list)

    def insert(row):
        for summary, groups in ids.items():
            groups[row[f"{summary}_id"]].append(row)
        if None not in _key(row):
            by_key[_key(row)].append(row)

    for r in fact_base(spark, source_dir).collect():
        insert(r.asDict())
    expected = {}
    for run in (r for r in replay.read_ledger(spark, states[scale]) if r["applied"]):
        batch = lines[run["file_name"]]
        touched = {(s, r[f"{s}_id"]) for s in ids for r in batch}
        before = {(s, i): _measures(ids[s][i], s) if ids[s][i] else None for s, i in touched}
        stored = {_key(r) for r in batch if _key(r) in by_key}
        for r in batch:
            if _key(r) in stored:
                for row in by_key[_key(r)]:
                    row.update({c: r[c] for c in ("quantity", "price", "total_price")})
            else:
                insert(dict(r))
        for s, i in touched:
            for name, value in _measures(ids[s][i], s).items():
                expected[run["run_id"], s, i, name] = (before[s, i] and before[s, i][name], value)
    assert found.keys() == expected.keys()
    wrong = {k: (tuple(found[k]), e) for k, e in expected.items() if not (_close(found[k]["before"], e[0]) and _close(found[k]["after"], e[1]))}
    assert not wrong, list(wrong.items())[:5]
    last = replay.replay_run_log(spark, source_dir, states[scale])
    assert set(customer_summary(last).columns[1:]) | set(product_summary(last).columns[1:]) == {k[3] for k in found}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_copy_follows_the_fact(spark, data_root, scale, states, tmp_path):
    source_dir, warehouse = f"{data_root}/{scale}", f"{tmp_path}/warehouse"
    changes = publish_changes.warehouse_publish_changes(spark, source_dir, warehouse, states[scale])
    fact, base = _rows(replay.replay_run_log(spark, source_dir, states[scale])), _rows(fact_base(spark, source_dir))
    counts = {row: fact[row] - base[row] for row in {*fact, *base} if fact[row] != base[row]}
    found = {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in tuple(r)[:-1]): r["copies"] for r in changes.collect()}
    assert found == counts and min(counts.values()) < 0 < max(counts.values())
    assert _rows(read_table(spark, f"{warehouse}/tb_fact_sales", FACT_SCHEMA)) == fact
    assert publish_changes.warehouse_publish_changes(spark, source_dir, warehouse, states[scale]).count() == 0


def test_stopped_publish_is_completed(spark, small, tmp_path):
    """A publish that only got to replace some partitions, and a fact that lost a whole month."""
    fact = fact_base(spark, small)
    publish_changes.write_partitioned(fact, f"{tmp_path}/tb_fact_sales", ["Year", "Month"])
    year, month = fact.where("Month IS NOT NULL").select("Year", "Month").first()
    new = fact.where(~((F.col("Year") == year) & (F.col("Month") == month)) | F.col("Year").isNull()).withColumn("quantity", F.col("quantity") + 1)
    changes = publish_changes.row_changes(fact, new)
    publish_changes.apply_changes(spark, f"{tmp_path}/tb_fact_sales", changes.where("Month = '03' AND Year = '2024'"))
    publish_changes.publish_changes(spark, new, f"{tmp_path}")
    assert _rows(read_table(spark, f"{tmp_path}/tb_fact_sales", FACT_SCHEMA)) == _rows(new)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejected_files_are_recovered(spark, data_root, scale, states, tmp_path):
    source_dir = f"{data_root}/{scale}"
    found = _rows(recovery.recover_rejected_files(spark, source_dir, states[scale], f"{tmp_path}/lake"))
    fact = [r.asDict() for r in replay.replay_run_log(spark, source_dir, states[scale]).collect()]
    listing = landing_files(spark, source_dir)
    rejected = {r["file_name"] for r in file_layouts(listing).where("NOT silver_ok").collect()}
    names = {r["file_name"]: [re.sub("[^a-z]", "", n.lower()) for n in (r["header_line"] or "").split(",")[:7]] for r in listing.collect()}
    files = sorted((r["landed_at"], r["file_name"]) for r in listing.collect()
                   if r["file_name"] in rejected and all(c.replace("_", "") in names[r["file_name"]] for c in STANDARD_COLUMNS))
    assert files
    # The same lines under a proper header are typed by the ordinary load.
    fields = [*STANDARD_COLUMNS, "extra_field"]
    lines = landing_sales(spark, source_dir)
    for when, name in files:
        places = [names[name].index(c.replace("_", "")) for c in STANDARD_COLUMNS]
        own = lines.where(F.col("file_name") == name).select(*[F.col(fields[p]).alias(c) for p, c in zip(places, STANDARD_COLUMNS)], F.lit(None).cast("string").alias("extra_field"), "file_name")
        header = listing.where(F.col("file_name") == name).withColumn("header_line", F.lit(",".join(STANDARD_COLUMNS)))
        late = [{c: r[c] for c in FACT_COLUMNS} for r in incoming(header, own).collect()]
        newer = {_key(r) for r in fact if (r["sys_updated_at"] or r["sys_imported_at"] or dt.datetime.min) > when and None not in _key(r)}
        taken = [r for r in late if None in _key(r) or _key(r) not in newer]
        keys = {_key(r) for r in taken if None not in _key(r)}
        fact = [r for r in fact if _key(r) not in keys] + taken
    expected = Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in FACT_COLUMNS)) for r in fact)
    assert found == expected
