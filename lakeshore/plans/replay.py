"""Replaying the run log: applying every successful run's file, in start order, to the stored fact.

Applying hundreds of daily upserts one after another would run hundreds of jobs, each rewriting part of the fact.
Instead, a block of consecutive runs is applied as one set-based job that gives exactly the same result:

* Whether a run applies only depends on the cardinality rule: it fails when a key it holds twice already exists,
  in the fact or in the file of an earlier applied run. The (run, earlier run) pairs that could make a run fail
  are found with one join of the repeated keys; they are run-log sized (bounded by the number of runs squared,
  not by the data), so the applied runs are then decided in order on the driver.
* Given the applied runs, the outcome per key follows: a stored key keeps its rows and takes the values of the
  last applied run that holds it; a new key takes the rows of the first applied run that holds it (its lineage
  and partition), updated by the last one; rows with a NULL key part are inserted by every applied run. Each of
  these is one aggregation or join on the key.

Blocks are written as they complete, with a ledger of the runs they covered, under a state folder. A stopped
replay resumes from the first run not in the ledger, so no run is applied twice across a restart.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.derive import row_hash
from lakeshore.operators.headers import file_layouts
from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.operators.merge import keyed, unkeyed
from lakeshore.operators.transforms import HASHED_COLUMNS, with_total_and_hash, with_update_marker, with_year_month
from lakeshore.plans.inputs import batch_runs, fact_base, landing_files, landing_sales, typed_landing
from lakeshore.plans.merge_reports import incoming
from lakeshore.plans.runlog import resolve_batch_files
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA, PARTITION_COLUMNS, STANDARD_COLUMNS, UPDATED_COLUMNS
from lakeshore.session import fresh_folder
from lakeshore.sources.tables import read_table, write_partitioned

# Runs applied per block: each block is one set-based job and one full fact version written, so fewer, larger
# blocks are cheaper (a year of daily runs fits one block); smaller blocks lose less work to a stop.
DEFAULT_BLOCK_RUNS = 400

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("load_time", T.TimestampType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("block", T.IntegerType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("applied", T.BooleanType(), False),
        T.StructField("inserted", T.LongType(), False),
        T.StructField("updated", T.LongType(), False),
        T.StructField("fact_rows", T.LongType(), True),
        T.StructField("fact_revenue", T.DoubleType(), True),
        T.StructField("fact_path", T.StringType(), False),
        T.StructField("fin", T.DoubleType(), False),
        T.StructField("nan", T.LongType(), False),
        T.StructField("pinf", T.LongType(), False),
        T.StructField("ninf", T.LongType(), False),
        T.StructField("nonnull", T.LongType(), False),
    ]
)

_COMPONENTS = ["fin", "nan", "pinf", "ninf", "nonnull"]


# ---------------------------------------------------------------------------------------------------------------
# Revenue as additive parts, so that a running total can be corrected by differences even when some line totals
# are NaN or infinite (a plain difference of sums could never leave NaN again).


def _parts(x: Column, times: Column | None = None) -> list[Column]:
    n = times if times is not None else F.lit(1)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return [
        (F.when(finite, x).otherwise(F.lit(0.0)) * n).alias("fin"),
        (F.when(F.isnan(x), F.lit(1)).otherwise(F.lit(0)) * n).cast("bigint").alias("nan"),
        (F.when(x == F.lit(float("inf")), F.lit(1)).otherwise(F.lit(0)) * n).cast("bigint").alias("pinf"),
        (F.when(x == F.lit(float("-inf")), F.lit(1)).otherwise(F.lit(0)) * n).cast("bigint").alias("ninf"),
        (F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) * n).cast("bigint").alias("nonnull"),
    ]


def _revenue(fin: Column, nan: Column, pinf: Column, ninf: Column, nonnull: Column) -> Column:
    return (
        F.when(nonnull == 0, F.lit(None).cast("double"))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .otherwise(fin)
    )


@dataclass
class Totals:
    rows: int
    parts: dict[str, float]

    def revenue(self) -> float | None:
        p = self.parts
        if p["nonnull"] == 0:
            return None
        if p["nan"] > 0 or (p["pinf"] > 0 and p["ninf"] > 0):
            return float("nan")
        if p["pinf"] > 0:
            return float("inf")
        if p["ninf"] > 0:
            return float("-inf")
        return p["fin"]


def fact_totals(fact: DataFrame) -> Totals:
    """Row count and revenue parts of a fact, in one aggregation."""
    parts = fact.select(*_parts(F.col("total_price"))).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in _COMPONENTS]
    ).collect()[0]
    return Totals(parts["rows"], {c: (parts[c] or 0) for c in _COMPONENTS})


# ---------------------------------------------------------------------------------------------------------------
# Deciding which runs of a block apply.


def decide_block(fact: DataFrame, source: DataFrame, apps: list, accepted: set[str]) -> dict[int, bool]:
    """Positions of the block's runs mapped to whether each applies (in order, against ``fact`` as it stands)."""
    files = sorted({a["file_name"] for a in apps if a["file_name"] in accepted})
    if not files:
        return {a["position"]: False for a in apps}
    src = keyed(source.where(F.col("file_name").isin(files)))
    repeated = src.groupBy("file_name", *FACT_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # One job finds both reasons a file can fail: a repeated key already stored (earlier_file NULL), or a repeated
    # key held by another file, which fails it if that file was applied earlier. Repeated keys are few, so both
    # sides are first cut down to them by semi joins (which can broadcast the repeated keys) before any distinct.
    repeated_keys = repeated.select(*FACT_KEY)
    in_fact = repeated.join(keyed(fact).select(*FACT_KEY), FACT_KEY, "left_semi").select(
        "file_name", F.lit(None).cast("string").alias("earlier_file")
    )
    held = src.select(F.col("file_name").alias("earlier_file"), *FACT_KEY).join(repeated_keys, FACT_KEY, "left_semi")
    in_files = repeated.join(held.distinct(), FACT_KEY).select("file_name", "earlier_file")
    hits_fact: set[str] = set()
    blockers: dict[str, set[str]] = {}
    for p in in_fact.unionByName(in_files).distinct().collect():
        if p["earlier_file"] is None:
            hits_fact.add(p["file_name"])
        else:
            blockers.setdefault(p["file_name"], set()).add(p["earlier_file"])
    applied_files: set[str] = set()
    decisions: dict[int, bool] = {}
    for a in sorted(apps, key=lambda r: r["position"]):
        name = a["file_name"]
        ok = name in accepted and name not in hits_fact and not (blockers.get(name, set()) & applied_files)
        decisions[a["position"]] = ok
        if ok:
            applied_files.add(name)
    return decisions


# ---------------------------------------------------------------------------------------------------------------
# Applying a block's runs as one job.


def apply_block(fact: DataFrame, source: DataFrame, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact after applying every run of ``applied`` (position, run_id, file_name, load_time) in position order,
    and per-position statistics: inserted rows, updated rows and revenue-part differences.

    ``applied`` holds at most one block of runs, so it is broadcast into the join with the incoming rows. Fingerprints of incoming
    rows are taken where rows have met the fact, as they would be most of what is shuffled."""
    events = source.join(F.broadcast(applied.select("position", "file_name", "load_time")), "file_name").withColumn(
        "sys_imported_at", F.col("load_time").cast("timestamp")
    )
    ev_k, ev_u = keyed(events), unkeyed(events)
    moved = [c for c in UPDATED_COLUMNS if c != "sys_hash"]
    last = F.struct(F.col("position"), *[F.col(c) for c in moved], F.col("sys_imported_at").alias("stamp"))
    per_key = ev_k.groupBy(*FACT_KEY).agg(F.min("position").alias("first"), F.max(last).alias("last"))

    def assign(c: str, updated: Column) -> Column:
        if c == "sys_hash":
            values = [F.col(f"last.{v}") if v in moved else F.col(v) for v in HASHED_COLUMNS]
            return F.when(updated, row_hash(*values)).otherwise(F.col(c)).alias(c)
        if c in moved:
            return F.when(updated, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
        if c == "sys_updated_at":
            return F.when(updated, F.col("last.stamp")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    stored_k = keyed(fact)
    stored_keys = stored_k.select(*FACT_KEY)
    kept = stored_k.join(per_key, FACT_KEY, "left")
    kept = kept.select(*[assign(c, F.col("last").isNotNull()) for c in FACT_COLUMNS])
    fresh = ev_k.join(per_key, FACT_KEY).where(F.col("position") == F.col("first")).join(stored_keys, FACT_KEY, "left_anti")
    fresh = fresh.select(*[assign(c, F.col("last.position") > F.col("first")) for c in FACT_COLUMNS if c != "sys_hash"])
    fresh = fresh.withColumn("sys_hash", row_hash(*HASHED_COLUMNS)).select(*FACT_COLUMNS)
    new_fact = kept.unionByName(unkeyed(fact).select(*FACT_COLUMNS)).unionByName(fresh).unionByName(
        ev_u.select(*FACT_COLUMNS)
    )
    return new_fact, _block_stats(stored_k, ev_k, ev_u)


def _block_stats(stored_k: DataFrame, ev_k: DataFrame, ev_u: DataFrame) -> DataFrame:
    """Per position: rows inserted, stored rows updated and the revenue-part change, from per-key event chains."""
    base_events = stored_k.select(*FACT_KEY, *_parts(F.col("total_price"))).groupBy(*FACT_KEY).agg(
        F.lit(0).alias("position"),
        F.count(F.lit(1)).alias("n"),
        F.lit(None).cast("double").alias("single"),
        *[F.sum(c).alias(c) for c in _COMPONENTS],
    )
    run_events = ev_k.select(*FACT_KEY, "position", "total_price", *_parts(F.col("total_price"))).groupBy(
        *FACT_KEY, "position"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("total_price").alias("single"),
        *[F.sum(c).alias(c) for c in _COMPONENTS],
    )
    cols = [*FACT_KEY, "position", "n", "single", *_COMPONENTS]
    chain = base_events.select(*cols).unionByName(run_events.select(*cols))
    w = Window.partitionBy(*FACT_KEY).orderBy("position")
    chain = chain.withColumns(
        {"rank": F.row_number().over(w), "rows_held": F.first("n").over(w.rowsBetween(Window.unboundedPreceding, 0))}
    )
    # After the first event of a key every later event rewrites all of the key's rows with its one value.
    later_parts = _parts(F.col("single"), F.col("rows_held"))
    state = chain.select(
        *FACT_KEY,
        "position",
        "rank",
        "n",
        "rows_held",
        *[F.when(F.col("rank") == 1, F.col(c)).otherwise(lp).alias(c) for c, lp in zip(_COMPONENTS, later_parts)],
    )
    prev = {c: F.coalesce(F.lag(c).over(w), F.lit(0)) for c in _COMPONENTS}
    deltas = state.select(
        "position",
        F.when(F.col("rank") == 1, F.col("n")).otherwise(F.lit(0)).alias("inserted"),
        F.when(F.col("rank") > 1, F.col("rows_held")).otherwise(F.lit(0)).alias("updated"),
        *[(F.col(c) - prev[c]).alias(c) for c in _COMPONENTS],
    ).where(F.col("position") > 0)
    null_rows = ev_u.select("position", F.lit(1).alias("inserted"), F.lit(0).alias("updated"), *_parts(F.col("total_price")))
    return deltas.unionByName(null_rows).groupBy("position").agg(
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("updated").cast("bigint").alias("updated"),
        *[F.sum(c).alias(c) for c in _COMPONENTS],
    )


# ---------------------------------------------------------------------------------------------------------------
# The resumable replay.


def read_ledger(spark: SparkSession, state_dir: str) -> list:
    """The committed ledger rows of a replay's state folder, in position order (empty when nothing committed).

    Each block's entries are written as their own Parquet folder; an interrupted write leaves no visible files."""
    return _newest(_ledger_rows(spark, state_dir))


def _ledger_rows(spark: SparkSession, state_dir: str) -> list:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{state_dir}/ledger/*").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _newest(rows: list) -> list:
    """The entries that the newest fact was built from: the last written one of each position, up to where they
    would go back to an older block (which a later replay has overtaken)."""
    latest: dict[int, Row] = {}
    for r in sorted(rows, key=lambda r: r["block"]):
        latest[r["position"]] = r
    chain: list = []
    for r in sorted(latest.values(), key=lambda r: r["position"]):
        if chain and r["block"] < chain[-1]["block"]:
            break
        chain.append(r)
    return chain


def _still_valid(ledger: list, applications: list) -> list:
    """The ledger's blocks that hold the same runs as the applications do now, up to the first that doesn't: an
    earlier run may have turned successful since, and everything after it has to be applied again."""
    now = {a["position"]: (a["run_id"], a["file_name"]) for a in applications}
    changed = min((r["block"] for r in ledger if now.get(r["position"]) != (r["run_id"], r["file_name"])), default=None)
    return ledger if changed is None else [r for r in ledger if r["block"] < changed]


def stored_incoming(listing: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """The typed incoming rows of a block's files, stored at ``path`` once, as every step of the block reads them.

    Only the file's name and the typed fields are stored. What follows from them is added where it is read: a fingerprint alone
    takes more room than the rest of a row."""
    typed = incoming(listing, lines).select("file_name", *STANDARD_COLUMNS)
    typed.write.parquet(path)
    files = listing.select("file_name", F.col("landed_at").cast("timestamp").alias("sys_imported_at"), F.col("landing_path").alias("sys_imported_from"))
    rows = listing.sparkSession.read.schema(typed.schema).parquet(path).join(F.broadcast(files), "file_name")
    return with_update_marker(with_year_month(with_total_and_hash(rows))).select("file_name", *FACT_COLUMNS)


def replay(
    spark: SparkSession,
    base: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    applications: list,
    state_dir: str,
    block_runs: int = DEFAULT_BLOCK_RUNS,
    stop_after_blocks: int | None = None,
) -> list:
    """Apply ``applications`` (rows of position, run_id, file_name, load_time) in position order to ``base``,
    block by block, resuming after the last committed block in ``state_dir`` whose runs are still the first ones of
    ``applications``. Returns the full ledger.

    ``stop_after_blocks`` ends the call early after that many new blocks, as a stop would (the next call resumes).
    """
    written = _ledger_rows(spark, state_dir)
    ledger = _still_valid(_newest(written), applications)
    done = {r["position"] for r in ledger}
    if ledger:
        last = ledger[-1]
        fact_path: str | None = last["fact_path"]
        rows, parts = last["fact_rows"], {c: last[c] for c in _COMPONENTS}
    else:
        fact_path = None
        start = fact_totals(base)
        rows, parts = start.rows, start.parts
    accepted = {r["file_name"] for r in file_layouts(listing).where("silver_ok").select("file_name").collect()}
    pending = sorted((a for a in applications if a["position"] not in done), key=lambda a: a["position"])
    blocks = [pending[i : i + block_runs] for i in range(0, len(pending), block_runs)]
    first_block = 1 + max((r["block"] for r in written), default=0)
    for number, apps in enumerate(blocks, start=first_block):
        if stop_after_blocks is not None and number - first_block >= stop_after_blocks:
            break
        fact = base if fact_path is None else read_table(spark, fact_path, FACT_SCHEMA)
        files = sorted({a["file_name"] for a in apps if a["file_name"] in accepted})
        block_listing = listing.where(F.col("file_name").isin(files))
        source = stored_incoming(
            block_listing, lines.where(F.col("file_name").isin(files)), f"{state_dir}/incoming/block-{number:05d}-{uuid.uuid4().hex[:8]}"
        )
        decisions = decide_block(fact, source, apps, accepted)
        applied = [a for a in apps if decisions[a["position"]]]
        stats: dict[int, dict] = {}
        if applied:
            plan = spark.createDataFrame(
                [(a["position"], a["run_id"], a["file_name"], a["load_time"]) for a in applied], APPLICATION_SCHEMA
            )
            new_fact, block_stats = apply_block(fact, source, plan)
            new_path = f"{state_dir}/facts/block-{number:05d}-{uuid.uuid4().hex[:8]}"
            write_partitioned(new_fact, new_path, PARTITION_COLUMNS)
            fact_path = new_path
            stats = {r["position"]: r.asDict() for r in block_stats.collect()}
        elif fact_path is None:
            fact_path = f"{state_dir}/facts/block-{number:05d}-{uuid.uuid4().hex[:8]}"
            write_partitioned(base, fact_path, PARTITION_COLUMNS)
        entries = []
        for a in apps:
            st = stats.get(a["position"], {})
            ok = decisions[a["position"]]
            inserted, updated = (st.get("inserted") or 0, st.get("updated") or 0) if ok else (0, 0)
            if ok:
                rows += inserted
                for c in _COMPONENTS:
                    parts[c] += st.get(c) or 0
            totals = Totals(rows, dict(parts))
            entries.append(
                (number, a["position"], a["run_id"], a["file_name"], ok, int(inserted), int(updated), int(rows),
                 totals.revenue(), fact_path, float(parts["fin"]), *[int(parts[c]) for c in _COMPONENTS[1:]])
            )
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.parquet(
            f"{state_dir}/ledger/block-{number:05d}-{uuid.uuid4().hex[:8]}"
        )
        names = [f.name for f in LEDGER_SCHEMA.fields]
        ledger.extend(Row(**dict(zip(names, e))) for e in entries)
    return sorted(ledger, key=lambda r: r["position"])


def log_applications(spark: SparkSession, source_dir: str) -> list:
    """The successful runs of the log in start order (ties by run id), each with its resolved file and start time.

    The run log holds one row per attempt, so this list is small (a few hundred rows a year)."""
    resolved = resolve_batch_files(batch_runs(spark, source_dir), landing_files(spark, source_dir))
    ok = resolved.where(F.col("state") == "success").select("run_id", "file_name", "started_at")
    ordered = ok.orderBy("started_at", "run_id").collect()
    return [
        {"position": i, "run_id": r["run_id"], "file_name": r["file_name"], "load_time": r["started_at"]}
        for i, r in enumerate(ordered, start=1)
    ]


def _state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or fresh_folder(spark, "replay")


def _final_fact(spark: SparkSession, ledger: list, base: DataFrame) -> DataFrame:
    return read_table(spark, ledger[-1]["fact_path"], FACT_SCHEMA) if ledger else base


def replay_run_log(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                   block_runs: int = DEFAULT_BLOCK_RUNS) -> DataFrame:
    """The fact rebuilt by applying every successful run of the log, in start order, to the stored fact.

    A run whose file is missing or rejected, or that breaks the cardinality rule against the fact as it stands,
    changes nothing. Progress is kept in ``state_dir`` (default: a new folder), so a rerun with the same folder
    resumes where a stopped replay ended."""
    state = _state_dir(spark, state_dir)
    base = fact_base(spark, source_dir)
    ledger = replay(spark, base, landing_files(spark, source_dir), landing_sales(spark, source_dir),
                    log_applications(spark, source_dir), state, block_runs)
    return _final_fact(spark, ledger, base)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("applied", T.BooleanType(), False),
        T.StructField("inserted", T.LongType(), False),
        T.StructField("updated", T.LongType(), False),
        T.StructField("fact_rows", T.LongType(), True),
        T.StructField("fact_revenue", T.DoubleType(), True),
    ]
)


def fact_history_by_run(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        block_runs: int = DEFAULT_BLOCK_RUNS) -> DataFrame:
    """The fact's size and revenue after every successful run of the log as it is replayed, with each run's
    inserts and updates (a skipped run repeats the previous totals)."""
    state = _state_dir(spark, state_dir)
    base = fact_base(spark, source_dir)
    ledger = replay(spark, base, landing_files(spark, source_dir), landing_sales(spark, source_dir),
                    log_applications(spark, source_dir), state, block_runs)
    # One entry per run of the log. The state folder may also hold entries that a later replay has overtaken.
    names = [f.name for f in HISTORY_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[name] for name in names) for r in ledger], HISTORY_SCHEMA)


def backfill_unprocessed_files(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               block_runs: int = DEFAULT_BLOCK_RUNS) -> DataFrame:
    """After the run-log replay, load every landed file that no successful run loaded, in landing order (stamped
    with its landing time), then recompute both summaries next to the fact. Returns the fact."""
    from lakeshore.plans.runlog import unprocessed_landing_files

    state = _state_dir(spark, state_dir)
    base = fact_base(spark, source_dir)
    apps = log_applications(spark, source_dir)
    pending = unprocessed_landing_files(spark, source_dir).orderBy("landed_at", "file_name").collect()
    apps += [
        {"position": len(apps) + i, "run_id": None, "file_name": r["file_name"], "load_time": r["landed_at"]}
        for i, r in enumerate(pending, start=1)
    ]
    ledger = replay(spark, base, landing_files(spark, source_dir), landing_sales(spark, source_dir), apps, state,
                    block_runs)
    fact = _final_fact(spark, ledger, base)
    summaries = f"{state}/summaries-{uuid.uuid4().hex[:8]}"
    customer_summary(fact).write.parquet(f"{summaries}/tb_customer_summary")
    product_summary(fact).write.parquet(f"{summaries}/tb_product_summary")
    return fact


def unloaded_sales_audit(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         block_runs: int = DEFAULT_BLOCK_RUNS) -> DataFrame:
    """Per landing file, the lines with a full key, and how many of them (and how much revenue) have no row in the fact
    although the whole run log was replayed. ``applied`` tells whether any run loaded the file."""
    listing, base = landing_files(spark, source_dir), fact_base(spark, source_dir)
    ledger = replay(spark, base, listing, landing_sales(spark, source_dir), log_applications(spark, source_dir),
                    _state_dir(spark, state_dir), block_runs)
    applied = sorted({r["file_name"] for r in ledger if r["applied"]})
    stored = keyed(_final_fact(spark, ledger, base)).select(*FACT_KEY).distinct().withColumn("stored", F.lit(True))
    lines = keyed(typed_landing(spark, source_dir)).select("file_name", *FACT_KEY, "total_price").join(stored, FACT_KEY, "left")
    missing = F.col("stored").isNull()
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("keyed_rows"), F.count(F.when(missing, 1)).alias("missing_rows"),
        F.sum(F.when(missing, F.col("total_price"))).alias("missing_revenue"),
    )
    return listing.join(counts, "file_name", "left").select(
        "file_name", F.col("file_name").isin(applied).alias("applied"), F.coalesce("keyed_rows", F.lit(0)).alias("keyed_rows"),
        F.coalesce("missing_rows", F.lit(0)).alias("missing_rows"), "missing_revenue",
    )
