"""Command line: run the daily batch, load days into a kept lake, replay the run log, or recompute the summaries.

    python -m lakeshore daily   --tables DIR --run-id N [--lake PATH] [--prefix P] [--landing DIR] [--master M]
    python -m lakeshore load    --tables DIR --lake PATH --prefix P [--days N] [--master M]
    python -m lakeshore stage   --lake PATH --prefix P --stage silver|gold|summaries [--master M]
    python -m lakeshore replay  --tables DIR --state PATH [--block-runs N] [--master M]
    python -m lakeshore summary --tables DIR [--lake PATH] [--prefix P] [--master M]

``--tables`` is a folder of Parquet tables (landing_files, landing_sales, batch_runs, fact_sales_base); ``--landing`` is a
folder of real CSV files. ``load`` goes on where a stopped one left off; ``stage`` runs one stage alone. Warehouse
credentials are never taken on the command line; use the Python API with properties from a secret store.
"""

from __future__ import annotations

import argparse

from lakeshore.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeshore")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", parents=[common], help="run one day end to end")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--run-id", type=int)
    daily.add_argument("--lake")
    daily.add_argument("--prefix")
    daily.add_argument("--landing")
    load = sub.add_parser("load", parents=[common], help="load the newest files into a kept lake (resumable)")
    load.add_argument("--tables", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--prefix", required=True)
    load.add_argument("--days", type=int, default=3)
    stage = sub.add_parser("stage", parents=[common], help="run one stage from the tables that a lake holds")
    stage.add_argument("--lake", required=True)
    stage.add_argument("--prefix", required=True)
    stage.add_argument("--stage", required=True, choices=["silver", "gold", "summaries"])
    replay = sub.add_parser("replay", parents=[common], help="rebuild the fact from the run log (resumable)")
    replay.add_argument("--tables", required=True)
    replay.add_argument("--state", required=True)
    replay.add_argument("--block-runs", type=int)
    summary = sub.add_parser("summary", parents=[common], help="recompute the customer and product summaries")
    summary.add_argument("--tables", required=True)
    summary.add_argument("--lake")
    summary.add_argument("--prefix")
    args = parser.parse_args(argv)

    spark = build_session("lakeshore", master=args.master)
    if args.command == "daily":
        from lakeshore.plans.daily import run_daily_batch

        fact = run_daily_batch(spark, args.tables, run_id=args.run_id, lake=args.lake, prefix=args.prefix, landing=args.landing)
        print(f"fact rows after the run: {fact.count()}")
    elif args.command == "load":
        from lakeshore.plans.kept_lake import load_days_into_kept_lake

        fact = load_days_into_kept_lake(spark, args.tables, lake=args.lake, prefix=args.prefix, days=args.days)
        print(f"fact rows after the loads: {fact.count()}")
    elif args.command == "stage":
        from lakeshore.plans.daily import open_lake
        from lakeshore.plans.kept_lake import run_stage

        run_stage(spark, open_lake(spark, args.lake, args.prefix), args.stage)
    elif args.command == "replay":
        from lakeshore.plans.replay import DEFAULT_BLOCK_RUNS, replay_run_log

        fact = replay_run_log(spark, args.tables, state_dir=args.state, block_runs=args.block_runs or DEFAULT_BLOCK_RUNS)
        print(f"fact rows after the replay: {fact.count()}")
    else:
        from lakeshore.plans.fact_reports import customer_summary, product_summary

        customers = customer_summary(spark, args.tables, lake=args.lake, prefix=args.prefix)
        products = product_summary(spark, args.tables, lake=args.lake, prefix=args.prefix)
        print(f"customers: {customers.count()}, products: {products.count()}")


if __name__ == "__main__":
    main()
