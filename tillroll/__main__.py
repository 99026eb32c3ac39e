"""Command line: ``python -m tillroll <command>`` (or through spark-submit).

Commands
  build     --source PATH [--format parquet|csv] --root ROOT
            Full batch build: staging, star schema, marts, checks, exports.
  maintain  --root ROOT
            Merge small files of the latest build; print the folders of outdated builds.
  load      --source PATH --root ROOT
            Merge new delivered files into an incremental store and refresh marts.
  stream    --landing DIR --root ROOT [--once]
            Stage files as they land in DIR (``--once``: catch up and stop).
  insights  --root ROOT
            Print the ad hoc findings from the latest published build.
  query     NAME --tables DIR [--rows N]
            Run one named query over a folder of tables and show its rows.

Set ``spark.checkpoint.dir`` to a folder every executor can reach; jobs
keep checkpoints there.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("tillroll").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail invoice-line analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    build.add_argument("--source", required=True, nargs="+")
    build.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    build.add_argument("--root", required=True)
    maintain = sub.add_parser("maintain")
    maintain.add_argument("--root", required=True)
    load = sub.add_parser("load")
    load.add_argument("--source", required=True, nargs="+")
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load.add_argument("--root", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--once", action="store_true")
    insights = sub.add_parser("insights")
    insights.add_argument("--root", required=True)
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "build":
        from tillroll.plans.warehouse import build_warehouse
        from tillroll.sources.lines import read_changing_lines

        row = build_warehouse(spark, read_changing_lines(spark, args.source, args.format), args.root).first()
        print(json.dumps(row.asDict(recursive=True), default=str, indent=2))
    elif args.command == "maintain":
        from tillroll.plans.upkeep import maintain_warehouse, outdated_folders

        maintain_warehouse(spark, args.root).show(truncate=False)
        print("\n".join(outdated_folders(spark, args.root)))
    elif args.command == "load":
        from tillroll.plans.incremental import LineStore, MartState, load_deliveries
        from tillroll.sources.lines import read_transactions

        store = LineStore(spark, args.root)
        loads = load_deliveries(store, read_transactions(spark, args.source, args.format))
        MartState(store).refresh()
        print(json.dumps({"loads": loads}))
    elif args.command == "stream":
        from tillroll.streaming.lines import catch_up, start_line_stream

        store_root, checkpoint = f"{args.root}/store", f"{args.root}/checkpoint"
        if args.once:
            catch_up(spark, args.landing, store_root, checkpoint)
        else:
            start_line_stream(spark, args.landing, store_root, checkpoint).awaitTermination()
    elif args.command == "insights":
        from tillroll.plans.insights import print_insights
        from tillroll.plans.warehouse import load_mart
        from tillroll.schemas import MART_NAMES

        print_insights({name: load_mart(spark, args.root, name) for name in MART_NAMES})
    elif args.command == "query":
        from tillroll.plans import jobs

        getattr(jobs, args.name)(spark, args.tables).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
