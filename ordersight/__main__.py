"""Command line: run the refresh job, a query, or a streaming job.

    python -m ordersight refresh --input /data/exports --output /data/warehouse
    python -m ordersight query top_customers --input /data/exports [--output /path --format parquet]
    python -m ordersight stream current_order_state --input /data/exports --work-dir /shared/feed \\
        [--continuous --trigger-seconds 60]

Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ordersight.plans import jobs, refresh
from ordersight.sources.exports import OrderExports
from ordersight.streaming import feed_jobs, sales_jobs

FEED_STREAMS = {
    "dedup_order_updates": feed_jobs.dedup_order_updates,
    "hourly_status_counts": feed_jobs.hourly_status_counts,
    "order_status_milestones": feed_jobs.order_status_milestones,
    "late_update_report": feed_jobs.late_update_report,
    "order_status_history": feed_jobs.order_status_history,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordersight", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and replace raw_orders, sales_summary, delivery_performance")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the exports")
    q = sub.add_parser("query", help="run one query; show it or write it")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--output")
    q.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    q.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    s = sub.add_parser("stream", help="run a streaming job over the feed or the orders export")
    s.add_argument("name", choices=[*FEED_STREAMS, "current_order_state", "current_delivery_performance", "streaming_sales_summary"])
    s.add_argument("--input", required=True, help="folder with the exports; the feed may be a folder of files")
    s.add_argument("--feed", help="feed location, if not <input>/order_updates.parquet")
    s.add_argument("--work-dir", required=True, help="shared folder for the checkpoint and output tables")
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    s.add_argument("--trigger-seconds", type=int, default=60)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ordersight {args.command}").getOrCreate()
    if args.command == "refresh":
        refresh.full_refresh(spark, args.input, args.output, fmt=args.format).show()
        return 0
    if args.command == "query":
        df = getattr(jobs, args.name)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").format(args.format).save(args.output)
        else:
            df.show(args.rows, truncate=False)
        return 0
    x = OrderExports(spark, args.input)
    run = {"available_now": not args.continuous, "trigger_seconds": args.trigger_seconds}
    if args.name == "streaming_sales_summary":
        query = sales_jobs.streaming_sales_summary(
            spark, x.path("orders"), args.work_dir, x.customers(), x.payments(), **run)
    elif args.name in ("current_order_state", "current_delivery_performance"):
        customers = x.customers() if args.name == "current_delivery_performance" else None
        query = feed_jobs.current_order_state(
            spark, args.feed or x.path("updates"), args.work_dir, x.orders(), customers, **run)
    else:
        query = FEED_STREAMS[args.name](spark, args.feed or x.path("updates"), args.work_dir, **run)
    if args.continuous:
        for q in query if isinstance(query, list) else [query]:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
