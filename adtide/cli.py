"""Command line for the three jobs: ``spark-submit adtide/cli.py ...`` with the
repository root on ``PYTHONPATH``, or ``python -m adtide.cli ...``.

    enrich   --events ROOT --impressions ROOT --first yyyyMMddHH [--last ...]
             --matched ROOT --unmatched ROOT [--rejected ROOT] [--strict]
    rollup   --report TABLE_OR_PATH --start yyyyMMdd --end yyyyMMdd --out ROOT
             [--partition-by client_id]
    publish  --lines ROOT --hour yyyyMMddHH --topic NAME (--brokers HOSTS | --outbox ROOT)

Log roots hold ``pday=yyyyMMdd/phour=HH/<file>`` text files (``.lzo`` is
read with the bundled LZO codec); a root ending in ``.parquet`` is read as
a log table with ``value, pday, phour, file_name`` columns instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from adtide.functions.hours import shift_ptime
from adtide.operators.lookback import MAX_LAG, MIN_LAG
from adtide.session import build_session


def _log_lines(spark: SparkSession, root: str, first: str, last: str, pattern: str) -> DataFrame:
    from adtide.sources.logs import read_log_table, read_text_log, scan_hours
    if root.endswith(".parquet"):
        return scan_hours(read_log_table(spark, root), first, last, pattern)
    return read_text_log(spark, root, first, last, pattern)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="adtide")
    sub = p.add_subparsers(dest="job", required=True)
    e = sub.add_parser("enrich")
    e.add_argument("--events", required=True)
    e.add_argument("--impressions", required=True)
    e.add_argument("--first", required=True)
    e.add_argument("--last")
    e.add_argument("--matched", required=True)
    e.add_argument("--unmatched", required=True)
    e.add_argument("--rejected")
    e.add_argument("--min-lag", type=int, default=MIN_LAG)
    e.add_argument("--max-lag", type=int, default=MAX_LAG)
    e.add_argument("--strict", action="store_true")
    r = sub.add_parser("rollup")
    r.add_argument("--report", required=True)
    r.add_argument("--start", required=True)
    r.add_argument("--end", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--partition-by", default="client_id")
    b = sub.add_parser("publish")
    b.add_argument("--lines", required=True)
    b.add_argument("--hour", required=True)
    b.add_argument("--topic", required=True)
    b.add_argument("--brokers")
    b.add_argument("--outbox")
    args = p.parse_args(argv)

    spark = build_session()
    if args.job == "enrich":
        from adtide.plans.enrich import run_enrich
        from adtide.sources.logs import BID_FILES, EVENT_FILES
        last = args.last or args.first
        events = _log_lines(spark, args.events, args.first, last, EVENT_FILES)
        bids = _log_lines(spark, args.impressions, shift_ptime(args.first, -args.max_lag),
                          shift_ptime(last, -args.min_lag), BID_FILES)
        hours = run_enrich(events, bids, args.first, last, args.matched, args.unmatched,
                           args.rejected, min_lag=args.min_lag, max_lag=args.max_lag,
                           strict=args.strict,
                           cache_parsed=not args.events.endswith(".parquet"))
        print(f"enriched {len(hours)} hour(s): {hours[0]}..{hours[-1]}")
    elif args.job == "rollup":
        from adtide.plans.rollup import run_rollup
        from adtide.sources.report import report_source
        days = run_rollup(report_source(spark, args.report), args.start, args.end, args.out,
                          args.partition_by)
        print(f"rolled up {len(days)} day(s)")
    else:
        from adtide.plans.publish import publish_lines
        lines = _log_lines(spark, args.lines, args.hour, args.hour, None)
        publish_lines(lines.select("value"), args.topic, args.brokers, args.outbox)
        print(f"published hour {args.hour}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
