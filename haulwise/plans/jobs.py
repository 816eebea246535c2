"""Start a job by name: ``trace``, ``milestone`` or ``cleanup``.

    python -m haulwise trace --sources DIR --state DIR --base-url URL \
        --customer-codes BLUPK,CRSTLN,HRBGT [--header "Authorization: Bearer ..."]
    python -m haulwise cleanup --sources DIR --state DIR [--retention-days 180]

``--sources`` holds the source tables as ``<name>.parquet``; ``--state`` is a
shared folder for the ledger, cursor log and per-run tables (the folder's
``delivery_ledger`` and ``sync_cursors`` tables seed it on first use).  The
tick's summary (or the cleanup counts) is printed as JSON lines and returned
to the caller; a transient failure exits with status 3 so schedulers can see
that the cursor was held.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from haulwise.operators.delivery import HttpTransport, RetryPolicy
from haulwise.plans.cleanup import cleanup
from haulwise.plans.feeds import FEEDS
from haulwise.plans.tick import State, TickOptions, run_tick
from haulwise.sources.tables import FreightSources, table_path

TRANSIENT_EXIT = 3


def _codes(text: str) -> tuple:
    """Comma-separated customer codes; items trimmed, blanks dropped."""
    return tuple(c.strip() for c in (text or "").split(",") if c.strip())


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="haulwise")
    ap.add_argument("job", choices=["trace", "milestone", "cleanup"])
    ap.add_argument("--sources", required=True)
    ap.add_argument("--state", required=True)
    ap.add_argument("--base-url", default="")
    ap.add_argument("--header", action="append", default=[])
    ap.add_argument("--customer-codes", default="")
    ap.add_argument("--run-started", default=None)
    ap.add_argument("--max-in-flight", type=int, default=5)
    ap.add_argument("--max-attempts", type=int, default=5)
    ap.add_argument("--timeout", type=float, default=30.0)
    ap.add_argument("--retention-days", type=int, default=180)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"haulwise-{args.job}").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{args.state.rstrip('/')}/work")
    state = State.at(
        spark, args.state,
        ledger_base=table_path(args.sources, "delivery_ledger"),
        cursor_base=table_path(args.sources, "sync_cursors"),
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    if args.job == "cleanup":
        counts, _ = cleanup(state.ledger, now, timedelta(days=args.retention_days))
        state.cursors.merge()
        for row in counts.collect():
            print(json.dumps(row.asDict()))
        return 0

    headers = tuple(tuple(h.split(":", 1)) for h in args.header)
    headers = tuple((k.strip(), v.strip()) for k, v in headers)
    base_url, timeout = args.base_url, args.timeout

    def transport():
        return HttpTransport(base_url, headers, timeout)

    options = TickOptions(
        customer_codes=_codes(args.customer_codes), max_in_flight=args.max_in_flight,
        retry=RetryPolicy(max_attempts=args.max_attempts),
    )
    started = args.run_started or now
    result = run_tick(spark, FEEDS[args.job], FreightSources.from_folder(spark, args.sources),
                      state, started, transport, options)
    print(json.dumps(result.summary, default=str))
    return TRANSIENT_EXIT if result.summary["status"] == "failed_transient" else 0


if __name__ == "__main__":
    sys.exit(main())
