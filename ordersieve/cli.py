"""Command line: run a job over a folder of tables, or start a long-running worker.

    python -m ordersieve run <job> <data_dir> <output_path>
    python -m ordersieve screen <intake> <work> <data_dir> [--interval 3]
    python -m ordersieve flow <intake> <work> <data_dir> [--interval 3]
    python -m ordersieve risk <data_dir> <work>
    python -m ordersieve drain <feed_path> <ledger_root> [--interval 3 seconds]
    python -m ordersieve refresh <ledger_root> <snapshot_root> [--interval 5]

``run`` writes the job's result as Parquet. ``screen`` keeps screening new order
messages, from the risk list and saved counters of ``data_dir`` and the change
log in its work folder; ``flow`` also upserts the verdicts into the ledger of
``data_dir`` and refreshes the reports after every batch; ``risk`` appends the accepted change requests of
``data_dir`` to that log, and the next batch follows them. ``drain`` keeps consuming screened
records into the ledger store; ``refresh`` republishes the dashboard reports
from that store every interval. With ``--kafka host:port``, ``screen``, ``flow``
and ``drain`` read the topic of that name instead of a folder. All need ``spark.checkpoint.dir`` set to a
folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordersieve.operators import ledger as LG
from ordersieve.operators import risk as R
from ordersieve.operators import validation as V
from ordersieve.plans import jobs
from ordersieve.plans.refresh import refresh_loop
from ordersieve.session import ensure_utc
from ordersieve.sources import tables as TB
from ordersieve.streaming.drain import LedgerStore, start_drain
from ordersieve.streaming.screener import screen_forever


def _broker(args: argparse.Namespace) -> dict | None:
    return {"kafka.bootstrap.servers": args.kafka} if args.kafka else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordersieve")
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    for name, does in (("screen", "keep screening new order messages"),
                       ("flow", "keep screening, upserting into the ledger and refreshing the reports")):
        screen = sub.add_parser(name, help=does)
        screen.add_argument("intake")
        screen.add_argument("work")
        screen.add_argument("data_dir", help="folder holding the tables to start from")
        screen.add_argument("--interval", type=float, default=3.0)
        screen.add_argument("--cycles", type=int, default=None)
        screen.add_argument("--kafka", help="host:port of a Kafka broker")
        screen.add_argument("--topic", help="Kafka topic that receives the verdicts")
    risk = sub.add_parser("risk", help="append accepted risk-list requests to the screener's change log")
    risk.add_argument("data_dir")
    risk.add_argument("work")
    drain = sub.add_parser("drain", help="consume screened records into the ledger store")
    drain.add_argument("feed_path")
    drain.add_argument("ledger_root")
    drain.add_argument("--base-dir", help="folder holding order_ledger.parquet to start from")
    drain.add_argument("--kafka", help="host:port of a Kafka broker")
    drain.add_argument("--interval", default="3 seconds")
    drain.add_argument("--compact-every", type=int, default=100, help="fold batches into a new base every N batches")
    refresh = sub.add_parser("refresh", help="republish the dashboard reports on an interval")
    refresh.add_argument("ledger_root")
    refresh.add_argument("snapshot_root")
    refresh.add_argument("--interval", type=float, default=5.0)
    refresh.add_argument("--cycles", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordersieve-{args.cmd}").getOrCreate()
    ensure_utc(spark)
    if args.cmd == "run":
        getattr(jobs, args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    elif args.cmd in ("screen", "flow"):
        def risk_list():
            return (R.seed_risk_countries(TB.risk_flags(spark, args.data_dir)),
                    R.read_change_log(spark, f"{args.work}/risk-changes"))

        ledger = LG.base_rows(TB.stored_ledger(spark, args.data_dir)) if args.cmd == "flow" else None
        screen_forever(spark, args.intake, args.work, risk_list, TB.velocity_state(spark, args.data_dir),
                       interval=args.interval, cycles=args.cycles, topic=args.topic, kafka_options=_broker(args),
                       ledger=ledger)
    elif args.cmd == "risk":
        R.append_to_change_log(V.validate_risk_updates(TB.risk_updates(spark, args.data_dir)),
                               f"{args.work}/risk-changes")
    elif args.cmd == "drain":
        store = LedgerStore(spark, f"{args.ledger_root}/ledger")
        if args.base_dir:
            store.ensure_base(LG.base_rows(TB.stored_ledger(spark, args.base_dir)))
        query = start_drain(spark, args.feed_path, store, args.ledger_root, available_now=False,
                            processing_time=args.interval, compact_every=args.compact_every,
                            kafka_options=_broker(args))
        query.awaitTermination()
    else:
        store = LedgerStore(spark, f"{args.ledger_root}/ledger")
        refresh_loop(store.current, args.snapshot_root, args.interval, args.cycles)


if __name__ == "__main__":
    main()
