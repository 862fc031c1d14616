"""Command line: run the continuous monitor or any batch job.

    python -m airstream monitor --data-dir /landing --out /shared/aqi/monitor \
        --warn 100 --danger 150 --digest-interval 900 --trigger "1 minute"
    python -m airstream job minute_averages --data-dir /landing --show 20
"""

from __future__ import annotations

import argparse
import importlib

from airstream.config import AqiConfig
from airstream.session import table_path
from airstream.sources.tables import BUS_RECORDS_SCHEMA, stream_table

JOB_MODULES = ["bus", "replay", "analytics", "archive", "frames", "messages", "streams", "forecast", "health"]


def _config(args: argparse.Namespace) -> AqiConfig:
    return AqiConfig(w_pm2_5=args.w_pm2_5, w_pm10=args.w_pm10, w_no2=args.w_no2, warn=args.warn,
                     danger=args.danger, digest_interval_s=args.digest_interval, readings_topic=args.topic)


def _find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"airstream.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airstream")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and tables")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="shuffle partitions (a stream keeps the count of its first start)")
    parser.add_argument("--w-pm2_5", dest="w_pm2_5", type=float, default=0.4)
    parser.add_argument("--w-pm10", dest="w_pm10", type=float, default=0.4)
    parser.add_argument("--w-no2", dest="w_no2", type=float, default=0.2)
    parser.add_argument("--warn", type=float, default=100.0)
    parser.add_argument("--danger", type=float, default=150.0)
    parser.add_argument("--digest-interval", type=int, default=900)
    parser.add_argument("--topic", default="airquality_raw")
    sub = parser.add_subparsers(dest="command", required=True)

    mon = sub.add_parser("monitor", help="the continuous job")
    mon.add_argument("--data-dir", required=True, help="folder with alert_areas and alert_recipients")
    mon.add_argument("--landing-dir", default=None, help="folder where bus record files land (default: data-dir)")
    mon.add_argument("--kafka", default=None, help="bootstrap servers; read the bus instead of landed files")
    mon.add_argument("--start", default=None, help="where a first run begins: latest, earliest or epoch seconds (default: latest on the bus, earliest for files)")
    mon.add_argument("--out", required=True, help="folder for the checkpoint, points, breaches, ledger, outbox")
    mon.add_argument("--trigger", default="availableNow", help='"availableNow" or an interval like "1 minute"')
    mon.add_argument("--watermark", default=None, help='event-time watermark, e.g. "10 minutes"')

    ingest = sub.add_parser("ingest", help="bridge landed messages and register frames to the bus table, continuously")
    ingest.add_argument("--data-dir", required=True, help="folder with sensor_messages, register_frames and sensor_sites")
    ingest.add_argument("--out", required=True, help="folder for the checkpoint and the bus table")
    ingest.add_argument("--trigger", default="availableNow", help='"availableNow" or an interval like "1 minute"')

    job = sub.add_parser("job", help="run one batch job and print or write its result")
    job.add_argument("name")
    job.add_argument("--data-dir", required=True)
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--write", default=None, help="write the result as Parquet to this new folder")

    args = parser.parse_args(argv)
    from airstream.session import build_session

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    if args.shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(args.shuffle_partitions)
    spark = build_session("airstream", master=args.master, conf=conf)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    cfg = _config(args)

    if args.command == "monitor":
        from airstream.plans import common
        from airstream.streaming.monitor import Monitor, MonitorSettings
        from airstream.streaming.sources import kafka_records, landed_records, start_positions

        start = args.start or ("latest" if args.kafka else "earliest")
        start = int(start) if start.isdigit() else start
        if args.kafka:
            records = kafka_records(spark, args.kafka, cfg, start)
        else:
            folder = args.landing_dir or args.data_dir
            landed = spark.read.schema(BUS_RECORDS_SCHEMA).parquet(folder if args.landing_dir else table_path(folder, "bus_records"))
            positions = start_positions(landed, start, f"{args.out}/start", cfg)
            records = landed_records(spark, args.landing_dir or args.data_dir, cfg,
                                     glob="*.parquet" if args.landing_dir else None,
                                     dedupe=args.watermark is None, positions=positions)
        mon = Monitor(spark, args.out, common.areas(spark, args.data_dir), common.read_recipients(spark, args.data_dir),
                      MonitorSettings(cfg=cfg, trigger=args.trigger, watermark_delay=args.watermark))
        query = mon.run(records)
        if query is not None and args.trigger != "availableNow":
            query.awaitTermination()
    elif args.command == "ingest":
        from airstream.plans import common
        from airstream.streaming.jobs import run_ingest

        query = run_ingest(stream_table(spark, args.data_dir, "sensor_messages"), stream_table(spark, args.data_dir, "register_frames"),
                           common.sites(spark, args.data_dir), args.out, cfg, args.trigger)
        if args.trigger != "availableNow":
            query.awaitTermination()
    else:
        df = _find_job(args.name)(spark, args.data_dir, cfg)
        if args.write:
            df.write.parquet(args.write)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
