"""Structured Streaming jobs: the monitor's fan-out, restarts, stream equals batch."""

import os

from pyspark.sql import functions as F

from airstream.operators import points as pt, readings as rd
from airstream.operators.minutes import MINUTE_COLUMNS, minute_averages
from airstream.streaming import jobs
from airstream.streaming.monitor import Monitor, MonitorSettings
from airstream.streaming.sources import landed_records
from tests.builders import T0, areas, envelope, records
from tests.compare import same_rows

BASE = (T0 // 60) * 60


def _batches(spark):
    """Made-up batches of one site: each list lands as one file, in bus-time order."""
    b0 = [envelope("Quan1", T0, 90, 90, 90), envelope("Quan3", T0 + 1, 50, 50, 50)]
    b1 = [envelope("Quan1", T0 + 70, 160, 160, 160), envelope(None, T0 + 71, 10, 10, 10)]
    b2 = [envelope("Quan1", T0 + 5, 300, 300, 300), envelope("Quan4", T0 + 130, 151, 151, 151)]
    out, offset = [], 0
    for i, vals in enumerate([b0, b1, b2]):
        secs = [BASE + 60 * i + k for k in range(len(vals))]
        df = records(spark, vals, bus_seconds=secs)
        out.append(df.withColumn("offset", F.col("offset") + offset))
        offset += len(vals)
    return out


def _land(batches, landing):
    for df in batches:
        df.coalesce(1).write.mode("append").parquet(landing)


def test_monitor_fans_out_each_batch_and_throttles(spark, out_dir):
    batches = _batches(spark)
    landing = os.path.join(out_dir, "landing")
    _land(batches, landing)
    clocks = {}
    attempts = []

    def clock(batch_id):
        return clocks.setdefault(batch_id, T0 + 10 * batch_id)

    def deliver(outbox, path):
        attempts.append(outbox.count())
        outbox.write.mode("append").parquet(path)
        return True

    recipients = spark.createDataFrame([(1, "ops@example.invalid")], "recipient_id BIGINT, address STRING")
    mon = Monitor(spark, os.path.join(out_dir, "job"), areas(spark, ["Quan1", "Quan3", "Quan4"]), recipients,
                  MonitorSettings(clock=clock, deliver=deliver, print_report=False))
    mon.run(landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1))
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = pt.to_points(minute_averages(rd.scored_records(everything), with_arrival=True))
    same_rows(mon.points_store().collect(), want.collect())
    fan = spark.read.parquet(os.path.join(out_dir, "job", "fanout")).orderBy("batch_id", "seq").collect()
    steps = [r.step for r in fan if r.step != "skip"]
    assert steps[:4] == ["report", "points", "breaches", "digest"]
    # Only the first breach is sent: later batches are within 900 s of it on the injected clock.
    assert attempts == [1]
    ledger = spark.read.parquet(os.path.join(out_dir, "job", "ledger")).collect()
    assert [(r.digest_id, r.delivered) for r in ledger] == [(1, True)]


def test_restart_resumes_from_checkpoint(spark, out_dir):
    batches = _batches(spark)
    landing = os.path.join(out_dir, "landing")
    _land(batches[:2], landing)
    def src():
        return landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1)

    jobs.run_changelog(src(), out_dir)
    _land(batches[2:], landing)
    jobs.run_changelog(src(), out_dir)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = minute_averages(rd.scored_records(everything)).select(*MINUTE_COLUMNS)
    same_rows(jobs.final_minutes(spark, out_dir).select(*MINUTE_COLUMNS).collect(), want.collect())


def test_line_protocol_escapes_tags_and_skips_nonfinite(spark):
    df = spark.createDataFrame(
        [("aqi_by_location", "a b,c=d", 60, 101.5, 1.0, 2.0, 3.0, float("nan"), 5.0, 6.0)],
        "measurement STRING, location STRING, minute BIGINT, aqi DOUBLE, pm2_5 DOUBLE, pm10 DOUBLE, no2 DOUBLE, "
        "co2 DOUBLE, temperature DOUBLE, humidity DOUBLE")
    line = pt.line_protocol(df).collect()[0].line
    assert line == ("aqi_by_location,location=a\\ b\\,c\\=d Humidity=6.0,NO2=3.0,PM10=2.0,PM2.5=1.0,"
                    "Temperature=5.0,AQI=101.5 60")


def test_watermark_drops_very_late_readings(spark, out_dir):
    # Made-up readings: two minutes two hours after T0, then one for T0 arriving later.
    first = records(spark, [envelope("Quan1", T0 + 7200, 70, 70, 70)], bus_seconds=[BASE + 7200])
    second = records(spark, [envelope("Quan1", T0 + 7230, 100, 100, 100)],
                     bus_seconds=[BASE + 7260]).withColumn("offset", F.col("offset") + 1)
    late = records(spark, [envelope("Quan1", T0 + 20, 208, 208, 208)],
                   bus_seconds=[BASE + 7320]).withColumn("offset", F.col("offset") + 2)
    landing = os.path.join(out_dir, "landing")
    _land([first, second, late], landing)
    src = landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1, dedupe=False)
    jobs.run_changelog(src, out_dir, watermark_delay="10 minutes")
    got = {(r.location, r.minute): (round(r.aqi_avg, 9), r.sample_count)
           for r in jobs.final_minutes(spark, out_dir).collect()}
    assert got == {("Quan1", T0 + 7200): (85.0, 2)}


def test_monitor_retries_a_failed_delivery_with_the_buffer(spark, out_dir):
    batches = _batches(spark)
    landing = os.path.join(out_dir, "landing")
    _land(batches, landing)
    calls = []

    def deliver(outbox, path):
        calls.append(outbox.count())
        if len(calls) == 1:
            raise RuntimeError("mail relay unavailable (made up for the test)")
        outbox.write.mode("append").parquet(path)
        return True

    recipients = spark.createDataFrame([(1, "ops@example.invalid")], "recipient_id BIGINT, address STRING")
    mon = Monitor(spark, os.path.join(out_dir, "job"), areas(spark, ["Quan1", "Quan3", "Quan4"]), recipients,
                  MonitorSettings(clock=lambda b: T0 + 1000 * b, deliver=deliver, print_report=False))
    mon.run(landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1))
    ledger = sorted(spark.read.parquet(os.path.join(out_dir, "job", "ledger")).collect(),
                    key=lambda r: r.attempt_batch_id)
    got = [(r.delivered, r.digest_id, r.breaches) for r in ledger]
    # Batch 1 fails; batch 2 retries with everything pending: Quan1's second minute (160) from batch 1,
    # and from batch 2 Quan1's first minute (running mean 195) and Quan4 (151).
    assert got == [(False, None, 1), (True, 1, 3)]


def test_command_line_runs_a_job(spark, data_root, capsys):
    from airstream.__main__ import main

    main(["job", "device_topic_names", "--data-dir", os.path.join(data_root, "sf0.001"), "--show", "2"])
    assert "airquality/sensor/" in capsys.readouterr().out


def test_monitor_restart_keeps_the_store_exact(spark, out_dir):
    batches = _batches(spark)
    landing = os.path.join(out_dir, "landing")
    recipients = spark.createDataFrame([(1, "ops@example.invalid")], "recipient_id BIGINT, address STRING")

    def monitor():
        return Monitor(spark, os.path.join(out_dir, "job"), areas(spark, ["Quan1"]), recipients,
                       MonitorSettings(clock=lambda b: T0 + 1000 * b, print_report=False))

    _land(batches[:2], landing)
    monitor().run(landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1))
    _land(batches[2:], landing)
    mon = monitor()
    mon.run(landed_records(spark, landing, glob="part-*.parquet", max_files_per_trigger=1))
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = pt.to_points(minute_averages(rd.scored_records(everything), with_arrival=True))
    same_rows(mon.points_store().collect(), want.collect())
    ledger = spark.read.parquet(os.path.join(out_dir, "job", "ledger")).orderBy("attempt_batch_id").collect()
    assert [r.digest_id for r in ledger if r.delivered] == list(range(1, len([r for r in ledger if r.delivered]) + 1))


def test_line_protocol_values_are_plain_decimals(spark):
    vals = [12345678.9, 0.00012, 1e-7, 0.0, 100.25, 3e25]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    got = [r.t for r in df.select(pt.decimal_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(vals, got):
        assert float(t) == v
    assert "E" not in got[0] and "E" not in got[1] and "E" not in got[2]


def test_late_files_and_folder_tables_lose_nothing(spark, out_dir):
    """Made-up records: a later file holds bus times hours older; the table is a folder of part files."""
    table = os.path.join(out_dir, "bus_records.parquet")
    for i, seconds in enumerate([BASE + 7200, BASE + 7260, BASE, BASE + 7200]):
        df = records(spark, [envelope("Quan1", seconds, 90, 90, 90)], bus_seconds=[seconds])
        df.withColumn("offset", F.lit(i % 3).cast("long")).coalesce(1).write.mode("append").parquet(table)
    jobs.scan_records(landed_records(spark, out_dir, max_files_per_trigger=1), out_dir)
    got = spark.read.parquet(os.path.join(out_dir, "records")).select("offset").collect()
    assert sorted(r.offset for r in got) == [0, 1, 2]
