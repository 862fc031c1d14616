"""Throttled alert digests.

Breaches accumulate in a buffer. At every non-empty micro-batch (a tick)
the buffer is sent as one digest if it is not empty and either nothing
was sent yet or at least `digest_interval_s` of batch clock passed since
the last successful send. A failed delivery keeps both the buffer and the
clock, so the next tick retries with whatever is pending then.

Each send time depends on the previous one; `schedule` finds them all by joins. What
grows with the data (breach logs, latest breach per location, rendered rows,
outbox) is computed with joins and grouped aggregates keyed by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.text import format_utc, html_escape
from airstream.operators import schedule
from airstream.operators.ranking import global_positions


def ticks(changelog: DataFrame, breach_log: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per non-empty batch: its clock and how many breaches it adds."""
    nonempty = changelog.select("batch_id").distinct()
    added = breach_log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return (nonempty.join(added, "batch_id", "left")
            .select("batch_id",
                    (F.col("batch_id") * F.lit(cfg.batch_s) + F.lit(cfg.batch_s)).alias("clock"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def attempts(tick_rows: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG, fail_mod: int | None = None) -> DataFrame:
    """Every digest attempt: attempt_id (in order), batch_id, sent_s, delivered,
    breaches pending, first_batch_id, digest_id (NULL when failed) and the
    batch of the previous delivery (`after_batch_id`). Attempts at batches that `fail_mod` divides fail."""
    delivers = F.col("batch_id") % F.lit(fail_mod) != 0 if fail_mod else F.lit(True)
    tried = schedule.attempts(tick_rows.withColumns({"interval_s": F.lit(cfg.digest_interval_s).cast("long"), "delivers": delivers}))
    if not fail_mod:
        return tried.withColumn("attempt_id", F.col("digest_id"))
    return global_positions(tried, [F.col("batch_id")], "attempt_id")


def sends(attempt_rows: DataFrame) -> DataFrame:
    """Delivered attempts: one row per digest."""
    return attempt_rows.filter(F.col("delivered")).select(
        "digest_id", "batch_id", "sent_s", "first_batch_id", "breaches", "after_batch_id")


def covered_breaches(breach_log: DataFrame, send_rows: DataFrame) -> DataFrame:
    """Breach log rows tagged with the digest that delivered them.

    A digest delivers every breach from its first pending batch to the batch
    that sent it, so it is spread over these batch ids and joined on equality.
    """
    cover = send_rows.select("digest_id", F.explode(F.sequence("first_batch_id", "batch_id")).alias("batch_id"))
    return breach_log.join(cover, "batch_id")


def latest_per_location(covered: DataFrame) -> DataFrame:
    """Per (digest, location): the covered breach of the largest batch, then
    minute (arrival order, not size), and the location's first batch."""
    return (covered.groupBy("digest_id", "location")
            .agg(F.max_by(F.struct("batch_id", "minute", "aqi", "level"),
                          F.struct("batch_id", "minute")).alias("b"),
                 F.min("batch_id").alias("first_batch_id"))
            .select("digest_id", "location", "b.batch_id", "b.minute", "b.aqi", "b.level", "first_batch_id"))


def row_html(cfg: AqiConfig = DEFAULT_CONFIG):
    colour = F.when(F.col("level") == F.lit(cfg.danger_label), F.lit(cfg.danger_colour)).otherwise(
        F.lit(cfg.warning_colour))
    cell = '<td style="padding:8px">'
    return F.concat(F.lit('<tr style="background:'), colour, F.lit(';">'),
                    F.lit(cell), html_escape(F.col("location")), F.lit("</td>"),
                    F.lit(cell), F.call_function("format_number", F.col("aqi"), F.lit("0.0")), F.lit("</td>"),
                    F.lit(cell), F.col("level"), F.lit("</td></tr>"))


def entries(latest: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ordered digest rows: by first covered batch, then location."""
    w = Window.partitionBy("digest_id").orderBy("first_batch_id", "location")
    return latest.select("digest_id", F.row_number().over(w).alias("position"), "location", "aqi", "level",
                         row_html(cfg).alias("row_html"))


def counts(latest: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    return latest.groupBy("digest_id").agg(
        F.count(F.lit(1)).alias("location_count"),
        F.count_if(F.col("level") == F.lit(cfg.danger_label)).alias("danger_count"),
        F.count_if(F.col("level") == F.lit(cfg.warning_label)).alias("warning_count"))


def ordered_entries(entry_rows: DataFrame) -> DataFrame:
    """Per digest, its entries as an ordered array and its rows concatenated."""
    agg = entry_rows.groupBy("digest_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "location", "aqi", "level", "row_html"))).alias("e"))
    return agg.select(
        "digest_id",
        F.transform("e", lambda x: F.struct(x["location"].alias("location"), x["aqi"].alias("aqi"),
                                            x["level"].alias("level"))).alias("entries"),
        F.array_join(F.transform("e", lambda x: x["row_html"]), "").alias("rows_html"))


def render(send_rows: DataFrame, count_rows: DataFrame, ordered: DataFrame) -> DataFrame:
    """Mail subject (stamped 'HH:mm, dd/MM/yyyy' UTC) and HTML body per digest."""
    d = send_rows.join(count_rows, "digest_id").join(ordered, "digest_id")
    stamp = format_utc(F.col("sent_s"), "HH:mm, dd/MM/yyyy")
    figures = F.format_string("%d places need attention: %d at danger level, %d at warning level.",
                              F.col("location_count"), F.col("danger_count"), F.col("warning_count"))
    columns = "".join(f'<th scope="col">{name}</th>' for name in ("Place", "Mean index", "State"))
    body = F.concat(F.lit("<!doctype html><html><body><main><h1>Air quality digest</h1><p>"), figures,
                    F.lit(f"</p><table><thead><tr>{columns}</tr></thead><tbody>"), F.col("rows_html"),
                    F.lit("</tbody></table></main><footer>Sent automatically at "), stamp, F.lit(" UTC.</footer></body></html>"))
    subject = F.concat(F.lit("Places with poor air ("), stamp, F.lit(")"))
    return d.select("digest_id", "sent_s", subject.alias("subject"), body.alias("body"))


def outbox(rendered: DataFrame, recipients: DataFrame) -> DataFrame:
    """One outbox row per (digest, recipient): every recipient of the mailing list gets every digest."""
    people = recipients.select("recipient_id", "address")
    return rendered.crossJoin(people).select("digest_id", "recipient_id", "address", "subject", "body")
