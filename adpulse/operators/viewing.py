"""Viewing behaviour over ad events: sessions, frequency, retention, shared audiences, click matching.

A device can have any number of events. Each operator therefore first reduces a device's events to one row per
second, day or medium, so that what meets in one task is bounded by time or by the number of media.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.timeops import seconds_between


def device_sessions(events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each device's events grouped into sessions that end where it was silent for over ``gap_seconds``.

    Events without ``event_ts`` are left out. A silence of exactly the gap stays in the session.
    """
    moments = events.where("event_ts IS NOT NULL").groupBy("device_fingerprint", "event_ts").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("action") == "click").alias("clicks"))
    in_order = Window.partitionBy("device_fingerprint").orderBy("event_ts")
    silence = seconds_between(F.col("event_ts"), F.lag("event_ts").over(in_order))
    started = moments.withColumn("_starts", F.coalesce((silence > gap_seconds).cast("int"), F.lit(0)))
    numbered = started.withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("device_fingerprint", "_session").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).drop("_session")


def match_clicks_to_exposes(events: DataFrame) -> DataFrame:
    """For each click, the latest expose of the same ad on the same device that is not later than it."""
    pair = ["device_fingerprint", "ad_id"]
    message = F.struct("kafka_partition", "kafka_offset")
    moments = events.where("event_ts IS NOT NULL AND action IN ('click', 'expose')").groupBy(*pair, "event_ts").agg(
        F.collect_list(F.when(F.col("action") == "click", message)).alias("_clicks"),
        F.max(F.when(F.col("action") == "expose", F.col("event_ts"))).alias("_exposed"))
    latest = F.max("_exposed").over(Window.partitionBy(*pair).orderBy("event_ts"))
    clicks = moments.withColumn("expose_ts", latest).withColumn("_click", F.explode("_clicks"))
    return clicks.select("_click.kafka_partition", "_click.kafka_offset", *pair, F.col("event_ts").alias("click_ts"),
                         "expose_ts", seconds_between(F.col("event_ts"), F.col("expose_ts")).alias("seconds_since_expose"))


def ad_frequency_daily(events: DataFrame) -> DataFrame:
    """Per date, ad and number of exposes, the devices that were shown the ad that often."""
    per_device = events.where(F.col("action") == "expose").groupBy(
        F.col("date").alias("log_date"), "ad_id", "device_fingerprint").agg(F.count(F.lit(1)).alias("exposes"))
    return per_device.groupBy("log_date", "ad_id", "exposes").agg(F.count(F.lit(1)).alias("devices"))


def device_retention_daily(events: DataFrame) -> DataFrame:
    """Per first day of devices and days since then, how many of them were active, and their share."""
    days = events.where("event_ts IS NOT NULL").groupBy("device_fingerprint").agg(
        F.collect_set(F.to_date("event_ts")).alias("_days"))
    active = days.select(F.array_min("_days").alias("first_day"), F.explode("_days").alias("_day"))
    counts = active.groupBy("first_day", F.date_diff("_day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("devices"))
    all_devices = F.max("devices").over(Window.partitionBy("first_day"))  # all are active on their first day
    return counts.withColumn("return_rate", F.col("devices") / all_devices)


def media_audience_overlap(events: DataFrame) -> DataFrame:
    """Devices that two media both reached, for every pair of media that share any.

    Devices with the same media count together, so pairs are formed once per distinct set of media.
    """
    media = events.groupBy("device_fingerprint").agg(F.sort_array(F.collect_set("media_id")).alias("_media"))
    sets = media.groupBy("_media").agg(F.count(F.lit(1)).alias("_devices"))
    first = sets.select("_media", "_devices", F.posexplode("_media").alias("_at", "media_a"))
    rest = F.slice("_media", F.col("_at") + 1, F.size("_media"))
    pairs = first.select("_devices", "media_a", F.explode(rest).alias("media_b"))
    shared = pairs.groupBy("media_a", "media_b").agg(F.sum("_devices").alias("shared_devices"))
    # A medium paired with itself shares all its devices.
    own = F.when(F.col("media_a") == F.col("media_b"), F.col("shared_devices"))
    reached = shared.withColumn("devices_a", F.max(own).over(Window.partitionBy("media_a")))
    reached = reached.withColumn("devices_b", F.max(own).over(Window.partitionBy("media_b")))
    return reached.where("media_a <> media_b")


def ad_catalog(events: DataFrame) -> DataFrame:
    """The latest name and advertiser of each ad, by broker time, and how many versions of them it has had."""
    names = ["ad_name", "advertiser_id", "advertiser_name"]
    versions = events.groupBy("ad_id", *names).agg(F.max("kafka_ts").alias("_seen"))
    latest = versions.groupBy("ad_id").agg(F.max(F.struct("_seen", *names)).alias("_latest"), F.count(F.lit(1)).alias("versions"))
    return latest.select("ad_id", *[f"_latest.{n}" for n in names], "versions")
