"""What ad events say about campaigns, devices and the quality of the data itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import nonblank
from adpulse.operators.components import connected_components
from adpulse.schemas import DEVICE_RECORD, EVENT_KEYS, NOT_OBTAINED, REPORT_FIELDS
from adpulse.workspace import written

#: The details of a device or its user, among the columns of a device record.
DEVICE_DETAILS = [(out, src) for out, src in DEVICE_RECORD if out.startswith(("device_", "user_")) or out in ("province", "city")][1:]

#: Levels of campaign totals, from all events to one ad on one date.
CAMPAIGN_LEVELS = {
    "all": [], "date": ["log_date"], "advertiser": ["advertiser_id"], "advertiser_date": ["advertiser_id", "log_date"],
    "ad": ["advertiser_id", "ad_id"], "ad_date": ["advertiser_id", "ad_id", "log_date"],
}


def _counted(action: str):
    return F.count_if(F.col("action") == F.lit(action)).alias(f"{action}_count")


def campaign_reach_totals(events: DataFrame) -> DataFrame:
    """Clicks, exposes and distinct devices of each of the CAMPAIGN_LEVELS.

    Events are first counted per ad, date and device, so only those counts are repeated for the levels.
    """
    keys = ["advertiser_id", "ad_id", "log_date"]
    device = F.when(nonblank("device_fingerprint"), F.col("device_fingerprint")).alias("device")
    counts = events.withColumn("log_date", F.col("date")).groupBy(*keys, device).agg(_counted("click"), _counted("expose"))
    # What a level doesn't group by is 1 in its bit of the grouping id, from the last key up.
    ids = {sum(1 << i for i, k in enumerate(reversed(keys)) if k not in level): name for name, level in CAMPAIGN_LEVELS.items()}
    names = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    totals = counts.groupingSets([[F.col(k) for k in level] for level in CAMPAIGN_LEVELS.values()], *keys).agg(
        F.grouping_id().cast("int").alias("id"), F.sum("click_count").alias("click_count"), F.sum("expose_count").alias("expose_count"),
        F.count_distinct("device").alias("devices"))
    return totals.select(names[F.col("id")].alias("level"), *keys, "click_count", "expose_count", "devices")


def device_profiles(events: DataFrame) -> DataFrame:
    """For each device, when it was seen and the latest known value of each detail.

    A detail comes from the latest event (``event_ts``) that has it; of several at that time, the greatest text counts.
    """
    latest = [F.max(F.when(F.length(src) > 0, F.struct("event_ts", F.col(src).alias("value")))).alias(out) for out, src in DEVICE_DETAILS]
    found = events.where("event_ts IS NOT NULL").groupBy("device_fingerprint").agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"), *latest)
    details = [F.coalesce(F.col(out).getField("value"), F.lit(NOT_OBTAINED)).alias(out) for out, _ in DEVICE_DETAILS]
    return found.select("device_fingerprint", "first_seen", "last_seen", *details)


def event_field_quality(events: DataFrame) -> DataFrame:
    """For each event field, how many events lack it or have it blank, its distinct values, and the events lost by it alone."""
    lacking = F.filter(F.array(*[F.when(~nonblank(f), F.lit(f)) for f in REPORT_FIELDS]), lambda f: f.isNotNull())
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in EVENT_KEYS])
    # In a select of its own, the cause is found once per event; beside the explode, once per field of each event.
    caused = events.withColumn("cause", F.when(F.size(lacking) == 1, lacking[0]))
    cells = caused.select("cause", F.explode(fields).alias("cell"))
    # Counting each value first leaves one row for it, whatever its number of events.
    cause = F.count_if(F.col("cause") == F.col("cell.field")).alias("cause")
    values = cells.groupBy("cell.field", "cell.value").agg(F.count("*").alias("n"), cause)
    missing, filled = F.col("value").isNull(), nonblank("value")
    none = F.lit(0).cast("bigint")
    counts = values.groupBy("field").agg(
        F.sum(F.when(missing, F.col("n")).otherwise(none)).alias("missing"),
        F.sum(F.when(~missing & ~filled, F.col("n")).otherwise(none)).alias("blank"),
        F.sum(F.when(filled, F.col("n")).otherwise(none)).alias("filled"),
        F.count_if(filled).alias("distinct_values"), F.sum("cause").alias("sole_cause"))
    every = events.sparkSession.createDataFrame([(f, f in REPORT_FIELDS) for f in EVENT_KEYS], "field string, required boolean")
    return every.join(counts, "field", "left").na.fill(0)


def interest_click_lift(events: DataFrame) -> DataFrame:
    """Click rate per advertiser and viewer interest, and how it compares with the advertiser's rate over all events."""
    rate = F.try_divide("click_count", "expose_count")
    overall = events.groupBy("advertiser_id").agg(_counted("click"), _counted("expose")).select("advertiser_id", rate.alias("overall"))
    interests = F.array_distinct(F.filter(F.split("user_interest", ","), lambda part: part.rlike(r"[^\x00-\x20]")))
    rows = events.select("advertiser_id", "action", F.explode(interests).alias("interest"))
    rated = rows.groupBy("advertiser_id", "interest").agg(_counted("click"), _counted("expose")).withColumn("click_rate", rate)
    return rated.join(overall, "advertiser_id").withColumn("lift", F.try_divide("click_rate", "overall")).drop("overall")


def media_click_credit(events: DataFrame, days: int = 7) -> DataFrame:
    """Clicks per advertiser and medium, each shared among the advertiser's exposes on that device in the days before.

    Each expose opens an interval of ``days``. In the order of time, a running sum tells how many are open at a click
    and thus its share for each, and another one what an interval has gained from its start to its end. So no
    click is paired with exposes, and a busy device costs one sorted pass. Clicks without exposes go to a null medium.
    """
    pair = ["device_fingerprint", "advertiser_id"]
    timed = events.where("event_ts IS NOT NULL")
    exposes = timed.where("action = 'expose'").groupBy(*pair, "event_ts", "media_id").agg(F.count("*").alias("n"))
    clicks = timed.where("action = 'click'").groupBy(*pair, "event_ts").agg(F.count("*").alias("clicks"))

    def step(rows: DataFrame, time, turn: int, change, media, clicks) -> DataFrame:
        return rows.select(*pair, time.alias("at"), F.lit(turn).alias("turn"), change.cast("bigint").alias("change"), media.alias("media_id"), clicks.alias("clicks"))

    at, none = F.col("event_ts"), F.lit(0).cast("bigint")
    steps = step(exposes, at, 0, F.col("n"), F.col("media_id"), none)  # at the same time, exposes open first and close last
    steps = steps.union(step(clicks, at, 1, none, F.lit(None).cast("string"), F.col("clicks")))
    steps = steps.union(step(exposes, at + F.make_dt_interval(F.lit(days)), 2, -F.col("n"), F.col("media_id"), none))
    so_far = Window.partitionBy(*pair).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = steps.withColumn("open", F.sum("change").over(so_far))
    opened = opened.withColumn("share", F.coalesce(F.try_divide("clicks", "open"), F.lit(0.0)))
    gained = opened.withColumn("gained", F.sum("share").over(so_far)).withColumn("seen", F.sum("clicks").over(so_far))
    unseen = F.when((F.col("turn") == 1) & (F.col("open") == 0), F.col("clicks"))
    credit = F.when(F.col("turn") == 1, F.coalesce(unseen, F.lit(0)).cast("double")).otherwise(-F.col("change") * F.col("gained"))
    # Counted in whole clicks as well, since sums of shares that cancel out may not give exactly 0.
    touched = F.when(F.col("turn") == 1, F.coalesce(unseen, F.lit(0))).otherwise(-F.col("change") * F.col("seen"))
    sums = gained.groupBy("advertiser_id", "media_id").agg(F.sum(credit).alias("credit"), F.sum(touched).alias("touched"))
    return sums.where("touched > 0").drop("touched")


def device_identity_groups(events: DataFrame) -> DataFrame:
    """Devices that share a user or a MAC address, directly or through others, as one group for each person or household.

    Every user and address is tied to its first device only, so a user with many devices makes as many links, not
    all pairs. Blank ids and the text 'null' tie nothing.
    """
    def found(kind: str, column: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))

    # A device counts as an id of its own, which keeps those that share nothing.
    ids = F.explode(F.array(found("device", "device_fingerprint"), found("user", "user_id"), found("mac", "device_mac")))
    seen = events.where(nonblank("device_fingerprint")).select("device_fingerprint", ids.alias("found")).select("device_fingerprint", "found.*")
    seen = written(seen.where(nonblank("id") & ((F.col("id") != "null") | (F.col("kind") == "device"))).distinct(), "device_ids")
    firsts = seen.groupBy("kind", "id").agg(F.min("device_fingerprint").alias("first"))
    links = seen.join(firsts, ["kind", "id"]).select(F.col("device_fingerprint").alias("a"), F.col("first").alias("b"))
    groups = written(connected_components(links), "device_groups").toDF("device_fingerprint", "group_id")
    # All devices of a user are in one group, so the user counts where its first device is.
    users = firsts.where("kind = 'user'").groupBy(F.col("first").alias("device_fingerprint")).agg(F.count("*").alias("users"))
    sizes = groups.join(users, "device_fingerprint", "left").groupBy("group_id").agg(
        F.count("*").alias("group_devices"), F.coalesce(F.sum("users"), F.lit(0)).alias("group_users"))
    return groups.join(sizes, "group_id").select("device_fingerprint", "group_id", "group_devices", "group_users")


def media_traffic_watch(events: DataFrame, days: int = 7) -> DataFrame:
    """Events of each medium per hour, silent hours included, beside the mean of the same hour of the ``days`` before.

    Each hour's count is also added to the same hour of the days after it, so no hour is joined with earlier ones.
    A medium's hour is listed if it or one of those earlier hours has events. The mean is null in the first ``days``.
    """
    # Truncating to the hour would go through the session's time zone; a date and its hour don't.
    hour = F.to_date("event_ts").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("event_ts"))
    hours = events.where("event_ts IS NOT NULL").groupBy("media_id", hour.alias("hour")).agg(F.count("*").alias("n"))
    hours = written(hours, "media_hours")
    span = hours.agg(F.min("hour").alias("earliest"), F.max("hour").alias("latest"))
    later = hours.select("media_id", "hour", "n", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"))
    own = F.col("day") == 0
    sums = later.groupBy("media_id", (F.col("hour") + F.make_dt_interval("day")).alias("event_hour")).agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("events"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    earliest, latest = (span.select(c).scalar() for c in span.columns)
    usual = F.when(F.col("event_hour") >= earliest + F.make_dt_interval(F.lit(days)), F.col("before") / days)
    listed = sums.where(F.col("event_hour") <= latest).withColumn("usual_events", usual)
    return listed.select("media_id", "event_hour", "events", "usual_events", F.try_divide("events", "usual_events").alias("ratio"))
