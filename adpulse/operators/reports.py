"""Click and expose reports: one hash aggregation per report, described by a spec.

Each report groups events by exact key text (case, white space and Unicode kept, so hours
'3' and '03' are different groups) and computes its measures in one pass. Spark aggregates
partially inside each scan task before the shuffle, so a hot ad or media costs one row per
task and key, not one row per event.

Counting rules:

* ``exact`` - ``click_count`` counts action exactly ``click``, ``expose_count`` exactly
  ``expose``. Other actions count in neither but still create their group (JSON reports).
* ``non_click`` - ``click_count`` counts event type exactly ``click``; every other row,
  null included, is an expose (pipe and warehouse reports).
* ``events`` - one measure that counts rows of any action.
"""

from __future__ import annotations

from functools import reduce
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import nonblank, null_as_text


@dataclass(frozen=True)
class ReportSpec:
    """A report: output key columns, their source expressions, and a counting rule."""

    name: str
    keys: tuple  # (output name, source column name or Column)
    rule: str  # "exact", "non_click" or "events"
    action: str = "action"
    events_measure: str = "events"

    @property
    def key_names(self) -> list[str]:
        return [out for out, _ in self.keys]

    @property
    def measures(self) -> list[str]:
        if self.rule == "events":
            return [self.events_measure]
        return ["click_count", "expose_count"]

    @property
    def columns(self) -> list[str]:
        return self.key_names + self.measures

    @property
    def ddl(self) -> str:
        """Schema of the report's rows: text keys and bigint measures."""
        return ", ".join([f"{k} string" for k in self.key_names] + [f"{m} bigint" for m in self.measures])


@dataclass(frozen=True)
class NullAsText:
    """Key source: ``column`` with null turned into the text 'null' (so it joins literal 'null')."""

    column: str

    def to_column(self) -> Column:
        return null_as_text(self.column)


def _src(expr) -> Column:
    if isinstance(expr, str):
        return F.col(expr)
    if isinstance(expr, NullAsText):
        return expr.to_column()
    return expr


def measure_columns(spec: ReportSpec) -> list[Column]:
    """The aggregate expressions of a spec's counting rule."""
    action = F.col(spec.action)
    if spec.rule == "exact":
        return [F.count_if(action == F.lit("click")).alias("click_count"),
                F.count_if(action == F.lit("expose")).alias("expose_count")]
    if spec.rule == "non_click":
        is_click = action.eqNullSafe(F.lit("click"))
        return [F.count_if(is_click).alias("click_count"),
                F.count_if(~is_click).alias("expose_count")]
    if spec.rule == "events":
        return [F.count(F.lit(1)).alias(spec.events_measure)]
    raise ValueError(f"unknown counting rule {spec.rule!r}")


def build_report(events: DataFrame, spec: ReportSpec) -> DataFrame:
    """Group ``events`` by the spec's keys and compute its measures."""
    keys = [_src(src).alias(out) for out, src in spec.keys]
    return events.groupBy(*keys).agg(*measure_columns(spec))


def write_pipe_reports(events: DataFrame, writes: dict) -> None:
    """Builds pipe reports from one read of ``events``; ``writes`` maps each spec to what writes its report."""
    counts = build_report(events, PIPE_EVENT_COUNTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for spec, write in writes.items():
            write(sum_partial_counts(counts, spec))
    finally:
        counts.unpersist()


def sum_partial_counts(partials: DataFrame, spec: ReportSpec) -> DataFrame:
    """Roll appended per-batch partial rows up to one row per key (totals)."""
    sums = [F.sum(m).cast("bigint").alias(m) for m in spec.measures]
    return partials.groupBy(*spec.key_names).agg(*sums).select(*spec.columns)


_HOUR = (("log_date", "date"), ("log_hour", "hour"))

PLACEMENT_HOURLY = ReportSpec("placement_hourly", _HOUR + (
    ("media_id", "media_id"), ("media_name", "media_name"),
    ("video_resource_id", "video_resource_id"), ("video_name", "video_name"),
    ("scene_id", "scene_id"), ("style_id", "style_id")), "exact")

AD_SERVING_HOURLY = ReportSpec("ad_serving_hourly", _HOUR + (
    ("ad_id", "ad_id"), ("ad_name", "ad_name"), ("advertiser_id", "advertiser_id"),
    ("advertiser_name", "advertiser_name")), "exact")

AUDIENCE_HOURLY = ReportSpec("audience_hourly", _HOUR + (
    ("user_id", NullAsText("user_id")), ("media_id", "media_id"),
    ("media_name", "media_name"), ("advertiser_id", "advertiser_id"),
    ("advertiser_name", "advertiser_name"), ("ad_id", "ad_id"), ("ad_name", "ad_name"),
    ("scene_id", "scene_id"), ("style_id", "style_id"), ("platform", "platform"),
    ("province", "user_current_province"), ("city", "user_current_city"),
    ("sex", "ui_sex"), ("ctype", "ctype")), "exact")

DEVICE_ACTIVITY_HOURLY = ReportSpec("device_activity_hourly", _HOUR + (
    ("media_id", "media_id"), ("media_name", "media_name"), ("platform", "platform"),
    ("province", "user_current_province"), ("city", "user_current_city"),
    ("sex", "ui_sex")), "events", events_measure="dev_count")

MEDIA_INDUSTRY_HOURLY = ReportSpec("media_industry_hourly", _HOUR + (
    ("media_industry", "media_industry"), ("media_name", "media_name")),
    "events", events_measure="expose_count")

JSON_HOURLY_REPORTS = (PLACEMENT_HOURLY, AD_SERVING_HOURLY, AUDIENCE_HOURLY,
                       DEVICE_ACTIVITY_HOURLY, MEDIA_INDUSTRY_HOURLY)

PIPE_PLACEMENT_HOURLY = ReportSpec("pipe_placement_hourly", (
    ("log_date", "log_date"), ("log_hour", "log_hour"), ("media_id", "media_id"),
    ("video_resource_id", "video_resource_id"), ("video_name", "video_name"),
    ("scene_id", "scene_id"), ("style_id", "style_id")), "non_click", action="event_type")

PIPE_AD_SERVING_HOURLY = ReportSpec("pipe_ad_serving_hourly", (
    ("log_date", "log_date"), ("log_hour", "log_hour"), ("ad_id", "ad_id"),
    ("ad_name", "ad_name"), ("advertiser_id", "advertiser_id")), "non_click",
    action="event_type")

#: Ad-serving counts of each collector file, so that the counts of a faulty file can be taken out.
PIPE_AD_SERVING_BY_FILE = ReportSpec("pipe_ad_serving_by_file", (("file_name", "file_name"), *PIPE_AD_SERVING_HOURLY.keys),
                                     "non_click", action="event_type")

PIPE_HOURLY_REPORTS = (PIPE_PLACEMENT_HOURLY, PIPE_AD_SERVING_HOURLY)

# Counts by the keys of both pipe reports; each report is a sum of these rows.
PIPE_EVENT_COUNTS = ReportSpec("pipe_event_counts", tuple(dict.fromkeys(
    PIPE_PLACEMENT_HOURLY.keys + PIPE_AD_SERVING_HOURLY.keys)), "non_click", action="event_type")

AD_SERVING_DAILY = ReportSpec("ad_serving_daily", (
    ("log_date", "date"), ("ad_id", "ad_id"), ("ad_name", "ad_name"),
    ("advertiser_id", "advertiser_id"), ("advertiser_name", "advertiser_name")), "exact")

AD_DAILY = ReportSpec("ad_daily", (("log_date", "date"), ("ad_id", "ad_id")), "exact")

PLATFORM_ACTIVITY_DAILY = ReportSpec("platform_activity_daily", (
    ("log_date", "date"), ("platform", "platform")), "events")

AUDIENCE_REGION_DAILY = ReportSpec("audience_region_daily", (
    ("log_date", "date"), ("province", "user_current_province"),
    ("city", "user_current_city"), ("sex", "ui_sex")), "exact")


def ad_click_rate_daily(events: DataFrame) -> DataFrame:
    """Daily clicks, exposes and click-through rate per ad; differing ad names merge."""
    daily = build_report(events, AD_DAILY)
    rate = F.when(F.col("expose_count") > 0,
                  F.col("click_count").cast("double") / F.col("expose_count").cast("double"))
    return daily.withColumn("click_rate", rate)


def top_k_per_group(rows: DataFrame, group: str, order, k: int, item: str, buckets: int | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order``, ranked 1..k.

    Ranking runs in two levels so that no task sorts a whole group: rows are first cut to
    their top ``k`` within (group, hash bucket of ``item``), then the survivors (at most
    ``buckets * k`` per group) are ranked per group. ``order`` must end in a unique
    tie-breaker for the result to be deterministic.
    """
    n = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(n))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    kept = (rows.withColumn("_bucket", bucket)
            .withColumn("_local", F.row_number().over(local))
            .where(F.col("_local") <= k).drop("_bucket", "_local"))
    final = Window.partitionBy(group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_ads_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most exposed ads per event date, ties broken by ad id (code-point order).

    Events are first reduced to one row per date and ad (partial aggregation makes a hot
    ad cheap); the ranking then works on those rows in two levels (:func:`top_k_per_group`).
    """
    per_ad = events.groupBy(F.col("date").alias("log_date"), "ad_id").agg(
        F.count_if(F.col("action") == F.lit("expose")).alias("expose_count"))
    order = [F.col("expose_count").desc(), F.col("ad_id").asc()]
    ranked = top_k_per_group(per_ad, "log_date", order, k, item="ad_id")
    return ranked.select("log_date", F.col("rank").cast("int").alias("rank"), "ad_id", "expose_count")


def report_totals_check(events: DataFrame) -> DataFrame:
    """Per date and hour, the totals of the five hourly reports and whether they agree.

    Each report is built as it is published, then summed per date and hour. The events are
    read once for each report, so a caller with costly events should pass a written table.
    """
    def totals(report: DataFrame, name: str, measures) -> DataFrame:
        sums = F.create_map(*[x for m in measures for x in (F.lit(m), F.sum(m).cast("bigint"))])
        return report.groupBy("log_date", "log_hour").agg(sums.alias("sums")).withColumn("report", F.lit(name))

    rows = [totals(build_report(events, spec), spec.name, spec.measures) for spec in JSON_HOURLY_REPORTS]
    counted = events.select(F.col("date").alias("log_date"), F.col("hour").alias("log_hour"), F.lit(1).alias("events"))
    rows.append(totals(counted, "events", ["events"]))
    merged = reduce(DataFrame.unionByName, rows).groupBy("log_date", "log_hour").agg(
        F.map_from_entries(F.collect_list(F.struct("report", "sums"))).alias("of"))

    def total(name: str, measure: str) -> Column:
        return F.col("of")[name][measure]

    complete = total("events", "events")
    clicks, exposes = (total(PLACEMENT_HOURLY.name, m) for m in ("click_count", "expose_count"))
    agree = F.lit(True)
    for spec in JSON_HOURLY_REPORTS:
        expected = (clicks, exposes) if len(spec.measures) == 2 else (complete,)
        for measure, value in zip(spec.measures, expected, strict=True):
            agree &= total(spec.name, measure).eqNullSafe(value)
    return merged.select("log_date", "log_hour", complete.alias("complete_events"), clicks.alias("click_total"),
                         exposes.alias("expose_total"), agree.alias("consistent"))


def device_reach(events: DataFrame, keys, device: str = "device_fingerprint",
                 approx_lg_k: int | None = None, out: str = "device_reach") -> DataFrame:
    """Distinct non-blank ``device`` texts per group; 0 when a group has none.

    Exact mode counts distinct values with Spark's two-phase distinct aggregation (the
    values are shuffled by group *and* value, so a hot group is spread over many tasks).
    Approximate mode merges HLL sketches with ``2**approx_lg_k`` buckets: small groups
    keep a list of hash coupons and are counted exactly, large ones have a relative
    standard error of about ``1.04 / sqrt(2**approx_lg_k)``. Sketches combine map-side,
    so only one small sketch per task and group crosses the shuffle.
    """
    value = F.when(nonblank(device), F.col(device))
    key_cols = [_src(src).alias(name) for name, src in keys]
    if approx_lg_k is None:
        agg = F.count_distinct(value)
    else:
        agg = F.hll_sketch_estimate(F.hll_sketch_agg(value, approx_lg_k))
    return events.groupBy(*key_cols).agg(F.coalesce(agg.cast("bigint"), F.lit(0)).alias(out))
