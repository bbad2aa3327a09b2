"""Usage-record reports and reductions over the bronze usage table.

One subscriber line may hold a tenth or more of all records. Every per-line figure here is an
aggregate (partial aggregation combines each task's rows map-side before the shuffle) or a
ranked filter that Spark limits per task before the shuffle, so no line is gathered into a single
task. Distinct counts are planned by Spark as a two-level aggregate on (group, value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telco_lake.functions.dates import date_label, shift_days, week_bounds
from telco_lake.functions.parsing import opening_time, to_long, to_number
from telco_lake.operators.fingerprint import row_fingerprint
from telco_lake.operators.projection import preview, touch
from telco_lake.operators.quality import count_by_hour, freshness, hourly_floor
from telco_lake.operators.versions import latest_version, top_k_per_group
from telco_lake.schemas import USAGE_BRONZE_FIELDS

HOME_NETWORK = "27801"
# cause_for_record_closing values of partial records (the session continues).
PARTIAL_CLOSING_CAUSES = ("16", "17", "18")
WHITESPACE_EDGES = r"^\s+|\s+$"
RECORD_KEY = ("node_id", "local_sequence_number")


def bytes_sum(c: str) -> Column:
    """Sum of a byte-count text field; unparseable or NULL values add nothing (0 when none)."""
    return F.coalesce(F.sum(to_long(c)), F.lit(0)).cast("bigint")


def with_opening(usage: DataFrame) -> DataFrame:
    """Usage rows whose opening time parses, with it as ``_opened``."""
    return usage.withColumn("_opened", opening_time()).where(F.col("_opened").isNotNull())


def usage_per_subscriber_day(usage: DataFrame) -> DataFrame:
    """Records, sessions, bytes and connected seconds per subscriber line and opening day."""
    rows = with_opening(usage).where(F.col("msisdn").isNotNull())
    return rows.groupBy("msisdn", F.col("_opened").cast("date").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("charging_id").alias("sessions"),
        bytes_sum("volume_uplink").alias("uplink_bytes"),
        bytes_sum("volume_downlink").alias("downlink_bytes"),
        bytes_sum("total_volume").alias("total_bytes"),
        F.coalesce(F.sum(to_number("duration")), F.lit(0.0)).alias("duration_seconds"),
    )


def usage_per_cell_hour(usage: DataFrame) -> DataFrame:
    """Records, distinct subscribers and bytes per radio cell and opening hour."""
    rows = with_opening(usage)
    return rows.groupBy("lac_or_tac", "ci_or_eci",
                        F.date_trunc("hour", "_opened").alias("usage_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msisdn").alias("subscribers"),
        bytes_sum("total_volume").alias("total_bytes"),
    )


def roaming_usage_by_country(usage: DataFrame, home_network: str = HOME_NETWORK) -> DataFrame:
    """Daily roaming records, subscribers and bytes per visited network, labelled with the
    network's most frequent country name (ties: smallest text)."""
    roaming = usage.where(F.col("mccmnc").isNotNull() & (F.col("mccmnc") != home_network))
    name = F.regexp_replace(F.col("country_name"), WHITESPACE_EDGES, "")
    names = (roaming.where(F.col("country_name").isNotNull())
             .groupBy("mccmnc", name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("mccmnc").agg(
                 F.min(F.struct((-F.col("n")).alias("k"), F.col("name"))).alias("_best"))
             .select("mccmnc", F.col("_best.name").alias("country_name")))
    daily = with_opening(roaming).groupBy(
        "mccmnc", F.col("_opened").cast("date").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msisdn").alias("subscribers"),
        bytes_sum("total_volume").alias("total_bytes"),
    )
    return daily.join(names, "mccmnc", "left").select(
        "mccmnc", "usage_date", "country_name", "records", "subscribers", "total_bytes")


def normalized_apn(c: str = "access_point_name_ni") -> Column:
    """Access point name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), WHITESPACE_EDGES, ""))


def usage_by_apn(usage: DataFrame) -> DataFrame:
    """Records, distinct subscribers and bytes per normalised access point name."""
    return usage.groupBy(normalized_apn().alias("apn")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msisdn").alias("subscribers"),
        bytes_sum("total_volume").alias("total_bytes"),
    )


def top_subscribers_by_volume(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest lines of each day by bytes; ties at the cut are kept."""
    totals = (with_opening(usage).where(F.col("msisdn").isNotNull())
              .groupBy(F.col("_opened").cast("date").alias("usage_date"), "msisdn")
              .agg(bytes_sum("total_volume").alias("total_bytes")))
    return top_k_per_group(totals, ["usage_date"], F.col("total_bytes").desc(), k) \
        .select("usage_date", "msisdn", "total_bytes", F.col("rank").cast("int"))


def usage_by_calendar_week(usage: DataFrame) -> DataFrame:
    """Weekly totals labelled with Monday-to-Sunday bounds as the calendar dimension shows them."""
    start, end = week_bounds(F.col("_opened").cast("date"))
    return with_opening(usage).groupBy(
        date_label(start, "%Y-%m-%d").alias("week_start_date"),
        date_label(end, "%Y-%m-%d").alias("week_end_date"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("msisdn").alias("subscribers"),
        bytes_sum("total_volume").alias("total_bytes"),
    )


def usage_exact_duplicates(usage: DataFrame) -> DataFrame:
    """Row contents occurring more than once (all columns equal, NULL equal to NULL).

    Rows are grouped by their content fingerprint, so only the fingerprint and the five
    reported columns cross the shuffle, not whole rows.
    """
    shown = ["node_id", "local_sequence_number", "charging_id", "rec_created", "output_filename"]
    copies = (usage.select(row_fingerprint(usage).alias("_row"), *shown)
              .groupBy("_row").agg(*[F.any_value(c).alias(c) for c in shown],
                                   F.count(F.lit(1)).alias("copies")))
    return copies.where(F.col("copies") > 1).select(*shown, "copies")


def usage_latest_record_version(usage: DataFrame) -> DataFrame:
    """One row per charging record (node, local sequence number): its latest load."""
    return latest_version(usage, list(RECORD_KEY), ["rec_created"])


def usage_file_summary(usage: DataFrame) -> DataFrame:
    """Per decoded file: rows, distinct records, load-time and opening-time ranges, repeats.

    Three aggregation levels - row contents (by fingerprint), then records, then files - each
    combined map-side; whole rows never cross the shuffle.
    """
    opened = opening_time()
    contents = (usage.select("output_filename", *RECORD_KEY, "rec_created",
                             opened.alias("_opened"), row_fingerprint(usage).alias("_row"))
                .groupBy("output_filename", *RECORD_KEY, "_row")
                .agg(F.count(F.lit(1)).alias("_n"), F.any_value("rec_created").alias("rec_created"),
                     F.any_value("_opened").alias("_opened")))
    per_record = contents.groupBy("output_filename", *RECORD_KEY).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("rec_created").alias("_first_loaded"),
        F.max("rec_created").alias("_last_loaded"),
        F.min("_opened").alias("_first_opening"),
        F.max("_opened").alias("_last_opening"),
    )
    return per_record.groupBy("output_filename").agg(
        F.max("node_id").alias("node_id"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("_first_loaded").alias("first_loaded"),
        F.max("_last_loaded").alias("last_loaded"),
        F.min("_first_opening").alias("first_opening"),
        F.max("_last_opening").alias("last_opening"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def closing_time(opened: Column, duration: Column) -> Column:
    """Opening time plus a duration in (possibly fractional) seconds, to the microsecond."""
    micros = F.round(duration * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_micros(F.unix_micros(opened) + micros)


def usage_sessions_assembled(usage: DataFrame) -> DataFrame:
    """One row per charging id from its partial records (latest load of each record)."""
    records = usage_latest_record_version(usage)
    opened = opening_time()
    cause = F.col("cause_for_record_closing")
    return records.groupBy("charging_id").agg(
        F.count(F.lit(1)).alias("partial_records"),
        F.max("msisdn").alias("msisdn"),
        F.min(opened).alias("first_opening"),
        F.max(closing_time(opened, to_number("duration"))).alias("last_closing"),
        bytes_sum("total_volume").alias("total_bytes"),
        F.coalesce(F.bool_or(cause.isNotNull() & ~cause.isin(*PARTIAL_CLOSING_CAUSES)),
                   F.lit(False)).alias("closed"),
    )


def usage_missing_subscriber(usage: DataFrame) -> DataFrame:
    """One row per usage row and identity column (imsi, msisdn) that is NULL."""
    failed = F.filter(F.array(
        F.when(F.col("imsi").isNull(), F.lit("imsi")),
        F.when(F.col("msisdn").isNull(), F.lit("msisdn")),
    ), lambda x: x.isNotNull())
    return (usage.where(F.col("imsi").isNull() | F.col("msisdn").isNull())
                 .select(F.explode(failed).alias("check_column"), "charging_id",
                         "local_sequence_number", "node_id", "rec_created"))


def hourly_load_counts(usage: DataFrame) -> DataFrame:
    """Rows per load hour (``yyyy-MM-dd HH`` of ``rec_created``)."""
    return count_by_hour(usage, "rec_created")


def low_volume_load_hours(usage: DataFrame, minimum: int = 100_000) -> DataFrame:
    """Load hours with rows but fewer than ``minimum``."""
    return hourly_floor(usage, "rec_created", minimum)


def missing_load_hours(usage: DataFrame) -> DataFrame:
    """Whole hours between the first and last load hour in which nothing was loaded.

    The hour grid is generated with ``range`` from the two bounds (bounded by the time span,
    not by the data) and anti-joined with the distinct loaded hours.
    """
    spark = usage.sparkSession
    hour = F.floor(F.unix_seconds("rec_created") / 3600)  # since 1970, whatever the time zone
    bounds = usage.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "load_hour string")
    grid = spark.range(bounds["lo"], bounds["hi"] + 1).select(F.col("id").alias("h"))
    loaded = usage.select(hour.alias("h")).where(F.col("h").isNotNull()).distinct()
    return (grid.join(loaded, "h", "left_anti")
                .select(F.date_format(F.timestamp_seconds(F.col("h") * 3600), "yyyy-MM-dd HH")
                        .alias("load_hour")))


def usage_freshness(usage: DataFrame, now: dt.datetime | None = None,
                    warn_after: dt.timedelta = dt.timedelta(hours=1),
                    error_after: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Age of the newest load and pass/warn/error."""
    return freshness(usage, "rec_created", now, warn_after, error_after).select(
        "max_loaded_at", "age_seconds", "status")


def usage_high_water_mark(usage: DataFrame) -> DataFrame:
    """The latest load time and the start of the one-day lookback before it."""
    return usage.agg(F.max("rec_created").alias("high_water_mark")).select(
        "high_water_mark", shift_days("high_water_mark", -1).alias("lookback_start"))


def late_arriving_usage(usage: DataFrame) -> DataFrame:
    """Per load day: rows, rows loaded over 24 hours after opening, unparsed opening times,
    and the greatest whole-hour delay."""
    opened = opening_time()
    delay_micros = F.unix_micros("rec_created") - F.unix_micros(opened)
    return usage.groupBy(F.col("rec_created").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_micros > F.lit(24 * 3_600_000_000)).alias("late_rows"),
        F.count_if(opened.isNull()).alias("unparsed_rows"),
        F.max(F.floor(delay_micros / F.lit(3_600_000_000))).cast("bigint").alias(
            "max_delay_hours"),
    )


def approx_distinct_subscribers_per_hour(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lines per opening hour (HyperLogLog++, relative s.d. ``rsd``)."""
    return with_opening(usage).groupBy(
        F.date_trunc("hour", "_opened").alias("usage_hour")).agg(
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("approx_subscribers"))


def approx_volume_quantiles_by_rat(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record volume per radio access type."""
    vol = to_long("total_volume")
    rows = usage.select("rat_type", vol.alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("rat_type").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")) \
        .select("rat_type", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def usage_sample_by_record_type(usage: DataFrame, fraction: float = 0.01, seed: int = 42,
                                fractions: dict[str, float] | None = None) -> DataFrame:
    """Bernoulli sample: each row kept independently with its stratum's probability.

    ``fractions`` maps a record type to its own probability; other strata (NULL included) use
    ``fraction``. A row is drawn by its place in its file, so the same seed and files give the
    same rows however the files are split into tasks.
    """
    p = F.lit(fraction)
    if fractions:
        m = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(m[F.col("record_type")], p)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return usage.where(F.pmod(place, F.lit(1 << 30)) < p * (1 << 30))


DEFAULT_PREVIEW_COLUMNS = ("charging_id", "msisdn", "record_opening_time", "total_volume")


def usage_preview(usage: DataFrame, n: int = 20,
                  columns: Sequence[str] = DEFAULT_PREVIEW_COLUMNS) -> DataFrame:
    """Any ``n`` rows of the chosen columns."""
    return preview(usage, columns, n)


def usage_parse_quarantine(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split usage into rows with an unparseable opening time or duration (with the reason)
    and clean rows."""
    reason = F.concat_ws(",",
                         F.when(opening_time().isNull(), F.lit("record_opening_time")),
                         F.when(to_number("duration").isNull(), F.lit("duration")))
    marked = usage.withColumn("reason", reason)
    bad = marked.where(F.col("reason") != "")
    clean = marked.where(F.col("reason") == "").drop("reason")
    return bad, clean


def touch_updated_rows(usage: DataFrame, now: dt.datetime | None = None,
                       node_id: str = "SGW03") -> DataFrame:
    """Reset ``rec_updated`` to the run time for the rows of one gateway node."""
    return touch(usage, now, F.col("node_id") == node_id).select(*USAGE_BRONZE_FIELDS)



def usage_sessions_by_line(usage: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per line over the whole table: openings at most ``gap_minutes`` apart.

    Uses the skew-safe two-level sessionization, so the heaviest line is spread over time
    buckets instead of being sorted in one task.
    """
    from telco_lake.operators.sessions import merge_intervals
    points = (with_opening(usage).where(F.col("msisdn").isNotNull())
              .select("msisdn", F.col("_opened").alias("start"), F.col("_opened").alias("last"),
                      F.lit(1).cast("bigint").alias("records"),
                      F.coalesce(to_long("total_volume"), F.lit(0)).cast("bigint")
                      .alias("total_bytes")))
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    return merge_intervals(points, "msisdn", "start", "last", gap_minutes * 60,
                           ["records", "total_bytes"]).select(
        "msisdn", "session_start", (F.col("session_last") + gap).alias("session_end"),
        F.col("records").cast("bigint"), F.col("total_bytes").cast("bigint"))


def usage_by_node_load_hour(usage: DataFrame) -> DataFrame:
    """Rows, distinct decoded files and bytes per gateway node and load hour, to spot a gateway
    whose files arrive late or not at all."""
    return usage.groupBy("node_id", F.date_format("rec_created", "yyyy-MM-dd HH")
                         .alias("load_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("output_filename").alias("files"),
        bytes_sum("total_volume").alias("total_bytes"),
    )
