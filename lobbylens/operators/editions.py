"""Daily version history (SCD Type 2) of the three reports.

A date's *edition* is a snapshot of the reports over all log lines up to that date. Every step starts
from daily peaks, so per-feed window and array sizes are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators.groups import top_n_per_group
from lobbylens.operators.reports import TOP_SERVERS
from lobbylens.sources.scratch import materialize


def _peak_versions(hourly_peaks: DataFrame) -> DataFrame:
    """Build heatmap and monthly peak versions. An observed hour yields cells for all weekdays."""

    def build_entry(report: str, label: Column, peak: Column) -> Column:
        return F.struct(
            F.lit(report).alias("report"), label.alias("label"), peak.alias("peak")
        )

    peak = F.col("peak")
    hour = clock.hour_label("hour_of_day")
    entries = [build_entry("months", clock.month_name(F.month("date")), peak)]
    for day_number, weekday in enumerate(clock.WEEKDAYS, start=1):
        cell_peak = F.when(clock.weekday("date") == day_number, peak).otherwise(0)
        entries.append(
            build_entry("heatmap", F.concat(F.lit(f"{weekday} "), hour), cell_peak)
        )

    cell_keys = ["feed", "report", "label"]
    by_date = Window.partitionBy(*cell_keys).orderBy("valid_from")
    previous_max = F.max(peak).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hourly_peaks.select("feed", "date", F.inline(F.array(*entries)))
        .groupBy(*cell_keys, F.col("date").alias("valid_from"))
        .agg(F.max(peak).alias("peak"))
        .withColumn("earlier", F.coalesce(previous_max, F.lit(-1)))
        .filter(peak > F.col("earlier"))
        .select(
            *cell_keys,
            "valid_from",
            F.lead("valid_from").over(by_date).alias("valid_to"),
            "peak",
        )
    )


def _top_server_versions(server_peaks: DataFrame, top_n: int) -> DataFrame:
    """Build the version history of the top servers.

    A server can enter the cumulative top N only from that day's top N. Peaks never decrease, so it
    re-enters only with a new peak, and each (server, peak) pair has a single validity interval.
    """

    def append_ranking(acc: Column, day: Column) -> Column:
        ranked = F.sort_array(F.concat(F.element_at(acc, -1), day["best"]))
        deduped = F.filter(
            ranked,
            lambda entry, pos: F.array_position(ranked["label"], entry["label"]) > pos,
        )
        return F.array_append(acc, F.slice(deduped, 1, top_n))

    entry = F.struct(
        (-F.col("peak")).alias("negated"), F.col("server_name").alias("label")
    )
    days = F.col("days")
    rankings = F.aggregate(
        F.slice(days, 2, F.size(days)), F.slice(days["best"], 1, 1), append_ranking
    )
    return (
        top_n_per_group(
            server_peaks, ["feed", "date"], [F.desc("peak"), "server_name"], top_n
        )
        .groupBy("feed", "date")
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
        .groupBy("feed")
        .agg(F.sort_array(F.collect_list(F.struct("date", "best"))).alias("days"))
        .select(
            "feed",
            days["date"].alias("dates"),
            F.posexplode(rankings).alias("pos", "chart"),
        )
        .withColumns(
            {"date": F.get("dates", "pos"), "next": F.get("dates", F.col("pos") + 1)}
        )
        .select("feed", "date", "next", F.inline("chart"))
        .groupBy("feed", "label", (-F.col("negated")).alias("peak"))
        .agg(
            F.min("date").alias("valid_from"),
            F.max_by("next", "date").alias("valid_to"),
        )
        .withColumn("report", F.lit("top_servers"))
    )


def report_versions(activity: DataFrame, top_n: int = TOP_SERVERS) -> DataFrame:
    """Return ``feed, report, label, valid_from, valid_to, peak`` for each version of a value."""
    groupings = [("feed", "date", "hour_of_day"), ("feed", "date", "server_name")]
    grouped = activity.groupingSets(
        groupings, "feed", "date", "hour_of_day", "server_name"
    )
    peaks = materialize(grouped.agg(F.max("online_players").alias("peak")))
    hourly_peaks, server_peaks = (
        peaks.dropna(subset=grouping[-1]) for grouping in groupings
    )
    return _peak_versions(hourly_peaks).unionByName(
        _top_server_versions(server_peaks, top_n)
    )
