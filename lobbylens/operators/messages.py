"""Render the monitor's decisions as log lines and alert emails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import log_line
from lobbylens.rules import DEFAULT_RULE, DEFAULT_WORDING, AlertRule, Wording

# Email subject template, and the length to which server names in it are truncated.
_SUBJECT_FORMAT = "%s: %s... has %s players"
_SUBJECT_NAME_LENGTH = 30


def poll_lines(
    rule: AlertRule = DEFAULT_RULE, wording: Wording = DEFAULT_WORDING
) -> Column:
    """Build a decision's array of log lines: one for an idle poll and three for an active one.

    Every active poll without an alert ends with the limit notice, even if it is below the threshold.
    """

    def format_lines(*messages: Column) -> Column:
        return F.array(
            *[log_line.format_line(F.col("poll_ts"), "INFO", msg) for msg in messages]
        )

    active_lines = format_lines(
        F.lit(wording.active),
        log_line.count_message(F.col("top_server"), F.col("top_players")),
        F.when(F.col("decision") == "alert", wording.alert).otherwise(
            wording.limit_notice(rule)
        ),
    )
    return F.when(F.col("top_players") > 0, active_lines).otherwise(
        format_lines(F.lit(wording.idle))
    )


def render_log_lines(
    decisions: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    wording: Wording = DEFAULT_WORDING,
) -> DataFrame:
    """Return one row per log line, numbered within its poll by ``seq``."""
    lines = F.posexplode(poll_lines(rule, wording)).alias("seq", "line")
    return decisions.select("poll_id", "feed", lines).select(
        "poll_id", "seq", "feed", "line"
    )


def build_alert_messages(
    alerts: DataFrame, feeds: DataFrame, wording: Wording = DEFAULT_WORDING
) -> DataFrame:
    """Build one message per alert and recipient. Addresses are not normalised or deduplicated."""
    subject = F.format_string(
        _SUBJECT_FORMAT,
        F.lit(wording.subject),
        F.substring("top_server", 1, _SUBJECT_NAME_LENGTH),
        "top_players",
    )
    recipients = F.posexplode(F.split("recipients", ",")).alias(
        "recipient_pos", "recipient"
    )
    return (
        alerts.withColumn("subject", subject)
        .join(feeds.select("feed", "recipients"), "feed")
        .select("*", recipients)
        .select("poll_id", "recipient_pos", "feed", "poll_ts", "recipient", "subject")
    )
