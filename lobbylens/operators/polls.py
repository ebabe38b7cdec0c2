"""Decode raw responses into polls and find each poll's busiest server.

A poll is ``poll_id, feed, poll_ts, landed_ts`` and its server list as the parallel arrays ``names``
and ``players``. Decoding keeps duplicate deliveries of a poll. :func:`dedupe_polls` removes them
after projecting to the required columns, so raw bodies are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import server_list
from lobbylens.rules import DEFAULT_RULE, REQUEST_LIMIT, AlertRule

POLL_ORDER = ("poll_ts", "poll_id")
ARRIVAL_ORDER = ("landed_ts", "poll_id")

# Poll metrics, in a form that can be aggregated incrementally.
METRICS_SCHEMA = "polls bigint, busy_polls bigint, sum_top bigint, peak bigint"

_METADATA_COLUMNS = ("poll_id", "feed", "poll_ts", "landed_ts")
_MAX_PUSHDOWN_FEEDS = 1000


def filter_feed(
    df: DataFrame, feeds: DataFrame, app_id: int, map_name: str
) -> DataFrame:
    """Filter to the feeds that monitor the given game and map.

    A short feed list is pushed down to the scan as a predicate; a long one uses a semi join.
    """
    is_match = (F.col("app_id") == app_id) & (F.col("map_name") == map_name)
    matching_feeds = feeds.filter(is_match).select("feed")
    names = [row.feed for row in matching_feeds.take(_MAX_PUSHDOWN_FEEDS + 1)]
    if len(names) > _MAX_PUSHDOWN_FEEDS:
        return df.join(matching_feeds, "feed", "left_semi").select(*df.columns)
    return df.filter(F.col("feed").isin(names))


def check_responses(
    responses: DataFrame, limit: int | None = REQUEST_LIMIT, details: Sequence[str] = ()
) -> DataFrame:
    """Decode and validate responses, adding a rejection ``reason`` to the invalid ones.

    Valid rows have a null ``reason`` and ``body``, a server list truncated to ``limit``, and its
    original length in ``entries``. Rejected rows keep their ``body``. ``details`` names additional
    arrays to decode: ``addrs``, ``capacities`` or ``bots``.
    """
    array_cols = ["names", "players", *details]
    body, decoded = F.col("body"), F.col("decoded")
    is_incomplete = F.greatest(*[F.col(name).isNull() for name in _METADATA_COLUMNS])
    reason = F.when(is_incomplete, "incomplete envelope").otherwise(
        server_list.rejection_reason(body, decoded)
    )
    result = F.struct(
        reason.alias("reason"),
        *[server_list.entry_values(decoded, name).alias(name) for name in array_cols],
    )
    # The one-row generator stops later filters from being pushed below the parse and repeating it.
    checked = responses.withColumn(
        "decoded", server_list.decode(body, array_cols)
    ).select(*_METADATA_COLUMNS, body, F.inline(F.array(result)))
    is_valid = F.col("reason").isNull()
    checked = checked.withColumns(
        {
            "body": F.when(~is_valid, body),
            "entries": F.when(is_valid, F.size("players")),
        }
    )
    return checked if limit is None else limit_servers(checked, limit)


def filter_valid_polls(checked: DataFrame) -> DataFrame:
    """Keep the responses :func:`check_responses` accepted. Rejected ones do not count as idle."""
    return checked.filter(F.col("reason").isNull()).drop("body", "reason", "entries")


def decode_polls(
    responses: DataFrame, limit: int | None = REQUEST_LIMIT, details: Sequence[str] = ()
) -> DataFrame:
    """Decode raw responses into polls, dropping the rejected ones."""
    return filter_valid_polls(check_responses(responses, limit, details))


def limit_servers(polls: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Keep the first ``limit`` entries of each server list."""
    array_cols = [name for name in server_list.ENTRY_FIELDS if name in polls.columns]
    return polls.withColumns({name: F.slice(name, 1, limit) for name in array_cols})


def dedupe_polls(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``poll_id`` and ``columns``, removing duplicate deliveries of a poll."""
    return polls.select("poll_id", *columns).distinct()


def build_snapshots(polls: DataFrame) -> DataFrame:
    """Deduplicate each server list by name, keeping the first position and last player count."""
    # Two steps, because within one projection a lambda would read the new ``names``.
    players = server_list.last_players(F.col("names"), F.col("players"))
    return polls.withColumn("players", players).withColumn(
        "names", F.array_distinct("names")
    )


def summarise_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate each server list and add ``active``, ``top_server`` and ``top_players``."""
    names, players = F.col("names"), F.col("players")
    return build_snapshots(polls).withColumns(
        {
            "active": server_list.top_players(players) > 0,
            "top_server": server_list.top_server(names, players),
            "top_players": server_list.top_players(players),
        }
    )


def _zip_server_arrays(polls: DataFrame) -> tuple[Column, list[str]]:
    """Return the server list as an array of structs, and the names of the remaining columns."""
    fields = server_list.ENTRY_FIELDS
    arrays = [
        F.col(name).alias(fields[name][0]) for name in polls.columns if name in fields
    ]
    return F.arrays_zip(*arrays), [name for name in polls.columns if name not in fields]


def entries(polls: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the server arrays into rows of zero-based ``pos``, ``name``, ``players``, etc.

    With ``keep_empty``, a poll without entries yields one row with null entry fields.
    """
    zipped, other_cols = _zip_server_arrays(polls)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = polls.select(*other_cols, explode(zipped).alias("pos", "entry"))
    return exploded.select(*other_cols, "pos", "entry.*")


def unnest_servers(polls: DataFrame) -> DataFrame:
    """Return one row per poll and listed server. An empty list yields one row of nulls."""
    return entries(
        dedupe_polls(polls, "feed", "poll_ts", "names", "players"), keep_empty=True
    )


def dedupe_servers(polls: DataFrame) -> DataFrame:
    """Return one row per poll and server name, with its first position and last player count."""
    deduped = dedupe_polls(polls, "feed", "poll_ts", "names", "players").withColumn(
        "listed", F.col("names")
    )
    first_pos = (F.array_position("listed", F.col("name")) - 1).cast("int")
    return entries(build_snapshots(deduped)).select(
        "poll_id", "name", "feed", "poll_ts", first_pos.alias("first_pos"), "players"
    )


def poll_activity(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its ``active`` flag, busiest server and that server's count."""
    return dedupe_polls(
        summarise_polls(polls), "feed", "poll_ts", "active", "top_server", "top_players"
    )


def busiest_server(polls: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return :func:`poll_activity` with ``eligible`` flagging polls over the alert threshold."""
    return poll_activity(polls).withColumn("eligible", rule.busy())


def filter_over_threshold(
    summaries: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Keep polls whose busiest server passes the threshold, regardless of total player count."""
    return summaries.filter(rule.busy())


def add_poll_metrics(polls: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Add the :data:`METRICS_SCHEMA` columns to each poll."""
    top_players = F.col("top_players")
    counts = {"polls": F.lit(1).cast("long"), "busy_polls": rule.busy().cast("long")}
    return summarise_polls(polls).withColumns(
        counts | {"sum_top": top_players, "peak": top_players}
    )


def aggregate_metrics(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the :data:`METRICS_SCHEMA` columns per key. Sums are null on 64-bit overflow."""
    sums = [F.try_sum(name).alias(name) for name in ("polls", "busy_polls", "sum_top")]
    return df.groupBy(*keys).agg(*sums, F.max("peak").alias("peak"))
