"""Decoding a response body and reducing its server list inside the row.

A list is held as parallel arrays, ``names`` and ``players``, in listed order. A poll therefore
stays one row, and finding its busiest server needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Array column -> the entry field it holds and the type it is read as. Text is read as a variant,
# because a string field would silently accept the number 0 for the name "0".
ENTRY_FIELDS = {
    "names": ("name", "variant"),
    "players": ("players", "bigint"),
    "addrs": ("addr", "variant"),
    "capacities": ("max_players", "bigint"),
    "bots": ("bots", "bigint"),
}


def decode(body: Column, arrays: Sequence[str]) -> Column:
    """Parse a body once, reading only the entry fields behind ``arrays``.

    The JSON reader stops after the first value and would overlook text that follows it. Parsing
    ``[<body>,{"end":<hash of the body>}]`` makes it read to the end; a body that closes the array
    itself cannot supply that second element.
    """
    fields = ", ".join("{}: {}".format(*ENTRY_FIELDS[array]) for array in arrays)
    schema = f"array<struct<response: struct<servers: array<struct<{fields}>>>, end: bigint>>"
    marker = F.concat(F.lit('{"end":'), F.xxhash64(body).cast("string"), F.lit("}"))
    wrapped = F.concat(F.lit("["), body, F.lit(","), marker, F.lit("]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, schema, strict)


def _entries(decoded: Column) -> Column:
    return F.get(decoded, 0)["response"]["servers"]


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def rejection_reason(body: Column, decoded: Column) -> Column:
    """Why a response is unusable, or null if it is a poll. One bad entry spoils the whole list."""
    entries = _entries(decoded)
    complete = (F.array_size(decoded) == 2) & (
        F.get(decoded, 1)["end"] == F.xxhash64(body)
    )
    return (
        F.when(body.isNull(), "no body")
        .when(~complete.eqNullSafe(True), "not a complete JSON object")
        .when(entries.isNull(), "no array of servers")
        .when(~F.forall(entries["name"], _is_text), "entry without a text name")
        .when(
            F.exists(entries["players"], F.isnull),
            "entry without an integer player count",
        )
    )


def entry_values(decoded: Column, array: str) -> Column:
    """One field of every entry. Optional fields are null where missing or of the wrong type."""
    field, kind = ENTRY_FIELDS[array]
    values = _entries(decoded)[field]
    if kind != "variant":
        return values
    if array != "names":
        values = F.transform(values, lambda value: F.when(_is_text(value), value))
    return values.cast("array<string>")


def get_player_count(names: Column, players: Column, name: Column) -> Column:
    """The count of the first entry called ``name``, or null if there is none."""
    return F.get(players, (F.array_position(names, name) - 1).cast("int"))


def last_players(names: Column, players: Column) -> Column:
    """For each name of ``array_distinct(names)``, the count of its last entry."""
    unique = F.array_distinct(names)
    latest = F.transform(
        unique,
        lambda name: get_player_count(F.reverse(names), F.reverse(players), name),
    )
    return F.when(F.size(unique) == F.size(names), players).otherwise(latest)


def top_players(players: Column) -> Column:
    """The largest count, or 0 if none is positive."""
    return F.greatest(F.array_max(players), F.lit(0))


def top_server(names: Column, players: Column) -> Column:
    """The first-listed name with the largest count, or null if no count is positive."""
    top = F.array_max(players)
    return F.when(
        top > 0, F.element_at(names, F.array_position(players, top).cast("int"))
    )


def total(players: Column) -> Column:
    """The sum of the counts, 0 for an empty list."""
    return F.aggregate(
        players, F.lit(0).cast("long"), lambda so_far, count: so_far + count
    )
