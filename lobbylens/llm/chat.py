"""Format conversations with any chat template and locate each turn in the output.

A template is an opaque function from a list of turns to a string. It is rendered on successive
prefixes of a conversation, and the text each turn appends is that turn's span. If adding a turn
changes earlier output, the template rewrites history, and the affected turns cannot be trained on
from the final text.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lobbylens.llm import chat_template
from lobbylens.llm.chat_template import Turn
from lobbylens.llm.frames import broadcast_if_small
from lobbylens.operators.groups import join_lookup
from lobbylens.sources.scratch import materialize

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = """conv_id long, stretch long, part int, whole boolean, text string,
    rewrites_history boolean, turns array<struct<
        role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"""
_DIGEST_SCHEMA = """digest struct<n_turns: long, turns_sha256: string, loss_chars: long,
    loss_sha256: string, formatted_chars: long, rewrites_history: boolean>"""

_TURNS_PER_CHUNK = 1 << 16
_ROWS_PER_BATCH = 128
_TURNS_PER_BATCH = 16


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    if right.startswith(left):
        return len(left)
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[dict], bool]:
    """Return the formatted text, each turn's offsets, and whether the template rewrote history.

    ``start`` and ``end`` delimit a turn including its markers. ``text_start`` and ``text_end``
    delimit only its text, found by rendering the turn with two probe texts and comparing the
    outputs. A turn has no offsets if the template omits its text, or if later turns changed the
    output up to its end.
    """
    final_text = template(turns)
    previous = ""
    turn_offsets = []
    rewrites_history = False
    for index, (role, _) in enumerate(turns):
        current = template(turns[: index + 1])
        rewrites_history = rewrites_history or not current.startswith(previous)
        with_x, with_y = (template([*turns[:index], (role, probe)]) for probe in "xy")
        text_start = _common_prefix_length(with_x, with_y)
        text_end = len(current) - _common_prefix_length(with_x[::-1], with_y[::-1])
        stable_end = _common_prefix_length(current, final_text)
        offsets = {
            "start": min(_common_prefix_length(previous, current), text_start),
            "end": stable_end,
            "text_start": text_start,
            "text_end": text_end,
        }
        turn_offsets.append(
            offsets if with_x != with_y and text_start <= text_end <= stable_end else {}
        )
        previous = current
    for earlier, later in pairwise(filter(None, turn_offsets)):
        earlier["end"] = min(earlier["end"], later["start"])
    return final_text, turn_offsets, rewrites_history


def _locate_in_default_template(turns: Sequence[Turn]) -> tuple[str, list[dict], bool]:
    """Compute the :func:`locate_turns` result for the default template in linear time.

    The default template is append-only and renders each turn independently of earlier ones. Turns
    can therefore be located in small batches that overlap by one turn, with each batch's offsets
    shifted to align on the end of the shared turn.
    """
    _, turn_offsets, _ = locate_turns(chat_template.render, turns[:_TURNS_PER_BATCH])
    for batch_start in range(_TURNS_PER_BATCH, len(turns), _TURNS_PER_BATCH):
        batch_turns = turns[batch_start - 1 : batch_start + _TURNS_PER_BATCH]
        _, (overlap_span, *spans), _ = locate_turns(chat_template.render, batch_turns)
        shift = turn_offsets[-1]["end"] - overlap_span["end"]
        turn_offsets += [
            {name: offset + shift for name, offset in span.items()} for span in spans
        ]
    return chat_template.render(turns), turn_offsets, False


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` in small batches to limit Python memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            record
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for record in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        while records := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _split_conversations(conversations: DataFrame, max_turns: int | None) -> DataFrame:
    """Return ``conv_id, stretch, part, whole, turns`` rows of up to ``max_turns`` ordered turns."""
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.expr(f"coalesce(turn div {_TURNS_PER_CHUNK}, 0)").alias("stretch"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    if max_turns is None:
        turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
        return (
            turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumns({"stretch": F.lit(0), "part": F.lit(0), "whole": F.lit(True)})
        )
    chunked_ids = materialize(
        turns.where(F.col("stretch") != 0)
        .groupBy("conv_id")
        .agg(F.lit(True).alias("stretched"))
    )
    window = Window.partitionBy("conv_id", "stretch").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    is_last_unchunked = (
        F.lead("stretch").over(window).isNull() & F.col("stretched").isNull()
    )
    return (
        join_lookup(
            turns, broadcast_if_small(chunked_ids, chunked_ids.count()), "conv_id"
        )
        .withColumns(
            {"place": F.row_number().over(window) - 1, "closes": is_last_unchunked}
        )
        .groupBy(
            "conv_id", "stretch", F.floor(F.col("place") / max_turns).alias("part")
        )
        .agg(
            ((F.min("place") == 0) & F.bool_or("closes")).alias("whole"),
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            ),
        )
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Format a ``conv_id, turn, role, text`` table into training examples.

    Returns ``conv_id, stretch, part, whole, text, rewrites_history`` and ``turns``: each turn's
    role, its offsets in code points (see :func:`locate_turns`), and whether its text is included in
    the ``loss`` mask.

    By default each conversation becomes one example, so it must fit in one row. The default
    template takes linear time; any other is rendered on every prefix, which is quadratic in the
    number of turns.

    With ``max_turns``, a conversation is split into chunks (``stretch``) wherever its turn numbers
    reach a multiple of 65,536, so that separate tasks can process them. Each chunk is split again
    into a new ``part`` every ``max_turns`` turns. No turns are dropped, and each example is
    formatted independently. ``whole`` marks an example in chunk 0 that holds the full conversation.

    A null role or text is treated as empty. Turns with a null number sort last in chunk 0. Ties are
    broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """

    def format_parts(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
            if template is chat_template.render and len(turns) > _TURNS_PER_BATCH:
                text, turn_offsets, rewrites_history = _locate_in_default_template(
                    turns
                )
            else:
                text, turn_offsets, rewrites_history = locate_turns(template, turns)
            spans = [
                offsets | {"role": role, "loss": bool(offsets) and role in loss_roles}
                for (role, _), offsets in zip(turns, turn_offsets)
            ]
            yield part | {
                "text": text,
                "rewrites_history": rewrites_history,
                "turns": spans,
            }

    return _map_records(
        _split_conversations(conversations, max_turns), format_parts, _FORMATTED_SCHEMA
    )


def _digest(examples: Iterable[dict]) -> dict:
    """Compute the counts and SHA-256 digests of one conversation from its ordered examples."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for example in examples:
        for role, text in chat_template.parse(example["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for turn in filter(itemgetter("loss"), example["turns"]):
            text = chat_template.unescape(
                example["text"][turn["text_start"] : turn["text_end"]]
            )
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(example["text"])
        totals["rewrites_history"] |= example["rewrites_history"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_complete_conversations(examples: Iterator[dict]) -> Iterator[dict]:
    """Replace each complete conversation with its digest and pass other examples through."""
    for example in examples:
        if example["whole"]:
            yield {"conv_id": example["conv_id"], "digest": _digest([example])}
        else:
            yield example


def _digest_remaining_conversations(examples: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(examples, itemgetter("conv_id")):
        first = next(parts)
        yield {
            "conv_id": conv_id,
            "digest": first["digest"] or _digest(chain([first], parts)),
        }


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from examples in the default template.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text in the loss mask. Complete conversations are hashed
    map-side to avoid shuffling their text. Partial digests cannot be merged, so the examples of a
    split conversation are streamed through the hash in order and never held in memory together.
    """
    reduced = _map_records(
        examples,
        _digest_complete_conversations,
        f"{_FORMATTED_SCHEMA}, {_DIGEST_SCHEMA}",
    )
    ordered = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    digests = _map_records(
        ordered, _digest_remaining_conversations, f"conv_id long, {_DIGEST_SCHEMA}"
    )
    return digests.select("conv_id", "digest.*")
