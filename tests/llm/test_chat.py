"""Exact round-trip tests for chat formatting. All turns are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from lobbylens.llm.chat import format_conversations, locate_turns, digest_conversations
from lobbylens.llm.chat_template import parse, render, unescape
from tests.llm.support import collect_by_id, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "&lt;",
    "&amp;",
    "&",
    "<",
    "[",
    "s>",
    "x",
    "\n",
    "🪁",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS),
    max_size=5,
)


@given(TURNS)
def test_conversation_round_trips_with_correct_spans(turns):
    text, spans, rewrites_history = locate_turns(render, turns)
    assert parse(text) == turns and not rewrites_history
    span_texts = [
        unescape(text[span["text_start"] : span["text_end"]]) for span in spans
    ]
    assert span_texts == [content for _, content in turns]
    assert (
        not turns
        or "".join(text[span["start"] : span["end"]] for span in spans) == text
    )


def test_detects_template_that_drops_earlier_reasoning(spark):
    def render_without_past_reasoning(turns):
        history = [(role, text.split("</think>")[-1]) for role, text in turns[:-1]]
        return "".join(f"<{role}>{text}</end>" for role, text in [*history, turns[-1]])

    messages = ["hi", "hm</think>hello", "and?", "so</think>bye"]
    turns = [
        (1, n, "assistant" if n % 2 else "user", text)
        for n, text in enumerate(messages)
    ]
    turns += [(2, 0, "user", "hi"), (2, 1, "assistant", "hm</think>hello")]
    result = collect_by_id(
        format_conversations(
            table(spark, turns, TURNS_SCHEMA), render_without_past_reasoning
        )
    )
    assert result[1].rewrites_history and not result[2].rewrites_history
    loss_texts = [
        result[1].text[turn.text_start : turn.text_end]
        for turn in result[1].turns
        if turn.loss
    ]
    assert loss_texts == ["so</think>bye"]


def test_end_marker_is_flagged_as_rewrite_and_preserves_spans():
    def render_with_end_marker(turns):
        return "".join(f"{text}|" for role, text in turns if role != "system") + "END"

    text, spans, rewrites_history = locate_turns(
        render_with_end_marker, [("system", "s"), ("user", "a"), ("user", "EN")]
    )
    assert rewrites_history and not spans[0]
    assert [text[span["text_start"] : span["text_end"]] for span in spans[1:]] == [
        "a",
        "EN",
    ]
    assert [text[span["start"] : span["end"]] for span in spans[1:]] == ["a|", "EN|END"]


def test_edge_case_and_long_conversations_round_trip(spark):
    long_conversation = [
        (n * 700, "assistant" if n % 2 else "user", f"turn {n} </s>")
        for n in range(300)
    ]
    ordered_turns = {
        1: [
            (0, None, "no role"),
            (1, "assistant", None),
            (2, "tool", ""),
            (None, "assistant", "é🪁"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: long_conversation,
        4: [(-1, "user", "why"), (0, "assistant", "because " * 300_000)],
        None: [(0, "user", "whose?")],
    }
    records = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    conversations = table(spark, records[::-1], TURNS_SCHEMA, "part", "turns", "place")
    formatted = format_conversations(conversations, max_turns=40).cache()
    assert (
        max(len(example.turns) for example in formatted.select("turns").collect()) == 40
    )

    result = collect_by_id(digest_conversations(formatted))
    assert result.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        assert result[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_only_unsplit_conversations_are_flagged_whole(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 70_000],
        4: [-70_000, 0],
        None: [0, 70_000],
    }
    records = [
        (conv_id, n, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    formatted = format_conversations(
        table(spark, records, TURNS_SCHEMA, "whole"), max_turns=2
    )
    assert [example.conv_id for example in formatted.filter("whole").collect()] == [1]
    counts = {
        conv_id: row.n_turns
        for conv_id, row in collect_by_id(digest_conversations(formatted)).items()
    }
    assert counts == {conv_id: len(turns) for conv_id, turns in turn_numbers.items()}


def test_empty_table(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_long_conversation_produces_single_example(spark):
    roles = ["user", "assistant", "tool"]
    turns = [
        ("system", "be brief"),
        *[(roles[n % 3], f"{n} </s>" * (n % 5)) for n in range(599)],
    ]
    records = [(1, n * 200, *turn) for n, turn in enumerate(turns)]
    examples = format_conversations(table(spark, records, TURNS_SCHEMA)).collect()
    assert len(examples) == 1
    text, spans, _ = locate_turns(render, turns)
    assert examples[0].whole and examples[0].text == text
    assert [
        {name: turn[name] for name in spans[0]} for turn in examples[0].turns
    ] == spans


def test_detects_history_rewrite_late_in_conversation(spark):
    def render_last_turns(turns):
        return render(turns[-280:])

    records = [(1, n, "user", f"turn {n}") for n in range(300)]
    formatted = format_conversations(
        table(spark, records, TURNS_SCHEMA), render_last_turns
    )
    assert [example.rewrites_history for example in formatted.collect()] == [True]
