"""Tests for response validation and selection of the busiest server in each poll."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbylens.operators import polls
from lobbylens.plans.intake import PollArchive, Quarantine, validate_responses
from lobbylens.queries import jobs
from lobbylens.sources.landing import land_responses, scan_responses
from tests.awkward import BAD_BODIES
from tests.support import assert_same, at, body, create_df, response, rows, select

NOON = at("2024-01-01 12:00")


def create_responses_df(spark, bodies):
    responses = [response(poll_id, NOON, text) for poll_id, text in enumerate(bodies)]
    return create_df(spark, responses, "poll_responses")


def test_invalid_bodies_are_rejected_with_reason_and_preserved(spark):
    checked = polls.check_responses(create_responses_df(spark, BAD_BODIES))
    actual = rows(checked, "poll_id", "body", "entries", "reason")
    assert [row[:3] for row in actual] == [
        (n, text, None) for n, text in enumerate(BAD_BODIES)
    ]
    assert all(reason for *_, reason in actual)


def test_decoding_handles_whitespace_escapes_and_unknown_fields(spark):
    text = """ {"cache": {"name": 1, "players": "x"}, "response":
        {"servers": [{"players": 3, "tags": [{"name": null}], "n\\u0061me": "\\u00e9"}]}}
    """
    decoded = polls.decode_polls(create_responses_df(spark, [text]))
    assert rows(decoded, "names", "players") == [(["é"], [3])]


def test_optional_fields_with_wrong_type_decode_as_null(spark):
    text = body(
        {"name": "A", "players": 1, "addr": 7, "max_players": "many", "bots": [1]},
        {
            "bots": {"players": 9},
            "name": "B",
            "players": 2,
            "addr": "h:1",
            "max_players": 8,
        },
    )
    details = ["addrs", "capacities", "bots"]
    decoded = polls.decode_polls(create_responses_df(spark, [text]), details=details)
    assert rows(
        polls.entries(decoded), "name", "players", "addr", "max_players", "bots"
    ) == [
        ("A", 1, None, None, None),
        ("B", 2, "h:1", 8, None),
    ]


entry_lists = st.lists(
    st.tuples(st.sampled_from(["", "a", "A", "a ", "0"]), st.integers(-2, 12))
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(entry_lists, min_size=20, max_size=20))
def test_busiest_server_is_first_max_after_deduplicating_by_name(spark, server_lists):
    expected = []
    for poll_id, servers in enumerate(server_lists):
        active_servers = [
            server for server in dict(servers[:4]).items() if server[1] > 0
        ]
        name, count = max(
            active_servers, key=lambda server: server[1], default=(None, 0)
        )
        expected.append((poll_id, count > 0, name, count, count > 10))
    decoded = polls.decode_polls(
        create_responses_df(spark, [body(*servers) for servers in server_lists]),
        limit=4,
    )
    assert rows(polls.busiest_server(decoded).drop("feed", "poll_ts")) == expected


@pytest.mark.parametrize("matching", [0, 2, 1200])
def test_filter_feed_with_zero_few_and_many_matching_feeds(spark, matching):
    feeds = [(f"f{n}", 1, "map" if n < matching else "Map", None) for n in range(1300)]
    responses = [response(n, NOON, None, feed=f"f{n}") for n in range(1400)]
    filtered = polls.filter_feed(
        create_df(spark, responses, "poll_responses"),
        create_df(spark, feeds, "feeds"),
        1,
        "map",
    )
    assert rows(filtered) == responses[:matching]


def test_validation_results_match_sql(spark, data_dir):
    results = rows(jobs.validate_responses(spark, data_dir))
    expected_sql = """
        SELECT poll_id, r.feed, r.poll_ts, count(*), valid, CASE WHEN valid THEN len(list) END
        FROM responses r JOIN poll_responses USING (poll_id) GROUP BY ALL
    """
    assert_same([result[:-1] for result in results], select(data_dir, expected_sql))
    assert all(valid == (reason is None) for *_, valid, _, reason in results)


def test_landing_round_trip_is_lossless(spark, tmp_path):
    dst_gap_ts = at("2024-03-10 02:30:00.000001")
    original = [
        response(n, NOON, text, landed=dst_gap_ts) for n, text in enumerate(BAD_BODIES)
    ]
    land_responses(
        create_df(spark, original, "poll_responses"), str(tmp_path / "2024" / "03")
    )
    assert rows(scan_responses(spark, str(tmp_path))) == original


def test_malformed_landing_lines_are_quarantined_once(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    land_responses(create_responses_df(spark, [body(), "oops"]), str(landing))
    # Synthetic malformed lines: one truncated mid-write and one that is not JSON.
    malformed_lines = ['{"poll_id": 9, "feed": "1/m', "disk full"]
    (landing / "damaged.json").write_text("\n".join(malformed_lines))
    for _ in range(2):
        assert (
            validate_responses(spark, str(landing), output).filter("valid").count() == 1
        )
    quarantined = rows(Quarantine(spark, output).read(), "body")
    assert quarantined == sorted((text,) for text in [*malformed_lines, "oops"])


def test_archive_partitions_late_polls_by_event_date(spark, tmp_path):
    first_batch = [response(1, NOON, body(("A", 1))), response(2, NOON, "oops")]
    late_batch = [response(3, NOON, body(), landed=at("2024-01-04 08:00"))]
    archive = PollArchive(spark, str(tmp_path))
    for batch in (first_batch, late_batch, first_batch + late_batch):
        archive.merge(create_df(spark, batch, "poll_responses"))
    assert [path.name for path in (tmp_path / "polls").glob("day=*")] == [
        "day=2024-01-01"
    ]
    assert rows(polls.poll_activity(archive.read()), "poll_id", "active") == [
        (1, True),
        (3, False),
    ]
    assert archive.read().count() == 2
    assert rows(archive.quarantine.read(), "poll_id", "body") == [(2, "oops")]
