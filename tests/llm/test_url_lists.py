from random import Random

import pytest

from stallwatch.llm.url_lists import ACTIONS, validity_intervals, with_block_status
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns


def create_url_list_df(spark, rows):
    entries_df = create_local_df(
        spark,
        rows,
        "list_name string, pattern string, action string, start bigint, end bigint",
    )
    return entries_df.selectExpr(
        "*", "timestamp_seconds(start) AS dated", "timestamp_seconds(end) AS expires"
    )


def create_captures_df(spark, rows):
    return create_local_df(spark, rows, "url string, time bigint").selectExpr(
        "*", "timestamp_seconds(time) AS fetched_at"
    )


def test_converts_entries_to_validity_intervals(spark):
    rows = [
        ("spam", "A.example.", "block", 10, None),
        ("spam", "a.example", "block", 10, None),
        ("spam", "a.example", "remove", 20, None),
        ("spam", "https://a.example/", "Block", 30, 40),
        ("spam", "a.example", "allow", 30, None),
        (None, "b.example/x/", "allow", None, None),
        ("spam", "c.example", "block", 10, 5),
        ("spam", "d.example", None, 10, None),
        ("spam", None, "block", 10, None),
        ("spam", "", "block", 10, None),
    ]
    intervals_df = validity_intervals(create_url_list_df(spark, rows))
    assert_rows_equal(
        intervals_df.selectExpr(
            "list_name",
            "pattern",
            "action",
            "unix_seconds(valid_from)",
            "unix_seconds(valid_to)",
        ),
        [
            ("spam", "a.example", "block", 10, 20),
            ("spam", "a.example", "block", 30, 40),
            (None, "b.example/x", "allow", None, None),
        ],
    )


def test_handles_edge_case_urls_and_timestamps(spark):
    entries = [
        ("l", "bad.example", "block", 10, 20),
        ("l", "bad.example/ok", "allow", 0, None),
    ]
    entries += [
        ("l", "site.example/a b", "block", 0, None),
        ("l", "[::1]", "block", None, None),
    ]
    cases = [
        ("http://bad.example", 9, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("http://bad.example", 20, False),
        ("http://bad.example", None, False),
        (" HTTPS://user@WWW.Bad.Example.:8080/x?y#z", 15, True),
        ("bad.example:80/okay", 15, True),
        ("http://www.bad.example/ok/1", 15, False),
        ("http://notbad.example/bad.example", 15, False),
        ("http://bad.example@good.example/", 15, False),
        ("http://site.example//a%20b/c", None, True),
        ("http://site.example/%zz", 15, False),
        ("http://[::1]:80/", -5, True),
        ("http://" + "x." * 20_000 + "bad.example" + "/y" * 20_000, 15, True),
        ("", 15, False),
        (None, 15, False),
    ]
    result_df = with_block_status(
        add_conflicting_columns(create_captures_df(spark, cases)),
        create_url_list_df(spark, entries),
    )
    assert_rows_equal(result_df.select("url", "time", "blocked"), cases)


@pytest.mark.parametrize("hot", [False, True])
def test_block_status_matches_sequential_replay_of_entries(spark, request, hot):
    if hot:
        request.getfixturevalue("everything_hot")
    rng = Random(1)
    patterns = ["hot.example"] * 6 + [
        "a.hot.example",
        "hot.example/p",
        "a.hot.example/p/q",
        "cold.example",
    ]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 4]),
        )
        for start in rng.choices(range(150), k=150)
    ]
    hosts = ["hot.example", "a.hot.example", "b.a.hot.example", "cold.example"]
    paths = ["", "/p", "/p/q/r", "/pq"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-5, 160))
        for _ in range(500)
    ]

    def is_blocked(host, path, time):
        state = {}
        for list_name, pattern, action, start, end in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
        ):
            domain, *segments = pattern.split("/")
            if (
                start <= time
                and f".{host}".endswith(f".{domain}")
                and path.split("/")[1:][: len(segments)] == segments
            ):
                is_active = action != "remove" and time < (end or 999)
                state[list_name, pattern] = (
                    (len(segments), len(domain), action) if is_active else None
                )
        return max(filter(None, state.values()), default=[None])[-1] == "block"

    expected = [
        (f"https://{host}{path}", time, is_blocked(host, path, time))
        for host, path, time in captures
    ]
    result_df = with_block_status(
        create_captures_df(spark, expected), create_url_list_df(spark, entries)
    )
    assert_rows_equal(result_df.select("url", "time", "blocked"), expected)


def test_handles_empty_tables(spark):
    assert with_block_status(
        create_captures_df(spark, []),
        create_url_list_df(spark, [("l", "a.example", "block", 0, None)]),
    ).isEmpty()
    assert_rows_equal(
        with_block_status(
            create_captures_df(spark, [("a.example", 1)]), create_url_list_df(spark, [])
        ).select("blocked"),
        [(False,)],
    )
