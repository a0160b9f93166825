"""Edge case tests for column functions."""

import json
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions import json_values as js
from stallwatch.functions import photos, scoring, text, times
from stallwatch.functions.rounding import rounded_ratio
from stallwatch.operators.frames import create_local_df
from tests.awkward import NON_OBJECT_PAYLOADS
from tests.rows import make_change_event, make_listing


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema: str, inputs: list, **derived_columns) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema)
            .withColumns(derived_columns)
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_parse_object_accepts_only_well_formed_json_objects(evaluate):
    # Truncate a synthetic message at every character position.
    valid_json = make_change_event(
        "u", make_listing(1, title='a "b" ]}', tags=["x", {"y": []}]), make_listing(1)
    )
    documents = [
        valid_json[:end] for end in range(len(valid_json))
    ] + NON_OBJECT_PAYLOADS
    documents += [
        valid_json + suffix for suffix in ("]", "}", ",{}] junk", ',{"_seal":0}]')
    ] + [f" {valid_json}\n"]
    parsed = js.parse_object(
        F.col("text"), "op string, after struct<price double, tags array<variant>>"
    )
    assert evaluate(parsed.isNotNull(), "text string", documents) == [False] * (
        len(documents) - 1
    ) + [True]


@pytest.mark.parametrize(
    ("kind", "accepted"),
    [
        ("bigint", [7, -(2**63)]),
        ("double", [7, -(2**63), 2**63, 7.5]),
        ("string", ["7", "", "NaN"]),
        ("array<string>", [[], ["a", None]]),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(evaluate, kind, accepted):
    values = [
        7,
        -(2**63),
        2**63,
        7.5,
        "7",
        "",
        "NaN",
        True,
        None,
        [],
        ["a", None],
        [7],
        {"a": 7},
    ]
    field_types = {"tried": kind, "other": "bigint"}
    parsed = js.parse_object(F.col("text"), js.strict_fields_ddl(field_types))
    extracted = F.struct(*js.extract_strict_values("parsed", field_types).values())
    documents = [json.dumps({"tried": value, "other": 1}) for value in values]
    rows = evaluate(extracted, "text string", documents, parsed=parsed)
    assert rows == [(value if value in accepted else None, 1) for value in values]


def test_timestamps_are_utc_regardless_of_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    valid_suffixes = [
        "T02:30:00.000Z",
        "T02:30:00",
        " 02:30",
        "T02:30Z",
        "T06:30:00+04:00",
        "T06:30+0400",
        "T01:30:00-01",
    ]
    inputs = [
        f"2025-03-09{suffix}"
        for suffix in [*valid_suffixes, "", "T25:00:00Z", "T02:30:00 Mars"]
    ] + ["yesterday", "2025"]
    assert (
        evaluate(times.parse_iso_timestamp(F.col("t")), "t string", inputs)
        == [dst_gap_time] * 7 + [None] * 5
    )

    millis = [times.to_epoch_ms(dst_gap_time) + 1, -1, 2**62]
    timestamp = times.from_epoch_ms(F.col("ms"))
    assert evaluate(times.epoch_us(timestamp), "ms bigint", millis) == [
        millis[0] * 1000,
        -1000,
        None,
    ]
    minutes = evaluate(times.minute_start(timestamp), "ms bigint", millis)
    assert minutes == [dst_gap_time, datetime(1969, 12, 31, 23, 59), None]


def test_parse_iso_timestamp_accepts_basic_format_and_decimal_comma(evaluate):
    inputs = [
        "20250401T120000Z",
        "20250401T1600+0400",
        "2025-04-01T12:00:00,5Z",
        "20250401T120000,5",
        "20250401T12000Z",
    ]
    noon = datetime(2025, 4, 1, 12)
    expected = [noon, noon, *[noon.replace(microsecond=500_000)] * 2, None]
    assert (
        evaluate(times.parse_iso_timestamp(F.col("t")), "t string", inputs) == expected
    )


def test_ratios_round_half_up_from_their_exact_value(evaluate):
    ratio = rounded_ratio(F.col("n"), F.col("d"), 3)
    inputs = [(1, 2000), (1001, 2000), (-1, 2000), (2, 3), (5, 0)]
    assert evaluate(ratio, "n bigint, d bigint", inputs) == [
        0.001,
        0.501,
        -0.001,
        0.667,
        None,
    ]


def test_risk_score_combines_flags_monotonically(evaluate):
    flag_sets = [
        list(flags) for size in range(8) for flags in combinations(rules.FLAGS, size)
    ]
    score = scoring.risk_score(F.col("flags"))
    scored_rows = evaluate(
        F.struct(score, scoring.risk_status(score)), "flags array<string>", flag_sets
    )
    results = dict(zip(map(frozenset, flag_sets), scored_rows))
    assert results[frozenset()] == (0, "OK")
    assert results[frozenset(["seller_velocity"])] == (0.35, "WATCH")
    assert results[frozenset(["near_duplicate"])] == (0.6, "REVIEW")
    assert results[frozenset(["near_duplicate", "price_anomaly_low"])] == (
        0.78,
        "REVIEW",
    )
    assert results[frozenset(["seller_velocity", "shared_phone"])] == (0.512, "WATCH")
    assert all(
        results[flags | {extra_flag}][0] >= results[flags][0]
        for flags in results
        for extra_flag in rules.FLAGS
    )


def test_price_exactly_at_threshold_is_not_flagged(evaluate):
    unflagged = [
        (400.0, 1000.0),
        (3000.0, 1000.0),
        (0.04, 0.1),
        (2.1, 0.7),
        (1.0, 0.0),
        (1.0, None),
    ]
    flag = scoring.price_flag(F.col("price"), F.col("usual"))
    actual = evaluate(
        flag,
        "price double, usual double",
        [(399.99, 1000.0), (3000.01, 1000.0), *unflagged],
    )
    assert actual == [*rules.PRICE_FLAGS] + [None] * len(unflagged)


def test_similar_photo_hashes_can_differ_in_every_quarter(evaluate):
    hashes = [photos.bit_mask(bits) for bits in ([0, 20, 63], [0, 20, 40, 63])]
    comparison = F.struct(
        photos.hamming_distance(F.col("h"), F.lit(0)),
        photos.share_quarter(F.col("h"), F.lit(0)),
    )
    assert evaluate(comparison, "h bigint", hashes) == [(3, True), (4, False)]


def test_full_and_compact_signatures_estimate_jaccard_without_bias(evaluate):
    # Two 80-element sets sharing 60 elements have a Jaccard similarity of 0.6.
    a, b = (
        text.signature(
            F.transform(
                F.sequence(F.lit(start), F.lit(start + 79)),
                lambda n: F.xxhash64("pair", n),
            )
        )
        for start in (0, 20)
    )
    estimates = F.struct(
        text.estimate_jaccard(a, b),
        text.estimate_jaccard_compact(
            text.compact_signature(a), text.compact_signature(b)
        ),
    )
    rows = evaluate(estimates, "pair int", list(range(1000)))
    assert sum(full for full, _ in rows) / len(rows) == pytest.approx(0.6, abs=0.01)
    assert sum(abs(full - 0.6) > 0.2 for full, _ in rows) <= 5
    assert all(0 <= compact - full <= 3 / 64 for full, compact in rows)
