"""Tests for scoring with custom thresholds and weights."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from stallwatch import schemas
from stallwatch.cli import main
from stallwatch.operators.frames import create_local_df
from stallwatch.rules import Limits
from stallwatch.sources.benchmarks import write_benchmarks
from stallwatch.sources.log import FileSource
from stallwatch.sources.tables import SnapshotTable
from stallwatch.streaming.detector import Detector
from tests.compare import assert_rows_equal
from tests.rows import (
    make_change_event,
    make_listing,
    messages,
    write_dataset,
    write_rows,
)

BENCHMARKS = [("property", "Old Town", Decimal(1000))]
LONG_TEXT = " ".join(f"word{i}" for i in range(40))

# With the default thresholds, only listing 5 is flagged, as a near duplicate of listing 4.
LISTINGS = [
    make_listing(1, image_phash=0),
    make_listing(2, second=700, price=2100.0),
    make_listing(
        3, seller_id=2, second=701, category="property", price=700.0, image_phash=0xFF
    ),
    make_listing(4, seller_id=3, second=702, description=LONG_TEXT),
    make_listing(5, seller_id=4, second=703, description=f"{LONG_TEXT} and a few more"),
]

STRICT_THRESHOLDS = {
    "min_text_similarity": 0.99,
    "max_photo_distance": 8,
    "velocity_listings": 2,
    "velocity_window_seconds": 800,
    "churn_edits": 2,
    "churn_window_seconds": 2,
    "low_price_ratio": 0.8,
    "high_price_ratio": 2,
    "price_history": 1,
    "min_price_history": 1,
    "flag_weights": {"price_churn": 0.9},
    "watch_score": 0.5,
    "review_score": 0.8,
}

EXPECTED_SCORES = [
    (1, [], 0.0, "OK"),
    (2, ["seller_velocity", "price_anomaly_high"], 0.512, "WATCH"),
    (3, ["duplicate_image", "price_anomaly_low"], 0.67, "WATCH"),
    (4, ["price_anomaly_low"], 0.45, "OK"),
    (5, [], 0.0, "OK"),
]
SCORE_COLUMNS = ["listing_id", "flags", "risk_score", "status"]


def test_detector_applies_all_custom_thresholds(spark, tmp_path):
    property_listing = LISTINGS[2]
    price_updates = [
        make_change_event("u", property_listing | {"price": price}, property_listing)
        for price in (1001.0, 1002.0, 1003.0)
    ]
    landing_dir = write_rows(
        tmp_path / "log",
        messages([make_change_event("c", row) for row in LISTINGS] + price_updates),
        schemas.MESSAGES,
    )
    benchmarks_df = create_local_df(spark, BENCHMARKS, schemas.BENCHMARK_PRICES)
    detector = Detector(
        FileSource(spark, landing_dir),
        f"{tmp_path}/state",
        benchmarks_df,
        limits=Limits(**STRICT_THRESHOLDS),
    )
    update_scores = [
        (3, [], 0.0, "OK"),
        (3, ["price_churn"], 0.9, "REVIEW"),
        (3, [], 0.0, "OK"),
    ]
    assert_rows_equal(
        detector.drain().tables.risk.read().select(SCORE_COLUMNS),
        EXPECTED_SCORES + update_scores,
    )


def test_backfill_command_applies_all_custom_thresholds(spark, tmp_path):
    def to_export_row(listing: dict) -> tuple:
        created_at = datetime.fromisoformat(listing["created_at"]).replace(tzinfo=None)
        typed_fields = {
            "price": Decimal(listing["price"]),
            "created_at": created_at,
            "updated_at": created_at,
        }
        return tuple((listing | typed_fields).values())

    export_dir = write_dataset(
        tmp_path / "export", {"listings": list(map(to_export_row, LISTINGS))}
    )
    write_benchmarks(
        create_local_df(spark, BENCHMARKS, schemas.BENCHMARK_PRICES),
        f"{tmp_path}/benchmarks",
    )
    table = SnapshotTable(spark, f"{tmp_path}/scores")
    path_args = [
        f"--export={export_dir}",
        f"--benchmarks={tmp_path}/benchmarks",
        f"--table={table.path}",
    ]
    main(["backfill", *path_args, "--limits", json.dumps(STRICT_THRESHOLDS)])
    assert_rows_equal(table.read().select(SCORE_COLUMNS), EXPECTED_SCORES)


@pytest.mark.parametrize(
    "changed",
    [
        {"min_text_similarity": 0},
        {"max_photo_distance": 16},
        {"velocity_window_seconds": 3600},
        {"price_history": 19},
        {"flag_weights": {"unknown": 0.5}},
        {"flag_weights": {"price_churn": 2}},
        {"watch_score": 0.7},
    ],
)
def test_rule_config_rejects_invalid_values(changed):
    with pytest.raises(ValueError, match="limits need"):
        Limits(**changed)
