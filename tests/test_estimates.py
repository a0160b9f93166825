"""Tests that sketches, MinHash signatures and trained models stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest

from stallwatch import rules
from stallwatch.learning.expected_price import predict_expected_prices
from stallwatch.plans import engagement, monitoring
from stallwatch.queries import calibration, investigation, operations, reports
from tests.compare import assert_rows_equal, connect, run_reference_query
from tests.rows import write_dataset


@pytest.fixture(params=["larger_sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def query_as_dict(data_dir: str, query: str) -> dict:
    return dict(connect(data_dir).sql(query).fetchall())


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies_by_day = query_as_dict(
        data_dir,
        "SELECT event_ts::DATE, list_sort(list(latency_ms)) FROM risk_events GROUP BY 1",
    )
    rows = operations.latency_quantiles_approx(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(day, len(values), values[-1]) for day, values in latencies_by_day.items()],
    )
    for day, count, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                latencies_by_day[day][min_rank - 1]
                <= estimate
                <= latencies_by_day[day][max_rank - 1]
            )


def test_active_listing_estimates_are_close_to_exact_distinct_counts(spark, data_dir):
    ids_by_day = query_as_dict(
        data_dir,
        "SELECT created_at::DATE, list(listing_id) FROM listing_interactions GROUP BY 1",
    )
    rows = reports.active_listings_approx(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(day, len(ids)) for day, ids in ids_by_day.items()]
    )
    for day, _, daily_estimate, weekly_estimate in rows:
        weekly_ids = {
            listing_id
            for days_ago in range(7)
            for listing_id in ids_by_day.get(day - timedelta(days_ago), [])
        }
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(ids_by_day[day])), len(weekly_ids)), rel=0.05
        )


def test_hot_listings_include_all_heavy_hitters_and_exclude_infrequent_listings(
    spark, data_dir
):
    ids_by_day = query_as_dict(
        data_dir,
        "SELECT created_at::DATE, list(listing_id) FROM listing_interactions GROUP BY 1",
    )
    counts = Counter(
        (day, listing_id) for day, ids in ids_by_day.items() for listing_id in ids
    )
    rows = reports.hot_listings_approx(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.002 * len(ids_by_day[key[0]])
    }
    for day, listing_id, estimate, total in rows:
        assert total == len(ids_by_day[day])
        assert (
            counts[day, listing_id]
            >= 0.001 * total
            >= abs(estimate - counts[day, listing_id])
        )


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    # Listings 0-9 each account for 0.25% of rows and 10-19 for 0.075%. All other rows have a unique listing ID.
    listing_id_expr = "CASE WHEN id % 4000 < 100 THEN id % 10 WHEN id % 4000 < 130 THEN 10 + id % 10 ELSE id END AS listing_id"
    timestamp_expr = "TIMESTAMP_NTZ '2025-02-01 12:00:00'"
    events_df = spark.range(0, 400_000, 1, 8).selectExpr(
        listing_id_expr,
        f"{timestamp_expr} AS created_at",
        f"{timestamp_expr} AS event_ts",
        "int(id * 7919 % 400000) AS latency_ms",
    )
    assert monitoring.estimate_daily_latency(events_df).first()[3:] == pytest.approx(
        (200_000, 380_000, 396_000), abs=2000
    )
    estimate = engagement.active_listings(events_df).first().active_listings
    exact = 387_020
    assert estimate != exact and estimate == pytest.approx(exact, rel=0.05)
    hot_listing_counts = dict(
        engagement.find_hot_listings(events_df)
        .select("listing_id", "estimated_interactions")
        .collect()
    )
    assert hot_listing_counts == pytest.approx(dict.fromkeys(range(10), 1000), abs=400)


@pytest.mark.parametrize("telling", ["location", "title"])
def test_price_model_fits_high_cardinality_features(spark, telling):
    listings_df = spark.range(60_000).selectExpr(
        "id AS listing_id",
        *(
            f"'same' AS {name}"
            for name in {"category", "subcategory", "location", "title", "description"}
            - {telling}
        ),
        f"'term' || id % 3000 AS {telling}",
        "CAST(exp(5 + id % 3000 * 7 % 300 / 50) AS decimal(12,2)) AS price",
        "make_timestamp_ntz(2025, if(id < 48000, 1, 3), 1, 0, 0, 0) AS created_at",
    )
    holdout_df = predict_expected_prices(listings_df, datetime(2025, 2, 15)).filter(
        "is_holdout"
    )
    log_mae, flagged_count = holdout_df.selectExpr(
        "avg(abs(ln(price / expected_price)))", "count(price_flag)"
    ).first()
    assert log_mae < 0.3
    assert flagged_count < 12


def test_lsh_candidates_match_band_collisions_and_estimate_similarity(
    spark, data_dir, everything_hot
):
    signatures = {
        row.listing_id: row
        for row in investigation.text_signatures(spark, data_dir).collect()
    }
    assert {
        (len(row.signature), len(row.band_keys)) for row in signatures.values()
    } == {(64, 16)}
    ids_with_text = {
        row["listing_id"]
        for row in run_reference_query("listing_shingles", data_dir).to_pylist()
        if row["word_count"]
    }
    buckets = defaultdict(list)
    for (listing_id,) in (
        connect(data_dir)
        .sql("SELECT listing_id FROM listings ORDER BY created_at, 1")
        .fetchall()
    ):
        for band in enumerate(
            signatures[listing_id].band_keys if listing_id in ids_with_text else []
        ):
            buckets[signatures[listing_id].category, band].append(listing_id)
    estimates = {
        (a, b): mean(
            x == y for x, y in zip(signatures[a].signature, signatures[b].signature)
        )
        for bucket in buckets.values()
        for a, b in combinations(bucket, 2)
    }
    assert_rows_equal(
        investigation.text_candidate_pairs(spark, data_dir),
        [(*pair, x) for pair, x in estimates.items()],
    )

    near_duplicates = run_reference_query("near_duplicate_pairs", data_dir).to_pylist()
    exact = {
        (pair["earlier_id"], pair["later_id"]): pair["similarity"]
        for pair in near_duplicates
    }
    assert all(estimates[pair] == 1 for pair in exact if exact[pair] == 1)
    assert mean(pair in estimates for pair in exact if exact[pair] >= 0.8) >= 0.99
    assert (
        mean(
            abs(estimates[pair] - exact[pair]) <= 0.2
            for pair in exact
            if pair in estimates
        )
        >= 0.99
    )


def test_fitted_flag_weights_locally_maximize_likelihood(spark, data_dir):
    labeled_query = "SELECT flags, upheld FROM risk_events JOIN review_verdicts USING (risk_event_id) WHERE upheld NOT NULL"
    examples = connect(data_dir).sql(labeled_query).fetchall()
    features = np.array(
        [[True, *(name in flags for name in rules.FLAGS)] for flags, _ in examples]
    )
    upheld = np.array([verdict for _, verdict in examples])
    rows = calibration.flag_weights_fit(spark, data_dir).collect()
    assert [row[:3] for row in rows] == list(
        zip(["base", *rules.FLAGS], features.sum(0), features[upheld].sum(0))
    )

    def mean_log_likelihood(weights: np.ndarray) -> float:
        prob_not_upheld = np.prod(
            1 - features * np.clip(weights, 1e-12, 1 - 1e-12), axis=1
        )
        return np.log(np.where(upheld, 1 - prob_not_upheld, prob_not_upheld)).mean()

    fitted_weights = np.array([row.weight for row in rows])
    perturbations = np.random.default_rng(0).normal(0, 0.02, (300, len(fitted_weights)))
    assert (
        mean_log_likelihood(fitted_weights)
        >= max(mean_log_likelihood(fitted_weights + delta) for delta in perturbations)
        - 1e-6
    )


def test_price_model_beats_category_median_baseline_on_holdout(
    spark, larger_sample_dir
):
    category_by_id = query_as_dict(
        larger_sample_dir, "SELECT listing_id, category FROM listings"
    )
    rows = calibration.expected_price_model(spark, larger_sample_dir).collect()
    median_prices = {
        category: median(
            row.price
            for row in rows
            if category_by_id[row.listing_id] == category and not row.is_holdout
        )
        for category in set(category_by_id.values())
    }
    holdout_rows = [row for row in rows if row.is_holdout]
    log_mae = mean(
        abs(math.log(float(row.price) / row.expected_price)) for row in holdout_rows
    )
    assert len(rows) == len(category_by_id)
    assert log_mae < 0.65 * mean(
        abs(math.log(row.price / median_prices[category_by_id[row.listing_id]]))
        for row in holdout_rows
    )


def test_holdout_prices_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    repriced_query = "SELECT * REPLACE (if(created_at >= '2025-02-15', 77, price) AS price) FROM listings"
    repriced_dir = write_dataset(
        tmp_path, {"listings": connect(awkward_dir).sql(repriced_query).fetchall()}
    )
    original_predictions, repriced_predictions = (
        dict(
            calibration.expected_price_model(spark, dataset_dir)
            .select("listing_id", "expected_price")
            .collect()
        )
        for dataset_dir in (awkward_dir, repriced_dir)
    )
    assert original_predictions == pytest.approx(repriced_predictions, rel=1e-6)
    assert all(0 < price < math.inf for price in original_predictions.values())


def test_lead_propensity_meets_auc_and_calibration_bounds_on_test_split(
    spark, larger_sample_dir
):
    labels_query = """SELECT listing_id, EXISTS (
        FROM listing_interactions i WHERE i.listing_id = l.listing_id AND interaction_type = 'lead'
            AND i.created_at >= l.created_at AND i.created_at < l.created_at + INTERVAL 7 DAYS
    ) FROM listings l"""
    rows = calibration.lead_propensity(spark, larger_sample_dir).collect()
    assert_rows_equal(
        [(row.listing_id, row.got_lead) for row in rows],
        query_as_dict(larger_sample_dir, labels_query).items(),
    )
    test_rows = [row for row in rows if row.split == "test"]
    positive_probs, negative_probs = (
        [row.lead_probability for row in test_rows if row.got_lead == label]
        for label in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in positive_probs for b in negative_probs)
        > 0.6
    )
    assert mean(positive_probs + negative_probs) == pytest.approx(
        len(positive_probs) / len(test_rows), abs=0.1
    )


def test_models_handle_empty_training_data(spark, awkward_dir, tmp_path):
    holdout_rows = (
        connect(awkward_dir)
        .sql("FROM listings WHERE created_at >= '2025-02-15'")
        .fetchall()
    )
    dataset_dir = write_dataset(tmp_path, {"listings": holdout_rows})
    assert_rows_equal(
        calibration.expected_price_model(spark, dataset_dir).select("expected_price"),
        [(None,)] * len(holdout_rows),
    )
    assert_rows_equal(
        calibration.lead_propensity(spark, dataset_dir).select("lead_probability"),
        [(0.5,)] * len(holdout_rows),
    )
    assert_rows_equal(
        calibration.flag_weights_fit(spark, dataset_dir).drop("flag"), [(0, 0, 0.0)] * 8
    )
