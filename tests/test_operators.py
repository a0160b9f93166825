"""Test operators against brute-force results and check load balancing on skewed keys."""

import random
from itertools import combinations, islice
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallwatch.functions.photos import QUARTER_MASKS
from stallwatch.operators import crowds, graph, hamming, jaccard
from stallwatch.operators.buckets import Matcher, is_earlier, find_similar_pairs
from stallwatch.operators.frames import create_local_df
from stallwatch.operators.jaccard import find_similar_sets
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.scans import trailing_median
from stallwatch.operators.sightings import Sightings
from stallwatch.operators.timeline import BLOCK_COLUMN, COLD_BLOCK, Timeline
from stallwatch.schemas import ARRIVAL
from stallwatch.trust import churn, repeats, velocity
from stallwatch.workspace import materialize
from tests.compare import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 and the null key each have a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 + 1 END AS key"
    return spark.range(6000).selectExpr(
        key_expr, "id % 7 - 3 AS at", "id", "if(id % 211 = 0, id, NULL) AS rare"
    )


def test_timeline_splits_hot_keys_into_small_blocks_despite_timestamp_ties(
    skewed, configure
):
    configure({"spark.stallwatch.blockRows": 50})
    block_counts = (
        Timeline(skewed, ["key"], ["at", "id"])
        .with_blocks(skewed)
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in block_counts) < 400
    assert {row.key for row in block_counts if row[BLOCK_COLUMN] != COLD_BLOCK} == {
        0,
        None,
    }


def test_timeline_scans_match_window_functions(skewed, everything_hot):
    timeline = Timeline(skewed, ["key"], ["at", "id"])
    rare_col = F.col("rare")
    window = Window.partitionBy("key").orderBy("at", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    for actual_df, expected_col in [
        (timeline.running_sum(skewed, found=F.col("id")), F.sum("id").over(window)),
        (
            timeline.total(skewed, found=F.col("id")),
            F.sum("id").over(window.rowsBetween(start, end)),
        ),
        (timeline.latest(skewed, found=rare_col), F.last(rare_col, True).over(window)),
        (
            timeline.previous(skewed, found=rare_col),
            F.last(rare_col, True).over(window.rowsBetween(start, -1)),
        ),
        (
            timeline.following(skewed, found=rare_col),
            F.first(rare_col, True).over(window.rowsBetween(1, end)),
        ),
    ]:
        assert_rows_equal(actual_df, skewed.withColumn("found", expected_col).collect())


def test_as_of_join_scans_probe_side_once(spark, skewed, everything_hot):
    probe_df = materialize(skewed.drop("rare"))
    values_df = skewed.filter("rare IS NOT NULL").withColumn("id", -skewed.id - 1)
    events_df = probe_df.unionByName(values_df, allowMissingColumns=True)
    timeline = Timeline(events_df, ["key"], ["at", "id"])
    joined_df = timeline.latest(events_df, found=F.col("rare"))
    assert (
        timeline.block_count
        and joined_df._jdf.queryExecution().optimizedPlan().toString().count("parquet")
        == 1
    )
    expected_col = F.last("rare", True).over(
        Window.partitionBy("key").orderBy("at", "id")
    )
    assert_rows_equal(joined_df, events_df.withColumn("found", expected_col).collect())


def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.sum("count"))
    )
    assert {row[2] for row in joined_df.collect()} == {1, 30_000**2}
    assert (
        "SortMergeJoin(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="hash differently"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_trailing_median_spans_chunks_and_arrow_batches(
    spark, everything_hot, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabc"), position, float(rng.randrange(50)))
        for position in range(300)
    ]
    expected = []
    for key, position, value in rows:
        history = [
            prior_value
            for prior_key, _, prior_value in rows[:position]
            if prior_key == key
        ][-10:]
        expected.append(
            (
                key,
                position,
                value,
                median(history) if len(history) >= 3 else None,
                len(history),
            )
        )
    df = create_local_df(spark, rows, "key string, place int, value double")
    assert_rows_equal(trailing_median(df, ["key"], ["place"], "value", 10, 3), expected)


@pytest.mark.parametrize(
    "masks",
    [hamming.MATCH_ALL_MASKS, hamming.complete_masks(6)],
    ids=["refined", "masked"],
)
def test_find_close_pairs_returns_all_pairs_in_oversized_buckets(
    spark, configure, masks
):
    configure({"spark.stallwatch.bucketRows": 20})
    rng = random.Random(2)
    centres = [rng.getrandbits(40) - 2**63 for _ in range(150)]
    bit_flips = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(8)))
        for _ in range(500)
    ]
    hashes = sorted(
        {rng.choice([centres[0], *rng.sample(centres, 3)]) ^ flip for flip in bit_flips}
    )
    hashes_df = create_local_df(
        spark, [(h, h, True) for h in hashes], "id bigint, phash bigint, probe boolean"
    )
    expected = [
        (a, b, (a ^ b).bit_count())
        for a, b in combinations(hashes, 2)
        if (a ^ b).bit_count() <= 6
    ]
    assert_rows_equal(
        hamming.find_close_pairs(hashes_df, hamming.HammingCriteria(masks, 6)).select(
            "a.id", "b.id", "distance"
        ),
        expected,
    )


def test_cheapest_masks_scale_with_hash_count_without_losing_recall():
    rng = random.Random(10)
    bit_flips = [sum(1 << bit for bit in rng.sample(range(64), 6)) for _ in range(2000)]
    mask_sets = [
        hamming.cheapest_masks(6, count) for count in (10**3, 10**6, 10**8, 10**10)
    ]
    assert list(map(len, mask_sets)) == [7, 28, 84, 210]
    assert all(
        any(flip & mask == 0 for mask in masks)
        for masks in mask_sets
        for flip in bit_flips
    )


OBSERVATION_SCHEMA = "at bigint, shown int, owner bigint, id bigint, phash bigint"


def generate_clustered_hash(rng: random.Random) -> int:
    """Return a random hash at or near one of a few cluster centres, skewed towards the first."""
    centre = rng.choice(
        [-(2**62), -(2**62), rng.randrange(1, 30) * 0x0123456789ABCDEF % 2**63]
    )
    return centre ^ sum(
        1 << bit for bit in rng.sample(range(0, 63, 4), rng.randrange(6))
    )


def distance_if_close(a: int, b: int, masks: tuple[int, ...]) -> int | None:
    distance = ((a ^ b) % 2**64).bit_count()
    return (
        distance
        if distance <= 6 and any((a ^ b) & mask == 0 for mask in masks)
        else None
    )


@pytest.mark.parametrize(
    "masks", [hamming.MATCH_ALL_MASKS, QUARTER_MASKS], ids=["any", "quarters"]
)
def test_finds_latest_and_nearest_match_from_another_owner_in_dense_cluster(
    spark, everything_hot, masks
):
    rng = random.Random(7)
    rows = [
        (
            rng.randrange(90),
            rng.randrange(2),
            rng.randrange(3),
            id,
            generate_clustered_hash(rng),
        )
        for id in range(500)
    ]
    expected_latest, expected_nearest = [], []
    for timestamp, _, owner, id, phash in (row for row in rows if not row[1]):
        candidates = [
            row for row in rows if row[1] and row[0] < timestamp and row[2] != owner
        ]
        distances = [
            (row[0], row[2], distance_if_close(phash, row[4], masks))
            for row in candidates
        ]
        if matches := [
            (seen_at, other_owner, -distance)
            for seen_at, other_owner, distance in distances
            if distance is not None
        ]:
            expected_latest.append((id, max(matches)))
            expected_nearest.append(
                (id, -max(neg_distance for *_, neg_distance in matches))
            )
    df = create_local_df(spark, rows, OBSERVATION_SCHEMA)
    criteria = hamming.HammingCriteria(masks, 6)
    order_by = ["at", "shown", "owner"]
    assert_rows_equal(
        Sightings(df, criteria, order_by, ["id"]).last_matches().select("id", "last"),
        expected_latest,
    )
    assert_rows_equal(
        crowds.earlier_matches(df, [*order_by, "id"], criteria)
        .groupBy("id")
        .min("min_distance"),
        expected_nearest,
    )


def test_only_rows_without_recent_match_fall_back_to_full_search(
    spark, configure, monkeypatch
):
    configure({"spark.stallwatch.tileRows": 100})
    rng = random.Random(12)
    full_search_inputs = []
    original_among_all = crowds._among_all
    monkeypatch.setattr(
        crowds,
        "_among_all",
        lambda df, *args: full_search_inputs.append(df)
        or original_among_all(df, *args),
    )
    hashes = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(3000)
    ]
    hashes[5] = hashes[2990] = 0xFFF
    expected = []
    for id, phash in enumerate(hashes):
        distances = (
            (other_id, distance_if_close(phash, hashes[other_id], QUARTER_MASKS))
            for other_id in reversed(range(id))
        )
        matches = (
            (id, (other_id, other_id, -distance))
            for other_id, distance in distances
            if distance is not None
        )
        expected += islice(matches, 1)
    rows = [
        (id, shown, id, id, phash)
        for id, phash in enumerate(hashes)
        for shown in (0, 1)
    ]
    criteria = hamming.HammingCriteria(QUARTER_MASKS, 6)
    matches_df = crowds.latest_matches(
        create_local_df(spark, rows, OBSERVATION_SCHEMA),
        ["at", "owner", "shown"],
        criteria,
    )
    assert_rows_equal(matches_df.groupBy("id").agg(F.max("last")), expected)
    assert (2990, (5, 5, 0)) in expected and full_search_inputs[0].filter(
        "shown = 0"
    ).count() < len(hashes) / 50


def test_latest_matches_breaks_timestamp_ties_by_distance_across_blocks(
    spark, everything_hot
):
    rows = [(1, 1, 7, id, 0b111 if id else 0b1) for id in range(18)] + [
        (2, 0, 8, 99, 0)
    ]
    criteria = hamming.HammingCriteria(hamming.MATCH_ALL_MASKS, 6)
    matches_df = crowds.latest_matches(
        create_local_df(spark, rows, OBSERVATION_SCHEMA),
        ["at", "shown", "owner", "id"],
        criteria,
    )
    assert_rows_equal(matches_df.groupBy("id").agg(F.max("last")), [(99, (1, 7, -1))])


def test_matches_are_counted_once_across_partitions_tiles_and_masks(spark, configure):
    configure(
        {
            "spark.stallwatch.bucketRows": 60,
            "spark.stallwatch.roomFanOut": 1,
            "spark.stallwatch.tileRows": 40,
        }
    )
    rng = random.Random(8)
    hashes = [generate_clustered_hash(rng) for _ in range(700)]
    expected_counts = [
        (
            id,
            sum(
                distance_if_close(phash, prior_hash, QUARTER_MASKS) is not None
                for prior_hash in hashes[:id]
            ),
        )
        for id, phash in enumerate(hashes)
    ]
    rows = [
        (id // 3, shown, id, id, phash)
        for id, phash in enumerate(hashes)
        for shown in (0, 1)
    ]
    criteria = hamming.HammingCriteria(QUARTER_MASKS, 6)
    sightings = Sightings(
        create_local_df(spark, rows, OBSERVATION_SCHEMA),
        criteria,
        ["at", "owner", "shown"],
    )
    assert_rows_equal(
        sightings.match_counts().select("id", "matches"),
        [row for row in expected_counts if row[1]],
    )


def test_near_duplicate_cluster_is_linked_without_enumerating_all_pairs(
    spark, configure
):
    configure({"spark.stallwatch.bucketRows": 20})
    # The earliest set shares the cluster's tokens but is not similar, so it must not become the cluster leader.
    token_sets = [list(range(60))] + [[*range(30), 1000 + i] for i in range(400)]
    rows = [(key, key, "", tokens) for key, tokens in enumerate(token_sets)]
    sets_df = create_local_df(
        spark, rows, "id bigint, key bigint, scope string, tokens array<bigint>"
    )
    edges = find_similar_sets(sets_df, 0.6, is_earlier).select("a.id", "b.id").collect()
    assert {later_id for _, later_id in edges} == set(range(2, 401))
    assert len(edges) < 3 * len(token_sets)


def test_two_clusters_in_one_bucket_get_separate_leaders(spark, configure):
    configure({"spark.stallwatch.bucketRows": 20})
    entries_df = spark.range(900).selectExpr(
        "0L AS bucket", "struct(id, id % 3 = 0 AS side) AS item", "true AS probe"
    )
    same_side_matcher = Matcher(
        lambda a, b: a["side"] == b["side"],
        lambda candidates_df: candidates_df.distinct(),
    )
    edges_df = find_similar_pairs(entries_df, same_side_matcher, is_earlier).select(
        "a.id", "b.id"
    )
    assert_rows_equal(
        edges_df, [(int(later_id % 3 > 0), later_id) for later_id in range(2, 900)]
    )


def assert_sparse_edges_match_pairs(edges_df, adjacency: np.ndarray) -> None:
    """Assert that the edges are a sparse subset of the matrix with the same components and later endpoints."""

    def label_components(src, dst):
        labels = np.arange(len(adjacency))
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            previous_labels = labels.copy()
            np.minimum.at(labels, np.r_[src, dst], labels[np.r_[dst, src]])
        return labels.tolist()

    (earlier_ids, later_ids), all_pairs = np.array(
        edges_df.select("a.id", "b.id").collect()
    ).T, np.nonzero(np.triu(adjacency, 1))
    assert len(all_pairs[0]) > 100 * len(adjacency) and len(later_ids) < 12 * len(
        adjacency
    )
    assert adjacency[earlier_ids, later_ids].all() and set(later_ids) == set(
        all_pairs[1]
    )
    assert label_components(earlier_ids, later_ids) == label_components(*all_pairs)


def test_two_loose_text_clusters_are_each_connected_by_sparse_edges(spark):
    rng = random.Random(13)
    token_sets = [
        [*range(6), *rng.sample(range(6 + key % 2 * 40, 46 + key % 2 * 40), 24)]
        for key in range(3000)
    ]
    token_matrix = np.array(
        [np.bincount(tokens, minlength=86) for tokens in token_sets], np.float32
    )
    rows = [(key, key, "", tokens) for key, tokens in enumerate(token_sets)]
    sets_df = create_local_df(
        spark, rows, "id bigint, key bigint, scope string, tokens array<bigint>"
    )
    assert_sparse_edges_match_pairs(
        find_similar_sets(sets_df, 0.55, is_earlier),
        token_matrix @ token_matrix.T >= 22,
    )


def test_photo_variants_are_connected_by_sparse_edges(spark):
    rng = random.Random(11)
    hashes = list(
        {
            sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 5)))
            for _ in range(4000)
        }
    )
    pairwise_xor = np.array(hashes)[:, None] ^ np.array(hashes)
    adjacency = (np.bitwise_count(pairwise_xor) <= 6) & np.any(
        [pairwise_xor & mask == 0 for mask in QUARTER_MASKS], axis=0
    )
    hashes_df = create_local_df(
        spark,
        [(*item, True) for item in enumerate(hashes)],
        "id bigint, phash bigint, probe boolean",
    )
    assert_sparse_edges_match_pairs(
        hamming.find_spanning_pairs(
            hashes_df, hamming.HammingCriteria(QUARTER_MASKS, 6)
        ),
        adjacency,
    )


def test_find_index_candidates_does_not_shuffle_large_photo_index(spark):
    index_df = spark.range(1_000_000).selectExpr(
        "xxhash64(id) AS fingerprint", "id AS seen"
    )
    probe_df = spark.range(10).selectExpr(
        f"xxhash64(id) ^ {0b11 << 16 | 0b11 << 32 | 0b11 << 48}L AS fingerprint"
    )
    candidates_df = repeats.find_index_candidates(
        index_df, probe_df, repeats.build_photo_matcher()
    )
    candidate_ids = {row.seen for row in candidates_df.collect()}
    assert candidate_ids >= set(range(10)) and len(candidate_ids) < 100
    plan_node = candidates_df._jdf.queryExecution().executedPlan().initialPlan()
    while not plan_node.children().isEmpty():
        assert plan_node.nodeName() != "Exchange"
        plan_node = plan_node.children().head()


def test_find_similar_sets_includes_pairs_at_threshold(spark):
    rng = random.Random(3)
    token_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    rows = [(key, key, "", list(tokens)) for key, tokens in enumerate(token_sets)]
    sets_df = create_local_df(
        spark, rows, "id bigint, key bigint, scope string, tokens array<bigint>"
    )
    similarities = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
    ]
    expected = [pair for pair in similarities if pair[2] >= 0.6]
    assert any(similarity == 0.6 for *_, similarity in expected)
    assert_rows_equal(
        find_similar_sets(sets_df, 0.6).select("a.id", "b.id", "similarity"), expected
    )


def test_sets_without_rare_tokens_are_rebucketed_by_next_shared_tokens(
    spark, configure, monkeypatch
):
    configure({"spark.stallwatch.bucketRows": 2})
    rng = random.Random(9)
    entries_calls = []
    original_entries = jaccard._entries
    monkeypatch.setattr(
        jaccard,
        "_entries",
        lambda *args: entries_calls.append(1) or original_entries(*args),
    )
    token_sets = (
        list({frozenset(rng.sample(range(30), rng.randint(1, 5))) for _ in range(1500)})
        + [{0}, {0}, {1, 2}] * 2
    )
    rows = [(key, key, "", list(tokens)) for key, tokens in enumerate(token_sets)]
    sets_df = create_local_df(
        spark, rows, "id bigint, key bigint, scope string, tokens array<bigint>"
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if len(a & b) / len(a | b) >= 0.6
    ]
    assert_rows_equal(find_similar_sets(sets_df, 0.6).select("a.id", "b.id"), expected)
    assert len(entries_calls) > 2


def test_connected_components_handles_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1500, n) for n in range(1000, 2000)]
        + [(-1, -2), (-2, -1), (-9, -9)]
    )
    components_df = graph.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows_equal(stats_df, [(0, 500, 501), (1000, 1999, 1000), (-2, -1, 2)])


def test_roots_resolves_root_and_depth_in_deep_forest(spark, everything_hot):
    rng = random.Random(4)
    root_and_depth = {}
    expected = []
    for node in range(3, 700):
        parent = node - rng.choice([1, 3, 3, 3])
        root, depth = root_and_depth.get(parent, (parent, 0))
        root_and_depth[node] = root, depth + 1
        expected.append((node, parent, *root_and_depth[node]))
    parents_df = create_local_df(
        spark, [row[:2] for row in expected], "node bigint, parent bigint"
    )
    assert_rows_equal(graph.roots(parents_df, ["node"]), expected)


@pytest.mark.parametrize("spread_seconds", [500, 4200], ids=["one burst", "forgetting"])
def test_hot_seller_velocity_matches_sequential_reference(
    spark, everything_hot, spread_seconds
):
    rng = random.Random(5)
    seller_state = {1: {}, 2: {}}
    rows = []
    expected_counts = []
    for offset in range(900):
        seller_id, listing_id = rng.choice([1, 1, 2]), rng.choice(
            [0, rng.randrange(80), offset, offset]
        )
        created_at = rng.randrange(0, spread_seconds, 100) + offset // 100 * 300
        updated_state = seller_state[seller_id] | {listing_id: (created_at, offset)}
        seller_state[seller_id] = {
            key: entry
            for key, entry in updated_state.items()
            if entry[0] > created_at - 3600
        }
        expected_counts.append(
            sum(
                created_at - 600 <= timestamp <= created_at
                for timestamp, _ in seller_state[seller_id].values()
            )
        )
        rows.append((0, 0, 0, offset, seller_id, listing_id, created_at * 1_000_000))
    retained_offsets = {
        offset for entries in seller_state.values() for _, offset in entries.values()
    }
    postings_df = create_local_df(
        spark, rows, f"{ARRIVAL}, seller_id bigint, listing_id bigint, created bigint"
    )
    actual_df = velocity.compute_velocity_on_arrival(postings_df).select(
        "kafka_offset", "recent_listings", "remembered"
    )
    assert_rows_equal(
        actual_df,
        [
            (offset, count, offset in retained_offsets)
            for offset, count in enumerate(expected_counts)
        ],
    )


def test_hot_listing_churn_windows_resume_from_open_window(spark, everything_hot):
    rng = random.Random(6)
    window_start_ms = 2_000_000
    edit_count = 3
    expected = []
    rows = [(0, window_start_ms, 0, -1, 1, edit_count)]
    for offset, edit_ms in enumerate(
        sorted(rng.randrange(0, 90_000_000, 400_000) for _ in range(400))
    ):
        window_start_ms, edit_count = (
            (edit_ms, 1)
            if edit_ms >= window_start_ms + 3_600_000
            else (window_start_ms, edit_count + 1)
        )
        rows.append((1, edit_ms, 0, offset, 1, 1))
        expected.append((offset, window_start_ms, edit_count))
    actual_df = churn.assign_edit_windows(
        create_local_df(spark, rows, f"{ARRIVAL}, listing_id bigint, weight bigint")
    )
    assert_rows_equal(
        actual_df.filter("batch = 1").select(
            "kafka_offset", "window_start_ms", "edit_number"
        ),
        expected,
    )
