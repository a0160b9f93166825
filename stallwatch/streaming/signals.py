"""Streaming trust signals. Each applies its batch operator to a micro-batch plus the state it needs.

State is stored in tables rather than Spark's per-key state store because of key skew. The state store sends all
rows for a key to one task, and a single seller, phone, subcategory or photo can account for much of a batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.operators.frames import (
    first_per_key,
    last_per_key,
    sum_columns,
    union_all,
)
from stallwatch.plans.changes import (
    IS_NEW_LISTING,
    IS_PRICE_EDIT,
    IS_SCORED,
    IS_SELLER_PROFILE,
)
from stallwatch.rules import Limits
from stallwatch.schemas import ARRIVAL, ARRIVAL_ORDER, POSITION
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable, KeyedTable
from stallwatch.streaming.intake import DeduplicatingDecoder
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.trust import churn, phones, prices, repeats, velocity
from stallwatch.workspace import materialize

# Decoded columns needed to identify the change type.
COMMON_COLUMNS = (
    "error",
    "op",
    "has_after",
    "listing_id",
    "seller_id",
    "price",
    "price_before",
)

_EVENT_SCHEMA = "kafka_partition int, kafka_offset bigint, listing_id bigint"


class Signal:
    """Base class for a trust signal evaluated on listing changes."""

    # SQL predicate that selects the signal's decoded changes, and the columns it needs beyond `COMMON_COLUMNS`.
    reads: str
    columns: tuple[str, ...] = ()
    # Schema of the findings, and the SQL expression for a finding's flag (NULL if not flagged).
    findings: str
    flag: str

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        """Return the findings for a batch's new changes matching `reads`, and update state asynchronously."""
        raise NotImplementedError

    def remember(self, changes: DataFrame, batch: Batch) -> None:
        """Apply the same asynchronous state update as `observe` without returning findings."""
        self.observe(changes, batch)


class _DuplicateSignal(Signal):
    reads = IS_NEW_LISTING

    def __init__(
        self, spark: SparkSession, path: str, matcher: repeats.SimilarityMatcher
    ):
        self.likeness = matcher
        self.index = AppendTable(spark, path, matcher.index_schema)

    def remember(self, changes: DataFrame, batch: Batch) -> None:
        self._add_to_index(self.likeness.sightings(changes), batch)

    def _add_to_index(self, occurrences: DataFrame, batch: Batch) -> DataFrame:
        index_entries = self.index.read(before=batch.id)
        if self.index.has_batches(before=batch.id):
            index_entries = repeats.find_index_candidates(
                index_entries, occurrences, self.likeness
            )
        first_occurrences = repeats.get_first_occurrences(occurrences, index_entries)
        batch.write(
            self.index, repeats.get_index_additions(first_occurrences, batch.id)
        )
        return first_occurrences

    def _nearest(self, changes: DataFrame, batch: Batch) -> DataFrame:
        occurrences = materialize(self.likeness.sightings(changes))
        return self.likeness.nearest(
            occurrences, self._add_to_index(occurrences, batch)
        )


class DuplicateText(_DuplicateSignal):
    """Flags new listings whose text nearly duplicates an earlier listing in the same category, even a deleted one."""

    columns = ("category", "title", "description")
    findings = f"{_EVENT_SCHEMA}, is_near_duplicate boolean"
    flag = "if(is_near_duplicate, 'near_duplicate', NULL)"

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        super().__init__(
            spark, path, repeats.build_text_matcher(limits.min_text_similarity)
        )

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        return self._nearest(changes, batch).withColumn(
            "is_near_duplicate", F.col("min_distance").isNotNull()
        )


class DuplicatePhoto(_DuplicateSignal):
    """Flags new listings whose photo nearly duplicates that of any earlier listing, even a deleted one."""

    columns = ("image_phash",)
    findings = f"{_EVENT_SCHEMA}, is_duplicate_image boolean, min_distance int"
    flag = "if(is_duplicate_image, 'duplicate_image', NULL)"

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        super().__init__(
            spark, path, repeats.build_photo_matcher(limits.max_photo_distance)
        )

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        without_photo = changes.filter("image_phash IS NULL").select(
            *POSITION, "listing_id"
        )
        nearest_matches = union_all([self._nearest(changes, batch), without_photo])
        return nearest_matches.withColumn(
            "is_duplicate_image", F.col("min_distance").isNotNull()
        )


class SellerVelocity(Signal):
    """Flags new listings from sellers who post many listings within minutes."""

    reads = IS_NEW_LISTING
    columns = ("created_at",)
    findings = f"{_EVENT_SCHEMA}, seller_id bigint, recent_listings bigint, is_velocity boolean"
    flag = "if(is_velocity, 'seller_velocity', NULL)"

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        self.limits = limits
        state_schema = f"{ARRIVAL}, seller_id bigint, listing_id bigint, created bigint"
        self.postings = KeyedTable(spark, path, state_schema, ["seller_id"])

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        created_us = times.epoch_us(F.col("created_at")).alias("created")
        new_postings = changes.select(
            *ARRIVAL_ORDER, "seller_id", "listing_id", created_us
        )
        posting_history = new_postings.unionByName(
            self.postings.read(batch.id, keys_of=new_postings)
        )
        with_velocity = materialize(
            velocity.compute_velocity_on_arrival(posting_history, self.limits)
        )
        batch.write(self.postings, with_velocity.filter("remembered"))
        return with_velocity.filter(F.col("batch") == batch.id)


class PriceChurn(Signal):
    """Flags listings whose price is edited repeatedly within the churn window."""

    reads = IS_PRICE_EDIT
    findings = (
        f"{_EVENT_SCHEMA}, window_start_ms bigint, edit_number bigint, is_churn boolean"
    )
    flag = "if(is_churn, 'price_churn', NULL)"

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        self.limits = limits
        self.open_windows = KeyedTable(
            spark, path, f"{ARRIVAL}, listing_id bigint, weight bigint", ["listing_id"]
        )

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        new_edits = changes.selectExpr(*ARRIVAL_ORDER, "listing_id", "1L AS weight")
        windowed = churn.assign_edit_windows(
            new_edits.unionByName(self.open_windows.read(batch.id, keys_of=new_edits)),
            self.limits,
        )
        windowed = materialize(windowed.filter(F.col("batch") == batch.id))
        state_columns = {
            "kafka_ts_ms": F.col("window_start_ms"),
            "weight": F.col("edit_number"),
        }
        batch.write(
            self.open_windows,
            last_per_key(windowed, ["listing_id"], ARRIVAL_ORDER).withColumns(
                state_columns
            ),
        )
        return windowed


class BenchmarkPrice(Signal):
    """Flags property prices that are outliers relative to the area benchmark. Stateless."""

    reads = f"{IS_SCORED} AND {prices.IS_BENCHMARKED}"
    columns = ("category", "location")
    findings = f"{_EVENT_SCHEMA}, location string, price double, median_price double, price_flag string"
    flag = "price_flag"

    def __init__(self, benchmarks: DataFrame, limits: Limits = Limits()):
        self.benchmarks, self.limits = benchmarks, limits

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        return prices.compare_to_benchmark(changes, self.benchmarks, self.limits)


class RollingPrice(Signal):
    """Flags non-benchmarked prices that are outliers relative to their subcategory's rolling median."""

    reads = f"{IS_SCORED} AND NOT {prices.IS_BENCHMARKED}"
    columns = prices.PEER_GROUP_KEY
    findings = f"{_EVENT_SCHEMA}, price double, history_size int, median_price double, price_flag string"
    flag = "price_flag"

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        self.limits = limits
        state_schema = f"{ARRIVAL}, category string, subcategory string, price double"
        self.recent = KeyedTable(spark, path, state_schema, prices.PEER_GROUP_KEY)

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        new_prices = changes.select(
            *ARRIVAL_ORDER, *prices.PEER_GROUP_KEY, "price", "listing_id"
        )
        history = union_all(
            [new_prices, self.recent.read(batch.id, keys_of=new_prices)]
        )
        batch.write(
            self.recent,
            last_per_key(
                history, prices.PEER_GROUP_KEY, ARRIVAL_ORDER, self.limits.price_history
            ),
        )
        return prices.compare_to_rolling_median(
            history, ARRIVAL_ORDER, self.limits
        ).filter(F.col("batch") == batch.id)


class SharedPhone(Signal):
    """Flags listings whose seller's phone number has been used by more than one account."""

    reads = f"({IS_SCORED}) OR ({IS_SELLER_PROFILE})"
    columns = ("phone",)
    findings = f"{_EVENT_SCHEMA}, seller_id bigint, phone string, accounts bigint, is_shared_phone boolean"
    flag = "if(is_shared_phone, 'shared_phone', NULL)"

    def __init__(self, spark: SparkSession, path: str):
        account_schema = "seller_id bigint, phone string"
        self.current_phones = KeyedTable(
            spark,
            f"{path}/current_phones",
            f"{ARRIVAL}, {account_schema}",
            ["seller_id"],
        )
        self.accounts = AppendTable(
            spark, f"{path}/accounts", account_schema, ["seller_id", "phone"]
        )
        self.account_counts = KeyedTable(
            spark, f"{path}/counts", f"{ARRIVAL}, phone string, added bigint", ["phone"]
        )

    def observe(self, changes: DataFrame, batch: Batch) -> DataFrame:
        events = changes.filter(IS_SCORED).select(
            *ARRIVAL_ORDER, "listing_id", "seller_id"
        )
        profiles = changes.filter(IS_SELLER_PROFILE).select(
            *ARRIVAL_ORDER, "seller_id", "phone"
        )
        batch.write(
            self.current_phones, last_per_key(profiles, ["seller_id"], ARRIVAL_ORDER)
        )
        new_accounts_future = batch.tasks.submit(self._add_accounts, profiles, batch)
        profile_history = profiles.unionByName(
            self.current_phones.read(batch.id, keys_of=events)
        )
        previous_counts = self.account_counts.read(batch.id, keys_of=profile_history)

        increments = union_all([new_accounts_future.result(), previous_counts])
        counts = increments.groupBy("phone").agg(
            F.max(F.struct(*ARRIVAL_ORDER)).alias("last"), *sum_columns("added")
        )
        batch.write(
            self.account_counts,
            counts.select("last.*", "phone", "added").filter(
                F.col("batch") == batch.id
            ),
        )
        return phones.with_phone_accounts(events, profile_history, increments)

    def _add_accounts(self, profiles: DataFrame, batch: Batch) -> DataFrame:
        """Return the first profile of each new (seller, phone) pair, and store the pairs asynchronously."""
        first_occurrences = first_per_key(profiles, self.accounts.keys, ARRIVAL_ORDER)
        new_accounts = first_occurrences.join(
            self.accounts.read(batch.id, keys_of=profiles), self.accounts.keys, "anti"
        )
        new_accounts = materialize(new_accounts.withColumn("added", F.lit(1)))
        batch.write(self.accounts, new_accounts)
        return new_accounts


class SignalMonitor(StreamJob):
    """Runs one signal in isolation and stores its full `findings`, for tuning it or explaining its flags."""

    in_log_order = True

    def __init__(self, source: Source, root: str, signal: Signal):
        super().__init__(source, root)
        self._intake = DeduplicatingDecoder(self.spark, self.root)
        self._signal = signal
        self.findings = AppendTable(
            self.spark, f"{self.root}/findings", signal.findings
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        changes = self._intake.take(
            df, batch, (*COMMON_COLUMNS, *self._signal.columns), self._signal.reads
        )
        batch.write(self.findings, self._signal.observe(changes, batch))
