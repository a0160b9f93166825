"""Queries for individual warehouse models and for the jobs that build, test and publish them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwatch.jobs.cycle import BatchCycle
from stallwatch.jobs.end_to_end import process_backlog
from stallwatch.jobs.growing_warehouse import GrowingWarehouse
from stallwatch.jobs.warehouse import (
    ANALYTICS_SCHEMA,
    PUBLISHED,
    Warehouse,
    build_summary,
    change_summary,
    outcome_summary,
)
from stallwatch.operators import offsets
from stallwatch.plans import history, models, quality, reconciliation
from stallwatch.queries.defaults import REFRESH_AS_OF, WAREHOUSE_AS_OF
from stallwatch.sources import catalog
from stallwatch.sources.dataset import (
    read_table,
    open_stored_lake,
    stream_table,
    get_table_path,
    create_working_lake,
)
from stallwatch.streaming.dimensions import ListingDimension
from stallwatch.workspace import allocate_folder


def _build_model(
    name: str, spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    return models.build_model_plan(
        name, open_stored_lake(spark, data_dir).read(), as_of
    )


def stg_cdc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived log message, with its row image."""
    return _build_model("stg_cdc_events", spark, data_dir)


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's listing messages into typed change records."""
    return _build_model("stg_listings", spark, data_dir)


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's seller messages into typed change records."""
    return _build_model("stg_sellers", spark, data_dir)


def stg_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's create and snapshot events for buyer interactions into typed rows."""
    return _build_model("stg_interactions", spark, data_dir)


def stg_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first risk record in the lake for each scored message."""
    return _build_model("stg_risk_events", spark, data_dir)


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every listing in the lake."""
    return _build_model("dim_listing", spark, data_dir)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of every non-deleted seller."""
    return _build_model("dim_seller", spark, data_dir)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and subcategory pairs with their dimension keys."""
    return _build_model("dim_category", spark, data_dir)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location with its dimension key and city."""
    return _build_model("dim_location", spark, data_dir)


def fact_listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per listing change, classified by event type."""
    return _build_model("fact_listing_events", spark, data_dir)


def fact_listing_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per buyer interaction, with its date."""
    return _build_model("fact_listing_interactions", spark, data_dir)


def fact_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per scored listing change, with a column per flag type."""
    return _build_model("fact_risk_events", spark, data_dir)


def mart_seller_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health score and its underlying counts for every non-deleted seller."""
    return _build_model("mart_seller_health", spark, data_dir)


def mart_listing_quality(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Return the freshness, engagement, latest risk and quality band of every non-deleted listing."""
    return _build_model("mart_listing_quality", spark, data_dir, as_of)


def mart_marketplace_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel per category and location."""
    return _build_model("mart_marketplace_funnel", spark, data_dir)


def mart_trust_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trust metrics."""
    return _build_model("mart_trust_metrics", spark, data_dir)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history as validity intervals (SCD Type 2) for point-in-time lookups."""
    return history.price_history(stg_listings(spark, data_dir))


def dim_listing_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension from the lake and update it incrementally from the backlog's CDC stream."""
    backlog = stream_table(spark, data_dir, "topic_messages")
    lake = open_stored_lake(spark, data_dir).read()
    return (
        ListingDimension(backlog, allocate_folder(spark, "listing-dimension"), lake)
        .drain()
        .read()
    )


def dq_report(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Build the models that have data quality tests and report the failures per test."""
    warehouse = Warehouse(spark, allocate_folder(spark, "warehouse"))
    return warehouse.test(
        warehouse.build(
            open_stored_lake(spark, data_dir).read(), as_of, quality.PRIMARY_KEYS
        )
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Build and test all models, then report the row count and test results of each."""
    warehouse = Warehouse(spark, allocate_folder(spark, "warehouse"))
    built_models = warehouse.build(open_stored_lake(spark, data_dir).read(), as_of)
    return build_summary(built_models, warehouse.test(built_models))


def warehouse_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Build the serving tables, publish them to the analytics schema and describe them from the catalog."""
    warehouse = Warehouse(spark, allocate_folder(spark, "warehouse"))
    warehouse.build(open_stored_lake(spark, data_dir).read(), as_of, PUBLISHED)
    warehouse.publish()
    return catalog.describe_tables(spark, ANALYTICS_SCHEMA, PUBLISHED)


def batch_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Build, test and publish the warehouse, then reconcile the Kafka log, lake and warehouse per topic."""
    warehouse = Warehouse(spark, allocate_folder(spark, "warehouse"))
    cycle = BatchCycle(
        open_stored_lake(spark, data_dir),
        warehouse,
        lambda: read_table(spark, data_dir, "offset_snapshots"),
    )
    return cycle.run(as_of)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_AS_OF
) -> DataFrame:
    """Build the warehouse, append the lake increment, refresh incrementally and report how each model changed."""
    lake = create_working_lake(spark, data_dir)
    warehouse = GrowingWarehouse(spark, allocate_folder(spark, "warehouse"))
    before = warehouse.build(open_stored_lake(spark, data_dir).read(), WAREHOUSE_AS_OF)
    lake.append(read_table(spark, data_dir, "lake_increment"))
    after = warehouse.build(lake.read(), as_of)
    warehouse.publish()
    return change_summary(before, after, warehouse.test(after))


def cycle_partial_publish(
    spark: SparkSession, data_dir: str, failing: str = "stg_risk_events"
) -> DataFrame:
    """Simulate one model failing in a batch cycle that adds the lake increment; report what is built and served."""

    def raise_simulated_failure(*_inputs) -> DataFrame:
        raise RuntimeError(f"{failing} was made to fail for this rehearsal")

    lake = open_stored_lake(spark, data_dir)
    snapshots = read_table(spark, data_dir, "offset_snapshots")
    warehouse = Warehouse(spark, allocate_folder(spark, "warehouse"))
    existing_messages = lake.read()
    warehouse.build(existing_messages, WAREHOUSE_AS_OF)
    warehouse.publish()

    failing_warehouse = Warehouse(
        spark,
        warehouse.root,
        models.MODELS
        | {failing: replace(models.MODELS[failing], build=raise_simulated_failure)},
    )
    new_messages = offsets.exclude_offsets(
        read_table(spark, data_dir, "lake_increment"),
        offsets.build_offset_bitmaps(existing_messages),
    )
    cycle = BatchCycle(lake, failing_warehouse, lambda: snapshots)
    cutoffs = reconciliation.get_current_cutoffs(snapshots)
    build_result, _ = cycle.run_over(
        existing_messages.unionByName(new_messages), cutoffs, WAREHOUSE_AS_OF
    )
    return outcome_summary(failing_warehouse, build_result)


def log_to_marts_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Score the backlog and archive it into a copy of the lake, then publish and reconcile the result."""
    lake = create_working_lake(spark, data_dir)
    snapshots, benchmarks = (
        read_table(spark, data_dir, name)
        for name in ("offset_snapshots", "benchmark_prices")
    )
    backlog_path = get_table_path(data_dir, "topic_messages")
    return process_backlog(
        backlog_path,
        lake,
        snapshots,
        benchmarks,
        allocate_folder(spark, "backlog"),
        as_of,
    )
