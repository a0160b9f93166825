"""Topic names, key columns and schemas for all of the library's inputs."""

SELLERS_TOPIC = "mkt.public.sellers"
LISTINGS_TOPIC = "mkt.public.listings"
INTERACTIONS_TOPIC = "mkt.public.listing_interactions"
RISK_TOPIC = "risk.events"
DEAD_LETTER_TOPIC = "mkt.dlq"
CHANGE_TOPICS = (SELLERS_TOPIC, LISTINGS_TOPIC, INTERACTIONS_TOPIC)
ALL_TOPICS = (*CHANGE_TOPICS, RISK_TOPIC)

ARCHIVER_GROUP = "s3-archiver"
DETECTOR_GROUP = "risk-detector"
GROUP_TOPICS = {ARCHIVER_GROUP: ALL_TOPICS, DETECTOR_GROUP: CHANGE_TOPICS}
SERVICE_GROUPS = {"archiver": ARCHIVER_GROUP, "detector": DETECTOR_GROUP}

# Key columns for a message's position within its topic, its unique ID, its Kafka partition and its broker arrival order.
POSITION = ("kafka_partition", "kafka_offset")
MESSAGE_ID = ("topic", *POSITION)
LOG_PARTITION = ("topic", "kafka_partition")
LOG_ORDER = ("kafka_ts_ms", *POSITION)

# Stream processing order: a late-arriving message sorts after all messages from earlier micro-batches.
ARRIVAL_ORDER = ("batch", *LOG_ORDER)
ARRIVAL = "batch bigint, kafka_ts_ms bigint, kafka_partition int, kafka_offset bigint"

# Values that the source database allows.
CATEGORIES = ("property", "car", "classified")
SELLER_TYPES = ("individual", "agency", "dealer")
INTERACTION_TYPES = ("view", "favorite", "lead")

MESSAGES = """topic string, kafka_partition int, kafka_offset bigint, kafka_ts_ms bigint,
    message_key string, message_value string"""

LAKE = """topic string, kafka_partition int, kafka_offset bigint, kafka_ts_ms bigint, op string,
    key_json string, source_ts_ms bigint, before_json string, after_json string, dt date, hour int"""

OFFSET_SNAPSHOTS = """taken_at timestamp_ntz, consumer_group string, topic string, kafka_partition int,
    low_offset bigint, committed_offset bigint, high_offset bigint"""

CLOUD_DELIVERIES = """request_id string, received_at timestamp_ntz,
    records array<struct<sequence_number string, data string>>, body string, is_base64 boolean, token string"""

SELLERS = "seller_id bigint, name string, phone string, seller_type string, created_at timestamp_ntz"

LISTINGS = """listing_id bigint, seller_id bigint, category string, subcategory string, location string,
    title string, description string, price decimal(12,2), image_phash bigint,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

INTERACTIONS = "interaction_id bigint, listing_id bigint, interaction_type string, created_at timestamp_ntz"

BENCHMARK_PRICES = "category string, location string, median_price decimal(12,2)"

RISK_EVENTS = """risk_event_id bigint, listing_id bigint, seller_id bigint, risk_score decimal(4,3),
    flags array<string>, status string, source_partition int, source_offset bigint,
    event_ts timestamp_ntz, processed_at timestamp_ntz, latency_ms int"""

VERDICTS = "risk_event_id bigint, upheld boolean, decided_at timestamp_ntz"

SERVICE_METRICS = """ts timestamp_ntz, service string, events int, events_per_sec float, lag bigint,
    latency_p50_ms float, latency_p95_ms float, errors int"""

RECON_RESULTS = """run_at timestamp_ntz, topic string, kafka_events bigint, s3_events bigint,
    s3_duplicates bigint, warehouse_events bigint, pending_events bigint, mismatch bigint, status string"""

TABLES = {
    "topic_messages": MESSAGES,
    "raw_lake": LAKE,
    "lake_increment": LAKE,
    "offset_snapshots": OFFSET_SNAPSHOTS,
    "cloud_deliveries": CLOUD_DELIVERIES,
    "sellers": SELLERS,
    "listings": LISTINGS,
    "listing_interactions": INTERACTIONS,
    "benchmark_prices": BENCHMARK_PRICES,
    "risk_events": RISK_EVENTS,
    "review_verdicts": VERDICTS,
    "service_metrics": SERVICE_METRICS,
    "recon_results": RECON_RESULTS,
}
