"""Builders for small test inputs. All sellers, phone numbers and texts are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch import schemas
from stallwatch.functions.times import to_epoch_ms

START = datetime(2025, 4, 2, 9)
START_MS = to_epoch_ms(START)


def format_iso_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the ISO 8601 format used by the source database."""
    return timestamp.isoformat(timespec="microseconds") + "Z"


def make_listing(
    listing_id: int, seller_id: int = 1, second: float = 0, **overrides
) -> dict:
    """Build a listing row image created `second` seconds after `START`, with unique text unless overridden."""
    created_at = format_iso_timestamp(START + timedelta(seconds=second))
    return {
        "listing_id": listing_id,
        "seller_id": seller_id,
        "category": "car",
        "subcategory": "van",
        "location": "Old Town",
        "title": f"Van {listing_id}",
        "description": " ".join(f"w{listing_id}x{i}" for i in range(12)),
        "price": 1000.0,
        "image_phash": None,
        "created_at": created_at,
        "updated_at": created_at,
    } | overrides


def make_change_event(
    op: str | None,
    after: dict | None = None,
    before: dict | None = None,
    ts_ms=START_MS,
) -> str:
    """Build the JSON payload of a CDC event."""
    return json.dumps(
        {"before": before, "after": after, "source": {"ts_ms": ts_ms}, "op": op}
    )


def messages(
    values: Iterable[str | None],
    topic: str = schemas.LISTINGS_TOPIC,
    start_offset: int = 0,
) -> list[tuple]:
    """Wrap values as consecutive messages in a single log partition, one second apart."""
    return [
        (topic, 0, offset, START_MS + 1000 * offset, None, value)
        for offset, value in enumerate(values, start_offset)
    ]


def write_rows(output_dir: Path, rows: Sequence[Sequence], schema: str) -> str:
    """Write rows to a new Parquet file in `output_dir` and return the directory path."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    output_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, output_dir / f"{uuid.uuid4().hex}.parquet")
    return str(output_dir)


def write_dataset(
    output_dir: Path, tables: dict[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write a dataset, splitting each table's rows round-robin across `files` files. Omitted tables are empty."""
    for name, schema in schemas.TABLES.items():
        for file_index in range(files):
            write_rows(
                output_dir / f"{name}.parquet",
                tables.get(name, [])[file_index::files],
                schema,
            )
    return str(output_dir)
