"""Update the listing dimension incrementally from the CDC stream instead of rebuilding it from the whole lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.offsets import build_offset_bitmaps
from stallwatch.plans import core, staging
from stallwatch.plans.changes import with_archive_columns
from stallwatch.sources.log import Source
from stallwatch.sources.tables import KeyedTable
from stallwatch.streaming.intake import DeduplicatingDecoder
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.tasks import Tasks
from stallwatch.workspace import materialize


def _build_listing_states(lake_df: DataFrame) -> DataFrame:
    return core.to_listing_states(staging.stg_listings(lake_df))


class ListingDimension(StreamJob):
    """Bootstraps from `lake`, then upserts valid listing messages not already in it. They may arrive in any order."""

    def __init__(self, source: Source, root: str, lake: DataFrame):
        super().__init__(source, root)
        self._intake = DeduplicatingDecoder(self.spark, self.root)
        self._listings = KeyedTable(
            self.spark,
            f"{self.root}/listings",
            core.LISTING_STATE_SCHEMA,
            ["listing_id"],
        )
        with Tasks(self.spark) as tasks:
            tasks.submit(
                self._intake.seen.start_with, build_offset_bitmaps(self.prepare(lake))
            )
            self._listings.start_with(
                core.merge_listing_states(_build_listing_states(lake))
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("topic") == schemas.LISTINGS_TOPIC)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        messages = self._intake.take(
            batch_df, batch, ["message_key", "message_value"], "error IS NULL"
        )
        new_states = materialize(_build_listing_states(with_archive_columns(messages)))
        stored_states = self._listings.read(batch.id, keys_of=new_states)
        batch.write(
            self._listings,
            core.merge_listing_states(new_states.unionByName(stored_states)),
        )

    def read(self) -> DataFrame:
        """Read the current dimension with the `dim_listing` schema."""
        return core.build_listing_dimension(self._listings.read())
