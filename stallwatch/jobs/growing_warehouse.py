"""Incremental warehouse for lakes that are too large to reparse on every cycle."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.jobs.warehouse import Build, Warehouse
from stallwatch.operators import offsets
from stallwatch.operators.joins import broadcast_if_small
from stallwatch.plans import staging
from stallwatch.plans.models import AS_OF, LAKE, MODELS
from stallwatch.plans.refresh import RISK_RECORDS, Refresh
from stallwatch.schemas import POSITION
from stallwatch.sources.tables import AppendTable
from stallwatch.tasks import Tasks

_CDC_EVENTS_TABLE = "stg_cdc_events"
_BATCH_ID_COLUMN = "_staged_in"

# Models that transform each message independently of the others, listed in dependency order.
_PER_MESSAGE_TABLES = (
    "stg_listings",
    "stg_sellers",
    "stg_interactions",
    "fact_listing_events",
    "fact_listing_interactions",
)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


class GrowingWarehouse(Warehouse):
    """Appends only new lake messages to the staging and fact tables, and refreshes the affected rows in other models.

    The result matches a full rebuild, except that messages are retained if they later disappear from the lake.
    For processed messages, a build reads only the offsets from the lake. A model's version is the last staged
    batch it includes, so a failed or interrupted model catches up in the next build.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = AppendTable(
            spark,
            f"{self.root}/growing/seen_offsets",
            offsets.BITMAP_SCHEMA,
            offsets.BITMAP_KEY,
        )
        self._growing: dict[str, AppendTable] = {}

    def try_build(
        self, lake: DataFrame, as_of: datetime, names: Iterable[str] = MODELS
    ) -> Build:
        next_cdc_batch = self._table(
            _CDC_EVENTS_TABLE, _with_batch_id(staging.stg_cdc_events(lake), 0)
        ).next_batch()
        if next_cdc_batch > self._seen.next_batch():
            self._add_unseen(lake, next_cdc_batch - 1)
        batch_id = max(
            next_cdc_batch, *(table.next_batch() for table in self.tables.values())
        )
        self._add_unseen(lake, batch_id)
        staged_dfs = {name: table.read() for name, table in self._growing.items()}

        def read_staged(min_batch_id: int = 0) -> dict[str, DataFrame]:
            return {
                name: df.filter(F.col(_BATCH_ID_COLUMN) >= min_batch_id).drop(
                    _BATCH_ID_COLUMN
                )
                for name, df in staged_dfs.items()
            }

        def write_model(name: str, *inputs) -> DataFrame:
            table = self.tables[name]
            if table.location() and hasattr(Refresh, name):
                df = getattr(Refresh(history, read_staged(table.next_batch())), name)(
                    table.read(), *inputs
                )
            elif name == "stg_risk_events":
                df = staging.deduplicate_risk_records(history[RISK_RECORDS]).drop(
                    *POSITION
                )
            else:
                df = MODELS[name].build(*inputs)
            return table.replace(df, batch_id)

        history = read_staged()
        build = self._build_from(
            history | {LAKE: lake, AS_OF: as_of}, names, write_model
        )
        build.update(
            {name: history[name] for name in (_CDC_EVENTS_TABLE, *_PER_MESSAGE_TABLES)}
        )
        return build

    def _add_unseen(self, lake: DataFrame, batch_id: int) -> None:
        """Stage unprocessed messages. Offsets are marked as seen last, so a retry picks up the same messages."""

        def write_batch(name: str, df: DataFrame) -> DataFrame:
            df = _with_batch_id(df, batch_id)
            return self._table(name, df).write(batch_id, df).drop(_BATCH_ID_COLUMN)

        def build_model(name: str) -> DataFrame:
            return write_batch(
                name,
                MODELS[name].build(
                    *(futures[source].result() for source in MODELS[name].inputs)
                ),
            )

        with Tasks(self.spark) as tasks:
            futures = {
                LAKE: tasks.submit(
                    write_batch,
                    _CDC_EVENTS_TABLE,
                    staging.stg_cdc_events(self._unseen(lake)),
                )
            }
            for name in _PER_MESSAGE_TABLES:
                futures[name] = tasks.submit(build_model, name)
            write_batch(
                RISK_RECORDS, staging.first_risk_records(futures[LAKE].result())
            )
        self._seen.write(batch_id, offsets.build_offset_bitmaps(futures[LAKE].result()))

    def _unseen(self, lake: DataFrame) -> DataFrame:
        """Return the lake rows with unprocessed offsets, pruning date partitions that have none."""
        new_offsets = broadcast_if_small(
            offsets.subtract_bitmaps(
                offsets.build_offset_bitmaps(lake, "dt"), self._seen.read()
            )
        )
        dates = new_offsets.agg(F.collect_set("dt")).first()[0]
        return offsets.filter_by_offsets(
            lake.filter(F.col("dt").isin(dates) | F.col("dt").isNull()), new_offsets
        )

    def _table(self, name: str, df: DataFrame) -> AppendTable:
        if name not in self._growing:
            schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
            self._growing[name] = AppendTable(
                self.spark, f"{self.root}/growing/{name}", schema
            )
        return self._growing[name]
