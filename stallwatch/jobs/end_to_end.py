"""End-to-end job that runs the detector, archiver and batch cycle on a stored backlog, without a Kafka broker."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.jobs.cycle import BatchCycle
from stallwatch.jobs.warehouse import ANALYTICS_SCHEMA, Warehouse
from stallwatch.operators.frames import union_all
from stallwatch.plans.core import RISK_EVENT_ID
from stallwatch.sources.lake import Lake
from stallwatch.sources.log import FileSource, Replay
from stallwatch.streaming.archiver import Archiver
from stallwatch.streaming.detector import Detector
from stallwatch.streaming.risk_log import RiskLog
from stallwatch.tasks import Tasks


def process_backlog(
    backlog_path: str,
    lake: Lake,
    offset_snapshots: DataFrame,
    benchmarks: DataFrame,
    root: str,
    as_of: datetime | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Score and archive the log at `backlog_path`, archive the new risk records, then run a batch cycle.

    Returns the cycle's reconciliation result per topic. The risk topic's row also reports how many records the
    detector produced and how many were published. Rerunning after an interruption resumes each job where it left off.
    """
    spark = lake.spark
    backlog_source = FileSource(spark, backlog_path)
    archived_end_offsets = lake.read().withColumn(
        "high_offset", F.col("kafka_offset") + 1
    )
    end_offsets = union_all(
        [backlog_source.extent(None), offset_snapshots, archived_end_offsets]
    )
    risk_log = RiskLog(
        spark, f"{root}/risk_log/messages", f"{root}/risk_log/ends", end_offsets
    )

    archiver = Archiver(backlog_source, f"{root}/archiver", lake, offset_snapshots)
    replay_source = Replay(
        spark,
        backlog_path,
        f"{root}/inbox",
        slices=slices,
        topics=schemas.CHANGE_TOPICS,
    )
    detector = Detector(replay_source, f"{root}/detector", benchmarks, risk_log.publish)
    with Tasks(spark) as tasks:
        tasks.submit(archiver.drain)
        detector.drain()
    committed_offsets = archiver.progress.offsets.read()
    risk_archiver = Archiver(
        FileSource(spark, risk_log.folder),
        f"{root}/risk_archiver",
        lake,
        committed_offsets,
    )
    risk_archiver.drain()

    cycle = BatchCycle(
        lake, Warehouse(spark, f"{root}/warehouse"), risk_archiver.progress.offsets.read
    )
    reconciliation = cycle.run(as_of).drop("run_at")
    new_ids = detector.tables.risk.read().selectExpr(RISK_EVENT_ID)
    facts = (
        new_ids.limit(0)
        if reconciliation.isEmpty()
        else spark.table(f"{ANALYTICS_SCHEMA}.fact_risk_events")
    )
    published_ids = new_ids.join(facts, "risk_event_id", "semi")
    counts = {
        "fresh_records": new_ids.count(),
        "fresh_records_published": published_ids.count(),
    }
    is_risk_topic = F.col("topic") == schemas.RISK_TOPIC
    return reconciliation.withColumns(
        {name: is_risk_topic.cast("bigint") * count for name, count in counts.items()}
    )
