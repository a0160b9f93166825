"""Pipeline from raw documents to training shards: quality selection, deduplication, decontamination, mixing, sharding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last preserves its input columns. See each stage's operator for how it handles nulls, empty
texts, ties and duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwatch.llm import decontamination, near_duplicates, sharding
from stallwatch.llm.queries import (
    SHARDS,
    quality_selection,
    read_corpus_table,
    standard_mix,
)
from stallwatch.llm.shingles import SimilarityConfig
from stallwatch.workspace import materialize_and_clean_up


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good and non-toxic as the target."""
    return quality_selection(spark, docs, sf_dir).kept(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity threshold on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target. Repeated documents keep their `doc_id`."""
    return standard_mix(docs).repeated(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, assigning identical texts to the same shard."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
