"""Kafka offset sets as bitmaps of 64-bit words. Offsets are dense, so a set shrinks 64-fold before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.schemas import LOG_PARTITION

BITMAP_SCHEMA = "topic string, kafka_partition int, word bigint, bits bigint"
BITMAP_KEY = (*LOG_PARTITION, "word")


def offset_word_index(offset: str) -> Column:
    """Return the index of the bitmap word that contains an offset."""
    return F.expr(f"shiftright({offset}, 6)")


def offset_bitmask(offset: str) -> Column:
    """Return a 64-bit mask with only the offset's bit set."""
    return F.expr(f"shiftleft(1L, int({offset} & 63))")


def build_offset_bitmaps(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate message offsets into `BITMAP_SCHEMA`, with a `rows` count per word that includes duplicates."""
    return messages.groupBy(
        *LOG_PARTITION, offset_word_index("kafka_offset").alias("word"), *extra_keys
    ).agg(
        F.bit_or(offset_bitmask("kafka_offset")).alias("bits"),
        F.count("*").alias("rows"),
    )


def subtract_bitmaps(bitmaps: DataFrame, other_bitmaps: DataFrame) -> DataFrame:
    """Remove the offsets in `other_bitmaps` from `bitmaps`, dropping empty words."""
    excluded = other_bitmaps.groupBy(*BITMAP_KEY).agg(F.bit_or("bits").alias("_taken"))
    remaining = bitmaps.join(excluded, list(BITMAP_KEY), "left").withColumn(
        "bits", F.expr("bits & ~zeroifnull(_taken)")
    )
    return remaining.filter("bits != 0").drop("_taken")


def filter_by_offsets(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the messages whose offset is in `bitmaps`, which may have multiple rows per word."""
    return _join_by_offset(messages, bitmaps, "semi")


def exclude_offsets(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the messages whose offset is not in `bitmaps`, which may have multiple rows per word."""
    return _join_by_offset(messages, bitmaps, "anti")


def _join_by_offset(messages: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    renamed = bitmaps.selectExpr(
        "topic AS _topic",
        "kafka_partition AS _partition",
        "word AS _word",
        "bits AS _bits",
    )
    same_word = F.expr("topic = _topic AND kafka_partition = _partition") & (
        offset_word_index("kafka_offset") == F.col("_word")
    )
    return messages.join(
        renamed,
        same_word & (F.col("_bits").bitwiseAND(offset_bitmask("kafka_offset")) != 0),
        how,
    )
