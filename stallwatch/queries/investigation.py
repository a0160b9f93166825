"""Investigation queries for moderators: near-duplicate text and photos, duplicate clusters and seller rings."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.sources.dataset import read_table
from stallwatch.sources.tables import SnapshotTable
from stallwatch.trust import networks, photos, texts
from stallwatch.workspace import allocate_folder


def listing_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of three-word shingles for each listing."""
    return texts.listing_shingles(read_table(spark, data_dir, "listings"))


def text_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each listing's MinHash signature and LSH band keys as an index table."""
    index = texts.build_text_index(read_table(spark, data_dir, "listings"))
    return SnapshotTable(spark, allocate_folder(spark, "text-index")).replace(index)


def text_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pairs that share an LSH band key, with their estimated similarity."""
    return texts.ListingTexts(read_table(spark, data_dir, "listings")).candidates()


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact set of listing pairs with near-duplicate text."""
    return texts.ListingTexts(read_table(spark, data_dir, "listings")).near_duplicates()


def image_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each photo, count the earlier photos that the detector would treat as candidates and as duplicates."""
    return photos.count_candidates(read_table(spark, data_dir, "listings"))


def image_hash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of photo hashes within the Hamming distance threshold."""
    return photos.find_similar_hash_pairs(read_table(spark, data_dir, "listings"))


def repost_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each listing's photo through its chain of reposts to the original listing."""
    return photos.trace_repost_lineage(read_table(spark, data_dir, "listings"))


def delete_and_repost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new listings that reuse the photo of a listing previously deleted by the same seller."""
    return photos.find_reposts_after_delete(read_table(spark, data_dir, "raw_lake"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a duplicate cluster, so that each cluster needs only one review."""
    return networks.find_duplicate_clusters(read_table(spark, data_dir, "listings"))


def seller_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers in rings of accounts linked by shared phone numbers or reposted text."""
    return networks.find_seller_rings(
        read_table(spark, data_dir, "sellers"), read_table(spark, data_dir, "listings")
    )
