"""Connected components of directly or transitively linked listings and sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.graph import connected_components
from stallwatch.operators.joins import lookup_join
from stallwatch.tasks import Tasks
from stallwatch.trust.phones import find_shared_phone_sellers
from stallwatch.trust.photos import build_photo_edges
from stallwatch.trust.texts import ListingTexts
from stallwatch.workspace import materialize


def find_duplicate_clusters(listings: DataFrame) -> DataFrame:
    """Assign each listing to a cluster of text or photo near-duplicates, identified by its smallest listing ID."""
    with Tasks(listings.sparkSession) as tasks:
        photo_edges_future = tasks.submit(
            lambda: materialize(build_photo_edges(listings))
        )
        edges = ListingTexts(listings).links().unionByName(photo_edges_future.result())
    components = connected_components(
        edges.selectExpr("earlier.listing_id AS a", "later.listing_id AS b")
    )
    components = components.withColumnRenamed("node", "listing_id")
    members = materialize(
        listings.select("listing_id", "seller_id").join(components, "listing_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("listing_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("seller_id").alias("cluster_sellers"),
    )
    return listings.join(
        lookup_join(members, clusters, ["component"]), "listing_id", "left"
    ).selectExpr(
        "listing_id",
        "coalesce(cluster_id, listing_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(cluster_sellers, 1) AS cluster_sellers",
    )


def find_seller_rings(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the sellers in each ring linked by shared phones or duplicate text, identified by its smallest seller ID."""
    seller_listings = lookup_join(
        listings, sellers.select("seller_id"), ["seller_id"], "semi"
    )
    text_edges = (
        ListingTexts(seller_listings)
        .links()
        .selectExpr("earlier.seller_id AS a", "later.seller_id AS b")
    )
    phone_edges = find_shared_phone_sellers(sellers).selectExpr(
        "first_seller_id AS a", "seller_id AS b"
    )
    components = connected_components(
        text_edges.unionByName(phone_edges)
    ).withColumnRenamed("node", "seller_id")
    members = materialize(
        sellers.select("seller_id", "phone")
        .join(components, "seller_id")
        .join(listings.groupBy("seller_id").count(), "seller_id", "left")
    )
    rings = members.groupBy("component").agg(
        F.min("seller_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.count_distinct("phone").alias("ring_phones"),
        F.expr("zeroifnull(sum(count)) AS ring_listings"),
    )
    return lookup_join(
        members.select("seller_id", "component"), rings, ["component"]
    ).drop("component")
