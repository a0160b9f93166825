"""Cluster near-duplicate documents with an exact Jaccard self-join, without materializing the matching pairs.

Matches (links) are found with tries (see `set_trie`). The earlier steps only decide which sets are compared in which
trie, and introduce no false negatives:

1. One pass prunes texts with too many unique signatures (see `shingles`). This removes most texts.
2. The remaining texts are deduplicated, so exact copies share one shingle set.
3. Each set is assigned to the blocks of its rarest signatures. The blocking key is the lowest id among the sets with
   that signature, so the many signatures that near duplicates share map to one block, and a passage common to many
   texts rarely produces a block.
4. Blocks too large for one task are split into tiles. In a large group of near duplicates, the sets close to one pivot
   match by the triangle inequality; they form a clique and are compared only with sets outside it.
5. Each tile outputs a spanning forest and each set's link count.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.llm.frames import filter_by_lookup
from stallwatch.llm.set_trie import RankedSets, find_similar_sets
from stallwatch.llm.shingles import SimilarityConfig
from stallwatch.llm.words import WORD_CHARACTER
from stallwatch.operators.frames import first_per_key
from stallwatch.operators.graph import connected_components
from stallwatch.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from stallwatch.workspace import materialize, materialize_and_clean_up

# Shingle budget for one side of a tile. Each set adds a fixed overhead, which also bounds the number of sets.
SHINGLES_PER_TILE = 600_000
_SET_OVERHEAD = 400

# Parts per differing shingle. Higher values produce more rows, but let a set skip more of its frequent signatures.
_CLEARING_MARGIN, _ROUTING_MARGIN = 1.25, 2.0


def _text_key() -> Column:
    """Return the exact deduplication key. It is null for texts without words, which never match."""
    return F.when(F.col("text").rlike(WORD_CHARACTER), F.unhex(F.md5("text"))).alias(
        "text_key"
    )


def _find_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `owner` hashes of texts that may match a different text."""
    splits = texts.select(
        F.xxhash64("text").alias("owner"),
        F.inline(similarity.splits_of_text(_CLEARING_MARGIN)),
    )
    # A unique sentinel signature keeps a text in the aggregation even if all its real signatures are shared.
    signatures = F.array_append("signatures", F.xxhash64("owner", "parts"))
    return (
        splits.withColumn("parts", F.size("signatures"))
        .withColumn("signature", F.explode(signatures))
        .groupBy("signature")
        .agg(
            *(
                F.min(col_name).alias(col_name)
                for col_name in ("owner", "slack", "parts")
            ),
            F.max("owner").alias("last_owner"),
        )
        .filter("owner = last_owner")
        .groupBy("owner", "slack", "parts")
        .count()
        .filter("count - 1 <= slack")
        .select("owner")
    )


def _distinct_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct candidate text, with its `text_key`, `copies`, `shingles` and `node` id."""
    candidates = filter_by_lookup(
        texts, _find_candidates(texts, similarity), "semi", owner=F.xxhash64("text")
    )
    return materialize(
        candidates.groupBy(_text_key())
        .agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
        .withColumns(
            {"shingles": similarity.shingles(), "node": F.monotonically_increasing_id()}
        )
        .drop("text")
    )


def _assign_blocks(
    shingle_sets: DataFrame, similarity: SimilarityConfig, crowd: int
) -> DataFrame:
    """Assign each `node` its `blocks` and a `pivot`.

    The pivot is the most frequent blocking key among the node's signatures that occur in more than `crowd` sets.
    Matching sets share all but `slack` of their signatures, so their rarest shared signature is among each set's
    `slack` + 1 rarest.
    """
    node_signatures = shingle_sets.select(
        "node", F.inline(similarity.splits_of_set("shingles", _ROUTING_MARGIN))
    )
    node_signatures = node_signatures.withColumn(
        "parts", F.size("signatures")
    ).withColumn("signature", F.explode("signatures"))
    signature_stats = node_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("block")
    )
    frequency_window = Window.partitionBy("node", "parts").orderBy(
        F.desc("holders"), F.desc("block")
    )
    return materialize(
        lookup_join(
            node_signatures, signature_stats.filter("holders > 1"), ["signature"]
        )
        .repartition("node")
        .withColumn(
            "rare",
            F.row_number().over(frequency_window) >= F.col("parts") - F.col("slack"),
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("rare"), F.col("block")))).alias(
                "blocks"
            ),
            F.mode(
                F.when(F.col("holders") > crowd, F.col("block")), deterministic=True
            ).alias("pivot"),
        )
        .filter(F.size("blocks") > 0)
    )


def _with_cliques(
    block_assignments: DataFrame, shingle_sets: DataFrame, pivot_threshold: Fraction
) -> DataFrame:
    """Add `clique`: the set's pivot if their similarity is at least `pivot_threshold`, otherwise its own id."""
    node_pivots = materialize_for_join(
        block_assignments.filter("pivot != node").select("node", "pivot")
    )
    if node_pivots is None:
        return block_assignments.withColumn("clique", F.col("node"))
    pivots = broadcast_if_small(node_pivots.selectExpr("pivot AS node").distinct())
    pivots = lookup_join(shingle_sets, pivots, ["node"], "semi").selectExpr(
        "node AS pivot", "shingles AS theirs"
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    combined_size = F.size("shingles").cast("bigint") + F.size("theirs")
    cliques = (
        lookup_join(lookup_join(shingle_sets, node_pivots, ["node"]), pivots, ["pivot"])
        .filter(
            overlap * (pivot_threshold.numerator + pivot_threshold.denominator)
            >= combined_size * pivot_threshold.numerator
        )
        .selectExpr("node", "pivot AS clique")
    )
    return block_assignments.join(cliques, "node", "left").withColumn(
        "clique", F.coalesce("clique", "node")
    )


def _seats(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per `node` and tile, with `stored` and `probing` flags and the node's earlier blocks (`met`).

    The largest clique of an oversized block is its core. Core and non-core sets are split into chunks, and each tile
    joins a non-core chunk with another chunk or with itself.
    """
    block_members = members.withColumn("block", F.explode("blocks"))
    core_load = F.when(F.col("load") > tile_shingles, F.col("greatest.load")).otherwise(
        0
    )
    blocks = (
        block_members.groupBy("block", "clique")
        .agg(
            F.sum(F.least(F.col("size") + _SET_OVERHEAD, F.lit(tile_shingles))).alias(
                "load"
            )
        )
        .groupBy("block")
        .agg(
            F.max(F.struct("load", "clique")).alias("greatest"),
            F.sum("load").alias("load"),
        )
        .filter("greatest.load < load")
        .select(
            "block",
            F.when(core_load > 0, F.col("greatest.clique")).alias("core"),
            F.ceil(core_load / tile_shingles).alias("core_chunks"),
            F.ceil((F.col("load") - core_load) / tile_shingles).alias("rest_chunks"),
        )
    )
    chunk_expr = "if(clique = core, rest_chunks + pmod(xxhash64(node), core_chunks), pmod(xxhash64(node), rest_chunks))"
    return (
        lookup_join(block_members, blocks, ["block"])
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, rest_chunks + if(clique = core, 0, core_chunks) - 1))"
            ),
        )
        .selectExpr(
            *(
                "node",
                "clique",
                "block",
                "least(chunk, other) AS low",
                "greatest(chunk, other) AS high",
            ),
            "chunk <= other AS stored",
            "chunk >= other AS probing",
            "filter(blocks, earlier -> earlier < block) AS met",
        )
    )


def _make_tile_joiner(threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Build a tile join that returns each matched set's lowest connected node in the tile and its document link count.

    A pair is counted only in the first block that contains both sets. Pairs within a clique are skipped.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("stored", "descending")])
        col_names = ("node", "copies", "clique", "stored", "probing")
        nodes, copies, cliques, is_indexed, is_probe = (
            tile[col_name].to_numpy() for col_name in col_names
        )
        shingle_sets, earlier_blocks = (
            RankedSets(tile[col_name].combine_chunks())
            for col_name in ("shingles", "met")
        )
        roots = nodes.copy()
        link_counts = np.zeros(len(tile), np.int64)
        for set_id, matches in find_similar_sets(
            shingle_sets,
            np.flatnonzero(is_indexed),
            np.flatnonzero(is_probe),
            threshold,
        ):
            matches = matches[
                (cliques[matches] != cliques[set_id])
                & (earlier_blocks.overlaps(matches, earlier_blocks.paths[set_id]) == 0)
            ]
            link_counts[matches] += copies[set_id]
            link_counts[set_id] += copies[matches].sum()
            if (roots[matches] != roots[set_id]).any():
                roots_to_merge = np.append(roots[matches], roots[set_id])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    return join_tile


def _cluster_texts(
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    tile_shingles: int,
) -> DataFrame:
    """Return the cluster `label` and number of `links` for each `text_key` that matches other texts.

    Sets within half the maximum Jaccard distance of a pivot all match each other. When link counts are not needed,
    each set only has to match the pivot.
    """
    shingle_sets = _distinct_shingle_sets(texts, similarity)
    block_assignments = _assign_blocks(
        shingle_sets, similarity, crowd=tile_shingles // _SET_OVERHEAD // 8
    )
    pivot_threshold = (1 + similarity.ratio) / 2 if count_links else similarity.ratio
    set_sizes = shingle_sets.selectExpr(
        "node", "text_key", "copies", "size(shingles) AS size"
    )
    members = materialize(
        _with_cliques(block_assignments, shingle_sets, pivot_threshold).join(
            set_sizes, "node"
        )
    )

    tiles = lookup_join(
        _seats(members, tile_shingles), shingle_sets.drop("text_key"), ["node"]
    ).groupBy("block", "low", "high")
    tile_results = materialize(
        tiles.applyInArrow(
            _make_tile_joiner(similarity.ratio),
            "node bigint, root bigint, links bigint",
        )
    )
    labels = connected_components(
        tile_results.selectExpr("node AS a", "root AS b").union(
            members.select("node", "clique")
        )
    )
    return (
        lookup_join(
            members,
            members.groupBy("clique").agg(F.sum("copies").alias("in_clique")),
            ["clique"],
        )
        .join(
            tile_results.groupBy("node").agg(F.sum("links").alias("in_tiles")),
            "node",
            "left",
        )
        .join(labels, "node")
        .selectExpr(
            "text_key",
            "component AS label",
            "in_clique - copies + zeroifnull(in_tiles) AS links",
        )
    )


def _compute_classes(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, tile_shingles: int
) -> DataFrame:
    """Return `class`, `component_id` and `n_links` (null unless `count_links`) for each `text_key` with matches."""
    matched_texts = materialize(
        docs.groupBy(_text_key())
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .join(
            _cluster_texts(docs.select("text"), similarity, count_links, tile_shingles),
            "text_key",
            "left",
        )
        .filter("if(copies > 1, text_key IS NOT NULL, label IS NOT NULL)")
        .withColumn(
            "class", F.coalesce(F.col("label").cast("string"), F.hex("text_key"))
        )
        .withColumn(
            "n_links",
            F.when(F.lit(count_links), F.col("copies") - 1 + F.zeroifnull("links")),
        )
    )
    components = matched_texts.groupBy("class").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        matched_texts.select("text_key", "class", "n_links"), components, ["class"]
    )


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (lowest id in its cluster) and `n_links` to other rows.

    Texts that are null or have no words never match, and long texts are not truncated. Duplicate rows match each
    other. Rows with a null id are included, but `component_id` is null only if the component has no other id.
    `tile_shingles` bounds per-task memory and does not affect the result.
    """
    clusters = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _compute_classes(docs, similarity, True, tile_shingles),
    )
    shingle_counts = docs.select(
        "doc_id", _text_key(), similarity.shingle_count().alias("n_shingles")
    )
    return lookup_join(shingle_counts, clusters, ["text_key"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Keep the row with the lowest id in each cluster (see `similarity_classes`), breaking ties by lowest text hash.

    Duplicate rows are reduced to one. Texts that are null or have no words belong to no cluster and are all kept.
    """
    clusters = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _compute_classes(docs, similarity, False, tile_shingles),
    )
    clusters = broadcast_if_small(clusters.select("text_key", "class"))
    keyed_docs = docs.select("doc_id", _text_key(), F.struct("*").alias("row"))
    representatives = first_per_key(
        lookup_join(keyed_docs, clusters, ["text_key"]),
        ["class"],
        [F.asc_nulls_last("doc_id"), "text_key"],
    )
    return (
        lookup_join(keyed_docs, clusters, ["text_key"], "anti")
        .select("row.*")
        .union(representatives.select("row.*"))
    )
