"""Finding similar items through shared buckets, even when one bucket holds a large part of all items.

The input is one entry per item and bucket:

- `bucket`: a key that similar items share at least one of;
- `item`: a struct whose first field, `id`, identifies the item and orders items from earlier to later;
- `probe`: false if the entry need only be found by others; two such entries are never compared.

Ordinary buckets go through an equi-join. A crowded bucket is first split into finer ones, if the matcher
knows how. What stays crowded is compared in tiles of bounded size, and where the caller doesn't need every
pair, a crowd of near copies is linked to its leader instead. No item and no candidate is ever dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import kernels
from stallwatch.operators.frames import union_all
from stallwatch.operators.joins import (
    broadcast_if_small,
    lookup_join,
    apply_bloom_filter,
    materialize_for_join,
)
from stallwatch.session import get_setting
from stallwatch.workspace import materialize

PairPredicate = Callable[[Column, Column], Column]

_ENTRY_COLUMNS = ("bucket", "item", "probe")


@dataclass(frozen=True)
class ExactVerifier:
    """The exact test, which `holds` for two similar items once `attach` has given each entry's item its `evidence`."""

    attach: Callable[[DataFrame], DataFrame]
    holds: PairPredicate


@dataclass(frozen=True)
class Matcher:
    """What makes two items similar.

    `plausible` is a cheap test that all similar items pass. `confirm` turns the candidates that pass it, items `a`
    and `b` with repeats, into the similar pairs, with structs `a` and `b` that hold at least `id`. `refine`
    turns entries into those of smaller buckets, of which similar items still share one, with the old bucket as
    `parent`. `meet_here` is a further cheap test that similar items pass in at least one shared bucket. A `proof`
    settles the candidates of a tile on the spot.
    """

    plausible: PairPredicate
    confirm: Callable[[DataFrame], DataFrame]
    refine: Callable[[DataFrame], DataFrame] | None = None
    meet_here: PairPredicate | None = None
    proof: ExactVerifier | None = None

    def screen(self, a: Column, b: Column) -> Column:
        """Whether two items of one bucket are a candidate."""
        return (
            self.meet_here(a, b) & self.plausible(a, b)
            if self.meet_here
            else self.plausible(a, b)
        )


def is_earlier(leader: Column, member: Column) -> Column:
    """The usual `stands_in` rule: any earlier similar item will do."""
    return leader["id"] < member["id"]


def find_similar_pairs(
    entries: DataFrame, matcher: Matcher, stands_in: PairPredicate | None = None
) -> DataFrame:
    """The confirmed pairs, with `a.id < b.id`. `entries` is read several times.

    With `stands_in`, the pair of two items may be left out if both are paired with a leader for which
    `stands_in(leader, item)` holds. The pairs returned still connect the same items, and still show which
    items have an earlier partner, but a crowd of n near copies costs n pairs instead of n².
    """
    calm, crowded = _split_hot_buckets(entries, matcher)
    if crowded is None:
        candidates = [_join_within_buckets(calm, matcher.screen)]
    elif stands_in:
        proof = matcher.proof if stands_in is is_earlier else None
        candidates = _leader_candidate_pairs(
            calm,
            _assign_leaders_iteratively(crowded, matcher, stands_in),
            matcher.screen,
            proof,
        )
    else:
        candidates = [
            _join_within_buckets(calm, matcher.screen),
            _tiled_join(crowded.filter("probe"), crowded, matcher.screen),
        ]
    return matcher.confirm(union_all(candidates))


def find_pairs_and_hot_entries(
    entries: DataFrame, matcher: Matcher
) -> tuple[DataFrame, DataFrame | None]:
    """The confirmed pairs of the ordinary buckets, and the entries of those that stay crowded or None."""
    calm, crowded = _split_hot_buckets(entries, matcher)
    return matcher.confirm(_join_within_buckets(calm, matcher.screen)), crowded


def prune_singleton_buckets(entries: DataFrame) -> DataFrame:
    """The entries, computed once, less nearly all that their `bucket`, a 64-bit hash, pairs with no other.

    Where most buckets have one entry, this spares their items the shuffle: only the buckets' keys take part in it.
    """
    shared = _bucket_stats(entries, "bucket").filter("size > 1 AND probes > 0")
    return materialize(apply_bloom_filter(entries, shared, "bucket"))


def select_spanning_pairs(pairs: DataFrame, node: Sequence[str] = ("id",)) -> DataFrame:
    """Of each task's similar pairs, enough to connect the same items and to show which have an earlier partner.

    The fields `node` tell items apart.
    """
    nodes = {
        f"_{side}": F.xxhash64(*(f"{side}.{field}" for field in node)) for side in "ab"
    }
    links = pairs.withColumns(nodes)
    return links.mapInArrow(kernels.spanning_edges(*nodes), links.schema).drop(*nodes)


def _join_candidates(
    probes: DataFrame, others: DataFrame, keys: list[str], screen: PairPredicate
) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    left = probes.select(*keys, F.col("item").alias("x"))
    right = others.select(*keys, F.col("item").alias("y"), "probe")
    in_order = x["id"] < y["id"]
    # Entries are exploded from far fewer rows, so their estimated size is too low to decide on a broadcast.
    return (
        left.join(right.hint("merge"), keys)
        .filter(screen(x, y) & (in_order | (~F.col("probe") & (x["id"] > y["id"]))))
        .select(
            F.when(in_order, x).otherwise(y).alias("a"),
            F.when(in_order, y).otherwise(x).alias("b"),
        )
    )


def _split_hot_buckets(
    entries: DataFrame, matcher: Matcher
) -> tuple[DataFrame, DataFrame | None]:
    """The entries of ordinary buckets, and those of crowded ones or None, after splitting those worth splitting."""
    limit = get_setting(entries.sparkSession, "bucketRows")
    sizes = _bucket_stats(entries, "bucket")
    calm = []
    stuck = []
    while (
        large := materialize_for_join(sizes.filter(f"probes > 0 AND size > {limit}"))
    ) is not None:
        calm.append(lookup_join(entries, large, ["bucket"], "anti"))
        crowded = materialize(lookup_join(entries, large, ["bucket"], "semi"))
        # With few probes, a bucket costs less than the shuffle that would split it.
        costly = large.filter(f"probes > {2 * limit}")
        if matcher.refine is None or costly.isEmpty():
            return union_all(calm), union_all([*stuck, crowded])

        children = matcher.refine(lookup_join(crowded, costly, ["bucket"], "semi"))
        child_sizes = materialize(_bucket_stats(children, "parent", "bucket"))
        halved = _find_splittable_buckets(costly, child_sizes)
        stuck.append(lookup_join(crowded, halved.toDF("bucket"), ["bucket"], "anti"))
        entries, sizes = (
            lookup_join(rows, halved, ["parent"], "semi").drop("parent")
            for rows in (children, child_sizes)
        )
    any_stuck = bool(stuck) and not union_all(stuck).isEmpty()
    return union_all([*calm, entries]), union_all(stuck) if any_stuck else None


def _bucket_stats(entries: DataFrame, *keys: str) -> DataFrame:
    """Each bucket's `size`, its `probes`, and its `cost` in comparisons."""
    # Shuffling an entry once more costs about as much as comparing it with half of a full ordinary bucket.
    shuffle_cost = get_setting(entries.sparkSession, "bucketRows") / 2
    sizes = entries.groupBy(*keys).agg(
        F.count("*").alias("size"), F.count_if("probe").alias("probes")
    )
    return sizes.withColumn("cost", F.col("size") * (F.col("probes") + shuffle_cost))


def _find_splittable_buckets(sizes: DataFrame, child_sizes: DataFrame) -> DataFrame:
    """Each `parent` bucket whose children together cost at most half as much."""
    split = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
        F.sum("cost").alias("split_cost")
    )
    halved = split.join(sizes, "bucket").filter("2 * split_cost <= cost")
    return broadcast_if_small(halved.selectExpr("bucket AS parent"))


def _join_within_buckets(calm: DataFrame, screen: PairPredicate) -> DataFrame:
    return _join_candidates(calm.filter("probe"), calm, ["bucket"], screen)


def _tiled_join(
    probes: DataFrame, others: DataFrame, screen: PairPredicate
) -> DataFrame:
    """Cut both sides of each bucket into slices and compare every two slices under a join key of their own."""
    limit = get_setting(probes.sparkSession, "bucketRows")

    def slices(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count("*") / limit).alias(name))

    grid = materialize_for_join(
        slices(probes, "rows").join(slices(others, "columns"), "bucket")
    )
    if grid is None:
        return _join_candidates(probes.limit(0), others, ["bucket"], screen)

    def placed(side: DataFrame, own: str, opposite: str) -> DataFrame:
        return (
            lookup_join(side, grid, ["bucket"])
            .withColumn(own, F.pmod(F.xxhash64("item.id"), F.col(own)))
            .repartition("bucket", own)
            .withColumn(opposite, F.explode(F.sequence(F.lit(0), F.col(opposite) - 1)))
        )

    tile = ["bucket", "rows", "columns"]
    return _join_candidates(
        placed(probes, "rows", "columns"),
        placed(others, "columns", "rows"),
        tile,
        screen,
    )


def _with_leaders(
    crowded: DataFrame, matcher: Matcher, stands_in: PairPredicate
) -> DataFrame:
    """Add each crowded bucket's leader as `chosen`, and whether an entry `follows` it.

    A pseudo-random member most likely belongs to the bucket's largest crowd; the earliest item similar
    to it leads.
    """
    item, chosen = F.col("item"), F.col("chosen")

    def checked_against(choices: DataFrame) -> DataFrame:
        """The entries with their bucket's `chosen` item, and whether they are `similar` to it."""
        in_order = chosen["id"] < item["id"]
        paired = lookup_join(crowded, choices, ["bucket"], "left").withColumns(
            {
                "a": F.when(in_order, chosen).otherwise(item),
                "b": F.when(in_order, item).otherwise(chosen),
            }
        )
        ids = {"a_id": F.col("a.id"), "b_id": F.col("b.id")}
        paired = materialize(paired.withColumns(ids))
        candidates = paired.select("a", "b").filter(
            matcher.plausible(F.col("a"), F.col("b"))
        )
        confirmed = (
            matcher.confirm(candidates)
            .withColumns(ids)
            .select(*ids, F.lit(True).alias("similar"))
        )
        return lookup_join(paired, confirmed.distinct(), list(ids), "left").select(
            *_ENTRY_COLUMNS, "chosen", "similar"
        )

    pivots = crowded.groupBy("bucket").agg(
        F.min_by(item, F.xxhash64("item.id")).alias("chosen")
    )
    leaders = (
        checked_against(pivots)
        .groupBy("bucket")
        .agg(
            F.coalesce(F.min(F.when(F.col("similar"), item)), F.min(chosen)).alias(
                "chosen"
            )
        )
    )
    follows = (F.col("similar") & stands_in(chosen, item)).eqNullSafe(True)
    return materialize(checked_against(leaders).withColumn("follows", follows))


def _assign_leaders_iteratively(
    crowded: DataFrame, matcher: Matcher, stands_in: PairPredicate
) -> DataFrame:
    """`_with_leaders`, and again in a new bucket for the many that a leader leaves over: those who are `led_again`.

    That goes on while a leader takes an eighth of its bucket or more, so the rounds are logarithmic in its size.
    """
    limit = get_setting(crowded.sparkSession, "bucketRows")
    rounds = []
    while True:
        led = _with_leaders(crowded, matcher, stands_in)
        taken = F.count_if(led.follows).alias("taken")
        rest = F.count_if(~led.follows).alias("rest")
        counts = led.groupBy("bucket").agg(taken, rest)
        again = materialize_for_join(
            counts.filter(f"least(taken, rest) > {limit} AND 7 * taken >= rest").select(
                "bucket"
            )
        )
        if again is None:
            return union_all([*rounds, led.withColumn("led_again", F.lit(False))])
        marked = lookup_join(
            led, again.withColumn("led_again", F.lit(True)), ["bucket"], "left"
        )
        rounds.append(
            marked.withColumn(
                "led_again", F.expr("led_again IS NOT NULL AND NOT follows")
            )
        )
        crowded = (
            rounds[-1]
            .filter("led_again")
            .withColumn("bucket", F.xxhash64("bucket"))
            .select(*_ENTRY_COLUMNS)
        )


def _leader_candidate_pairs(
    calm: DataFrame,
    crowded: DataFrame,
    screen: PairPredicate,
    proof: ExactVerifier | None,
) -> list[DataFrame]:
    """Each follower with its leader, and the other candidates without the pairs of two of a leader's followers."""
    followers = crowded.filter("follows")
    leaders = followers.groupBy("item.id").agg(
        F.min(F.xxhash64("chosen.id")).alias("leader")
    )
    led = lookup_join(
        calm.withColumn("id", F.col("item.id")),
        broadcast_if_small(leaders),
        ["id"],
        "left",
    )
    led = led.withColumn("item", F.col("item").withField("leader", F.col("leader")))
    unlinked = _join_within_buckets(
        led, lambda a, b: ~(a["leader"] == b["leader"]).eqNullSafe(True) & screen(a, b)
    )
    return [
        unlinked.withColumns({side: F.col(side).dropFields("leader") for side in "ab"}),
        followers.selectExpr("chosen AS a", "item AS b"),
        (
            _non_follower_candidates(crowded, screen)
            if proof is None
            else _verified_spanning_pairs(crowded, screen, proof)
        ),
    ]


def _non_follower_candidates(crowded: DataFrame, screen: PairPredicate) -> DataFrame:
    """The candidates with an item that follows no leader."""
    rest = crowded.filter("NOT follows")
    sides = [(rest, crowded.filter("NOT led_again")), (crowded.filter("follows"), rest)]
    return union_all(
        _tiled_join(probes.filter("probe"), others, screen) for probes, others in sides
    )


def _verified_spanning_pairs(
    crowded: DataFrame, screen: PairPredicate, proof: ExactVerifier
) -> DataFrame:
    """A `spanning` part of the similar pairs `_beyond_leaders`, so that a loose crowd's pairs are never shuffled."""
    loose = broadcast_if_small(
        crowded.filter("NOT follows AND item.id != chosen.id")
        .select("bucket")
        .distinct()
    )
    evident = materialize(proof.attach(lookup_join(crowded, loose, ["bucket"], "semi")))
    similar = _non_follower_candidates(evident, screen).filter(
        proof.holds(F.col("a"), F.col("b"))
    )
    return select_spanning_pairs(
        similar.withColumns({side: F.col(side).dropFields("evidence") for side in "ab"})
    )
