"""Count the earlier near-duplicate matches for each occurrence of a hash, and find the latest one.

Distinct hashes are compared once, regardless of how often they occur. Each matching pair is then assigned to a
match group, where one ordered scan handles all of its occurrences. Hot hashes with very many matches would need
too many groups, so they are matched against each other in `operators.crowds` instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stallwatch.operators import crowds, hamming
from stallwatch.operators.frames import union_all
from stallwatch.operators.joins import lookup_join, materialize_for_join
from stallwatch.operators.timeline import Timeline
from stallwatch.session import get_setting
from stallwatch.workspace import materialize

_MATCH_GROUP_KEY = ("host", "host_shows")


class Sightings:
    """Matches query rows (`shown` = 0) against earlier reference rows (`shown` = 1) with a similar hash.

    `df` must also have `criteria.keys`, an event time `at` and an `owner`, and is read several times.
    `order` defines the sort order: it must start with `at` and include `owner` and `shown`. Any remaining ties
    are resolved by `tiebreakers`.
    """

    def __init__(
        self,
        df: DataFrame,
        criteria: hamming.HammingCriteria,
        order: Sequence[str],
        tiebreakers: Sequence[str] = (),
    ):
        keys = criteria.keys
        hashes = materialize(
            df.groupBy(*keys).agg(
                F.expr("sum(1 - shown) AS asking_rows"),
                F.expr("sum(shown) AS shown_rows"),
                F.expr("min(owner) != max(owner) AS is_shared"),
            )
        )
        items = hashes.drop("is_shared").selectExpr(
            "*", "phash AS id", "shown_rows > 0 AS probe"
        )
        pairs, hot_hashes = _isolate_hot_hashes(
            *hamming.find_pairs_and_hot_keys(items, criteria), keys
        )
        self._columns = df.columns
        self._order = [*order, *tiebreakers]
        self._closeness = criteria
        self._crowd = None
        if hot_hashes is not None:
            self._crowd = lookup_join(df, hot_hashes, keys, "semi")
            hashes = lookup_join(hashes, hot_hashes, keys, "anti")
        self._rooms = materialize(
            lookup_join(
                df,
                _assign_match_groups(hashes.filter("is_shared"), pairs, keys),
                [*keys, "shown"],
            )
        )
        self._timeline = Timeline(
            self._rooms,
            [*criteria.scope, *_MATCH_GROUP_KEY],
            [*order, "nearness", *tiebreakers],
        )

    def match_counts(self) -> DataFrame:
        """Return matched query rows with their `matches` count. An owner's queries must precede its reference rows."""
        group_matches = self._timeline.running_sum(
            self._rooms, matches=F.col("shown")
        ).filter("shown = 0 AND matches > 0")
        return self._by_row(group_matches, crowds.earlier_matches).agg(
            F.sum("matches").alias("matches")
        )

    def last_matches(self) -> DataFrame:
        """Return query rows matched by another owner, with the `last` such match: `at`, `owner` and `nearness`.

        `nearness` is the negated Hamming distance, so the closest of an owner's simultaneous matches sorts last.
        """
        timeline = self._timeline
        with_last = timeline.previous(
            self._rooms, last=F.expr("if(shown = 1, struct(at, owner, nearness), NULL)")
        )
        # The latest match may have the row's own owner, so also track the latest from a different owner as a fallback.
        fallback_match = F.expr("if(shown = 1 AND last.owner != owner, last, NULL)")
        group_matches = (
            timeline.latest(timeline.settled(with_last), other=fallback_match)
            .withColumn("last", F.expr("if(last.owner = owner, other, last)"))
            .filter("shown = 0 AND last IS NOT NULL")
            .withColumn(
                "last",
                F.col("last").withField("nearness", F.expr("last.nearness + nearness")),
            )
        )
        return self._by_row(group_matches, crowds.latest_matches).agg(
            F.max("last").alias("last")
        )

    def _by_row(
        self, group_matches: DataFrame, find_hot_matches: Callable[..., DataFrame]
    ) -> GroupedData:
        hot_matches = (
            []
            if self._crowd is None
            else [find_hot_matches(self._crowd, self._order, self._closeness)]
        )
        return union_all([group_matches, *hot_matches]).groupBy(*self._columns)


def _isolate_hot_hashes(
    pairs: DataFrame, hot_hashes: DataFrame | None, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Add hashes that fan out to too many match groups to `hot_hashes`, and drop pairs where both sides are hot."""
    pairs, max_fan_out = materialize(pairs), get_setting(
        pairs.sparkSession, "roomFanOut"
    )
    replicated_rows_sql = (
        "least(a.asking_rows + a.shown_rows, b.asking_rows + b.shown_rows) AS visitors"
    )
    high_fan_out_hashes = (
        pairs.selectExpr(replicated_rows_sql, "inline(array(a, b))")
        .groupBy(*keys)
        .agg(
            F.expr(
                "sum(visitors) / (count(*) + max(asking_rows + shown_rows)) AS fan_out"
            )
        )
        .filter(F.col("fan_out") > max_fan_out)
        .select(*keys)
    )
    hot_hashes = materialize_for_join(
        high_fan_out_hashes
        if hot_hashes is None
        else high_fan_out_hashes.union(hot_hashes).distinct()
    )
    if hot_hashes is None:
        return pairs, None
    for side in "ab":
        keyed = pairs.withColumns({key: F.col(f"{side}.{key}") for key in keys})
        pairs = lookup_join(
            keyed, hot_hashes.withColumn(f"{side}_in_crowd", F.lit(True)), keys, "left"
        )
    return pairs.filter("a_in_crowd IS NULL OR b_in_crowd IS NULL"), hot_hashes


def _assign_match_groups(
    shared_hashes: DataFrame, pairs: DataFrame, keys: list[str]
) -> DataFrame:
    """Assign each hash's query and reference rows to match groups, so any two matching rows share exactly one.

    Each pair's group is keyed by the hash with more rows (`host`). The other hash's rows are replicated to it and
    carry the `nearness`. A frequent hash's rows therefore go to two groups, however many hashes match it.
    """
    self_struct, a, b = (
        f"struct({', '.join(prefix + name for name in (*keys, 'asking_rows', 'shown_rows'))})"
        for prefix in ("", "a.", "b.")
    )
    directed_pairs = pairs.selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS (asking, showing)", "distance"
    ).unionByName(
        shared_hashes.selectExpr(
            f"{self_struct} AS asking", f"{self_struct} AS showing", "0 AS distance"
        )
    )
    return (
        directed_pairs.filter("asking.asking_rows > 0 AND showing.shown_rows > 0")
        .withColumn(
            "host_shows", F.expr("int(showing.shown_rows >= asking.asking_rows)")
        )
        .withColumn("host", F.expr("if(host_shows = 1, showing.phash, asking.phash)"))
        .selectExpr("*", "stack(2, asking, 0, showing, 1) AS (side, shown)")
        .withColumn("nearness", F.expr("if(shown = host_shows, 0, -distance)"))
        .select(
            *(f"side.{key}" for key in keys), "shown", *_MATCH_GROUP_KEY, "nearness"
        )
        .distinct()
    )
