"""Point-in-time filtering of captures against the blocklists and allowlists in effect at fetch time.

List entries have the columns `list_name`, `pattern`, `action` (block, allow or remove), `dated` and `expires`. A
pattern is a domain with an optional path, and also matches its subdomains and everything below the path:
`example.com/ads` matches `https://www.example.com/ads/1?x`, but neither `example.com/adsl` nor `myexample.com/ads`.
Matching ignores the scheme, user, port, query, fragment, percent-encoding and host case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.frames import join_lookup
from stallwatch.operators.frames import union_all, with_evaluated
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.operators.timeline import Timeline
from stallwatch.workspace import materialize

# In increasing order of precedence, for resolving conflicting entries.
ACTIONS = ["remove", "allow", "block"]

_HOST_AND_PATH_PATTERN = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_RULE_KEY = ["list_name", "pattern"]
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    host, path = (
        F.regexp_extract(F.trim(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    labels = F.split(F.lower(host), r"\.")
    segments = F.split(decoded_path, "/")
    return with_evaluated(
        df, labels=F.array_remove(labels, ""), segments=F.array_remove(segments, "")
    )


def _build_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _to_epoch_micros(time_col: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(F.col(time_col).cast("timestamp")), F.lit(default))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the [`valid_from`, `valid_to`) interval of each `action` per `list_name` and normalized `pattern`.

    An entry is valid until it expires or a later entry for the same list and pattern supersedes it. Null bounds are open,
    so an undated entry is valid from the start. Duplicates count once; ties on date go to the strictest action, then the
    latest expiry. Entries without a host or a known action are ignored. A null `list_name` is treated as a regular list.
    """
    strictness = F.array_position(F.lit(ACTIONS), F.lower("action")).cast("int")
    changes = materialize(
        _with_url_parts(
            entries.select(*_RULE_KEY, "action", "dated", "expires"), "pattern"
        )
        .filter((F.size("labels") > 0) & (strictness > 0))
        .withColumns(
            {
                "pattern": _build_pattern("labels", "segments"),
                "start": _to_epoch_micros("dated", _EARLIEST),
            }
        )
        .groupBy(*_RULE_KEY, "start")
        .agg(
            F.max(
                F.struct(
                    strictness.alias("strictness"),
                    _to_epoch_micros("expires", _LATEST).alias("end"),
                )
            ).alias("terms")
        )
    )
    end = F.least("superseded", "terms.end")
    return (
        Timeline(changes, _RULE_KEY, ["start"])
        .following(changes, superseded=F.col("start"))
        .filter(F.col("start") < end)
        .select(
            *_RULE_KEY,
            F.element_at(F.lit(ACTIONS), F.col("terms.strictness")).alias("action"),
            F.timestamp_micros(F.nullif("start", F.lit(_EARLIEST))).alias("valid_from"),
            F.timestamp_micros(F.nullif(end, F.lit(_LATEST))).alias("valid_to"),
        )
        .filter("action != 'remove'")
    )


def _pattern_depths() -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments in `pattern`."""
    return (
        F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
        F.size(F.split("pattern", "/")) - 1,
    )


def _match_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per fetch and matching list pattern, regardless of validity interval.

    URLs are expanded only to the depth of the deepest pattern, so a deeply nested URL costs no more than any other.
    """
    max_labels, max_segments = intervals.agg(*map(F.max, _pattern_depths())).first()
    suffix, prefix = F.col("suffix"), F.col("prefix")
    patterns = (
        _with_url_parts(fetches, "url")
        .filter(F.size("labels") > 0)
        .withColumn(
            "suffix",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1)))
            ),
        )
        .withColumn(
            "prefix",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.size("segments"), F.lit(max_segments or 0))
                )
            ),
        )
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice("labels", -suffix, suffix), F.slice("segments", 1, prefix)
            ),
        )
        .select("url", "at", "pattern")
    )
    return lookup_join(
        patterns,
        broadcast_if_small(intervals.select(*_RULE_KEY).distinct()),
        ["pattern"],
    )


def with_block_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` to captures (`url`, `fetched_at`), along with the winning rule's validity interval columns.

    Entries active at fetch time are ranked by longest path, then longest host, then block over allow, then greatest
    list name. A capture with no active entry, or with a null or hostless URL, is not blocked and has null interval
    columns. A capture with a null fetch time matches only open-ended entries. Duplicate captures get the same
    result. A hot pattern with many captures or entries is partitioned across tasks by time.
    """
    intervals = materialize(validity_intervals(entries))
    join_keys = {"url": F.col("url"), "at": _to_epoch_micros("fetched_at", _LATEST - 1)}
    candidates = _match_candidate_patterns(
        captures.select(*(value.alias(name) for name, value in join_keys.items())),
        intervals,
    )
    interval_starts = intervals.select(
        *_RULE_KEY,
        _to_epoch_micros("valid_from", _EARLIEST).alias("at"),
        F.lit(-1).cast("bigint").alias("turn"),
        F.struct("*").alias("opened"),
    )
    events = materialize(
        union_all([interval_starts, candidates.withColumn("turn", F.crc32("url"))])
    )

    num_labels, num_segments = _pattern_depths()
    winning_rules = (
        Timeline(events, _RULE_KEY, ["at", "turn"])
        .latest(events, active=F.col("opened"))
        .filter("url IS NOT NULL AND active IS NOT NULL")
        .filter(F.col("at") < _to_epoch_micros("active.valid_to", _LATEST))
        .groupBy("url", "at")
        .agg(
            F.max_by(
                "active",
                F.struct(num_segments, num_labels, "active.action", "list_name"),
            ).alias("deciding")
        )
        .select("url", "at", "deciding.*")
    )
    captures_with_rules = join_lookup(
        captures, broadcast_if_small(winning_rules), **join_keys
    )
    return captures_with_rules.withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )
