"""Check each web capture against the blocklists and allowlists as of its fetch time.

A list is a change log of entries: ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``) and
``dated_at``. A pattern is a domain, which also matches its subdomains, with an optional path, which also matches its
subpaths. Matching ignores schemes, user info, ports, query strings, fragments and host case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.adjacent import with_adjacent_rows
from riskloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import materialize_parquet

# The `moment` column holds epoch microseconds. These sentinels sort before and after every timestamp.
_BEGINNING, _END = -(2**62), 2**62

# Each pattern's history is sorted in time buckets of about 51 days.
_TIME_BUCKET_SQL = "shiftright(moment, 42)"
_ACTION_PRECEDENCE_SQL = "array('remove', 'allow', 'block')"
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` for each block and allow entry.

    An entry is valid from its date (inclusive) until the next entry for the same list and pattern (exclusive). An
    undated entry has no lower bound, and unbounded ends are null. For entries with the same date, the precedence is
    block, then allow, then remove. Entries with no host or an unknown action are ignored. A null list name is treated
    as its own list.
    """
    changes = (
        entries.select(
            "list_name",
            "action",
            _to_epoch_micros("dated_at", _BEGINNING),
            *_split_host_and_path("pattern"),
        )
        .filter(
            f"size(labels) > 0 AND array_contains({_ACTION_PRECEDENCE_SQL}, action)"
        )
        .selectExpr("*", f"{_url_pattern_sql('labels', 'segments')} AS pattern")
    )
    effective_action_sql = (
        f"max_by(action, array_position({_ACTION_PRECEDENCE_SQL}, action)) AS action"
    )
    history = aggregate(
        changes, ["list_name", "pattern", "moment"], effective_action_sql
    )
    return (
        with_adjacent_rows(
            history, ["list_name", "pattern"], ["moment"], _TIME_BUCKET_SQL
        )
        .filter("action != 'remove'")
        .selectExpr(
            "list_name",
            "pattern",
            "action",
            f"timestamp_micros(nullif(moment, {_BEGINNING})) AS valid_from",
            "timestamp_micros(next.moment) AS valid_to",
        )
    )


def with_blocklist_status(
    captures: DataFrame,
    entries: DataFrame,
    num_periods: int = 16,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS // 4,
) -> DataFrame:
    """Add ``blocked`` and the best matching entry (``list_name``, ``pattern``, ``listed_since``) to every capture.

    Captures must have ``url`` and ``fetched_at``. Entries that match the URL and were active at fetch time are ranked
    by longest domain, then longest path, then block before allow, then list name. If nothing matches, as with a null
    or hostless URL, the capture is not blocked and the entry columns are null. Captures with a null ``fetched_at``
    are checked against the latest state of the lists. Duplicate captures are preserved.

    The lists' time range is split into ``num_periods`` bins, so a capture is joined only to intervals in its own bin.
    """
    fetches = captures.select("url", _to_epoch_micros("fetched_at", _END))
    matches = _join_active_entries(
        fetches,
        materialize_parquet(build_validity_intervals(entries)),
        num_periods,
        max_broadcast_rows,
    )
    sort_key_sql = "struct(-depth.labels AS a, -depth.segments AS b, action = 'allow' AS c, list_name, pattern, valid_from)"
    best_matches = materialize_parquet(
        aggregate(
            matches, ["url", "moment"], f"min({sort_key_sql}) AS best"
        ).selectExpr(
            "unhex(sha2(url, 256)) AS url_digest",
            "moment",
            "NOT best.c AS blocked",
            "best.list_name",
            "best.pattern",
            "best.valid_from AS listed_since",
        )
    )
    base_df = captures.drop("blocked", "list_name", "pattern", "listed_since")
    join_condition = (
        F.unhex(F.sha2(base_df["url"], 256)) == best_matches["url_digest"]
    ) & (_to_epoch_micros(base_df["fetched_at"], _END) == best_matches["moment"])
    return base_df.join(
        broadcast_if_small(best_matches, max_broadcast_rows), join_condition, "left"
    ).select(
        base_df["*"],
        F.coalesce(best_matches["blocked"], F.lit(False)).alias("blocked"),
        *[best_matches[name] for name in ("list_name", "pattern", "listed_since")],
    )


def _join_active_entries(
    fetches: DataFrame, intervals: DataFrame, num_periods: int, max_broadcast_rows: int
) -> DataFrame:
    """As-of join fetches to intervals on each domain suffix and path prefix within the patterns' depth range."""
    stats = (
        intervals.select("*", *_split_host_and_path("pattern"))
        .selectExpr(
            "count(*) AS intervals",
            "coalesce(unix_micros(min(least(valid_from, valid_to))), 0) AS first",
            "coalesce(unix_micros(max(greatest(valid_from, valid_to))), 0) AS last",
            "coalesce(min(size(labels)), 1) AS min_labels",
            "coalesce(max(size(labels)), 1) AS max_labels",
            "coalesce(max(size(segments)), 0) AS max_segments",
        )
        .first()
    )

    def period_sql(micros_col: str) -> str:
        clamped = f"least(greatest({micros_col}, {stats.first}L), {stats.last}L)"
        return f"({clamped} - ({stats.first}L)) DIV {(stats.last - stats.first) // num_periods + 1}L"

    binned_intervals = intervals.select(
        "*",
        _to_epoch_micros("valid_from", _BEGINNING).alias("opens"),
        _to_epoch_micros("valid_to", _END).alias("closes"),
    ).selectExpr(
        "*",
        f"explode(sequence({period_sql('opens')}, {period_sql('closes')})) AS period",
    )
    lookups = (
        fetches.select("*", *_split_host_and_path("url"))
        .filter(f"size(labels) >= {stats.min_labels}")
        .selectExpr(
            "*",
            f"explode(sequence({stats.min_labels}, least(size(labels), {stats.max_labels}))) AS n",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {stats.max_segments}))) AS m",
        )
        .selectExpr(
            "url",
            "moment",
            "struct(n AS labels, m AS segments) AS depth",
            f"{_url_pattern_sql('slice(labels, -n, n)', 'slice(segments, 1, m)')} AS pattern",
            f"{period_sql('moment')} AS period",
        )
    )
    # Above the broadcast limit, use a sort-merge join and let AQE split partitions skewed by hot domains.
    hinted_intervals = (
        F.broadcast(binned_intervals)
        if stats.intervals * num_periods <= max_broadcast_rows
        else binned_intervals.hint("merge")
    )
    return lookups.join(hinted_intervals, ["pattern", "period"]).filter(
        "opens <= moment AND (moment < closes OR valid_to IS NULL)"
    )


def _to_epoch_micros(timestamp: Column | str, default: int) -> Column:
    column = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.coalesce(F.unix_micros(column.cast("timestamp")), F.lit(default)).alias(
        "moment"
    )


def _split_host_and_path(url_col: str) -> tuple[Column, Column]:
    host = F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1))
    path = F.regexp_extract(url_col, _URL_PATTERN, 2)
    return (
        F.array_remove(F.split(host, r"\."), "").alias("labels"),
        F.array_remove(F.split(path, "/"), "").alias("segments"),
    )


def _url_pattern_sql(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"
