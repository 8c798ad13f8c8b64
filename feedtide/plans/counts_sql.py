"""DuckDB reference SQL for `plans.counts`. Sliding counts are computed explicitly for each tick."""

from feedtide.functions.times import DAY, HOUR, MINUTE, REFRESH_INTERVAL_MS
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.plans.counts import DEFAULT_WATERMARK_DELAYS


def counts_at_ticks(table: str, keys: str, window_ms: int, slide_ms: int) -> str:
    """Build SQL for the sliding window count of every key at every tick."""
    return f"""
SELECT tick_ms, {keys}, sum(n)::BIGINT AS count
FROM (SELECT {keys}, n, unnest(range(pane, pane + {window_ms}, {slide_ms})) AS tick_ms
      FROM (SELECT {keys}, (epoch_ms(timestamp) // {slide_ms} + 1) * {slide_ms} AS pane, count(*) AS n
            FROM {table} WHERE {keys.split()[-1]} IS NOT NULL GROUP BY ALL))
GROUP BY ALL"""


def ranked(
    counts_sql: str, partition_by: str, item_col: str, k: int | None = 20
) -> str:
    """Build SQL that ranks rows by count within each partition and keeps the top ``k`` (all rows if None)."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY count DESC, {item_col}) AS rank
FROM ({counts_sql}) {f"QUALIFY rank <= {k}" if k else ""}"""


def _counts_as_of(table: str, keys: str, window_ms: int) -> str:
    return f"""
SELECT {keys}, count(*) AS count FROM {table}
WHERE {keys.split()[-1]} IS NOT NULL AND {DEFAULT_AS_OF} - epoch_ms(timestamp) BETWEEN 1 AND {window_ms}
GROUP BY ALL"""


def _runs(table: str, keys: str, window_ms: int) -> str:
    return f"""
WITH panes AS (SELECT {keys}, (epoch_ms(timestamp) // {REFRESH_INTERVAL_MS} + 1) * {REFRESH_INTERVAL_MS} AS pane, count(*) AS n
               FROM {table} WHERE {keys.split()[-1]} IS NOT NULL GROUP BY ALL),
edges AS (SELECT DISTINCT {keys}, unnest([pane, pane + {window_ms}]) AS from_ms FROM panes),
levels AS (SELECT {keys}, from_ms, sum(if(pane <= from_ms AND pane > from_ms - {window_ms}, n, 0))::BIGINT AS count
           FROM edges JOIN panes USING ({keys}) GROUP BY ALL),
steps AS (FROM levels QUALIFY count IS DISTINCT FROM lag(count) OVER (PARTITION BY {keys} ORDER BY from_ms))
SELECT {keys}, from_ms, lead(from_ms) OVER (PARTITION BY {keys} ORDER BY from_ms) - {REFRESH_INTERVAL_MS} AS to_ms, count
FROM steps QUALIFY count > 0"""


# Characters above U+FFFF count as two when padding the name field.
REPORT_LINE = r"""
printf('#%02d - ', rank) || replace(username, ' ', '.')
|| repeat('.', 63 - length(regexp_replace(username, '[\x{10000}-\x{10FFFF}]', '..', 'g')))
|| repeat('.', 4 - length(count::VARCHAR)) || count || ' actions / day'"""

CHANNEL_RANKING = ranked(_counts_as_of("edits", "channel", HOUR), "1", "channel", None)

TOP_PAGES = ranked(_counts_as_of("edits", "channel, page", HOUR), "channel", "page")

TOP_USERS = ranked(
    _counts_as_of("edits", "channel, username", HOUR), "channel", "username"
)

ACTIVITY_COUNTS = _counts_as_of("activity", "username", DAY)

LEADERBOARD_REPORT = (
    f"SELECT *, {REPORT_LINE} AS line FROM ({ranked(ACTIVITY_COUNTS, '1', 'username')})"
)

PAGE_COUNTS = counts_at_ticks("edits", "channel, page", HOUR, HOUR)

USER_COUNTS = counts_at_ticks("edits", "channel, username", HOUR, HOUR)

SLIDING_COUNTS = _runs("edits", "channel, page", HOUR)

SLIDING_ACTIVITY_COUNTS = _runs("activity", "username", DAY)

TOP_CHANNELS = ranked(
    counts_at_ticks("edits", "channel", HOUR, REFRESH_INTERVAL_MS),
    "tick_ms",
    "channel",
    10,
)

TOP_PAGE_SPELLS = f"""
WITH ticks AS (SELECT channel, page, count, unnest(range(from_ms, to_ms + 1, {REFRESH_INTERVAL_MS})) AS tick_ms
               FROM ({SLIDING_COUNTS}))
SELECT channel, page, min(tick_ms) AS from_ms, max(tick_ms) AS to_ms
FROM (SELECT *, tick_ms - {REFRESH_INTERVAL_MS} * row_number() OVER (PARTITION BY channel, page ORDER BY tick_ms) AS spell
      FROM ({ranked("FROM ticks", "tick_ms, channel", "page")}))
GROUP BY channel, page, spell"""

LEADERBOARD_HISTORY = ranked(
    counts_at_ticks("activity", "username", DAY, 10 * MINUTE), "tick_ms", "username"
)

TRENDING_PAGES = f"""
WITH hours AS ({ranked(PAGE_COUNTS, "tick_ms, channel", "page", None)})
SELECT a.*, coalesce(b.count, 0) AS previous_count, b.rank AS previous_rank
FROM hours a LEFT JOIN hours b ON b.channel = a.channel AND b.page = a.page AND b.tick_ms = a.tick_ms - {HOUR}
WHERE a.rank <= 20"""

LATE_ROW_CORRECTIONS = """
SELECT tick * 600000 AS tick_ms, channel, count(*) FILTER (epoch_ms(landed_at) <= tick * 600000) AS published,
       count(*) AS corrected, max(epoch_ms(landed_at)) AS settled_ms
FROM (SELECT *, epoch_ms(timestamp) // 600000 + unnest(range(1, 7)) AS tick FROM edits)
GROUP BY tick, channel HAVING published != corrected"""

LATENESS_BUDGET = f"""
SELECT channel, wait_ms, count(*) FILTER (landed_at > timestamp + to_milliseconds(wait_ms)) AS later,
       count(*) AS count, later / count AS share
FROM (SELECT *, unnest({list(DEFAULT_WATERMARK_DELAYS)}::BIGINT[]) AS wait_ms FROM edits) GROUP BY channel, wait_ms"""
