"""DuckDB SQL reference implementations of the queries in `plans.anomalies`, using one row per page, tick and bucket."""

from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.plans.notices_sql import EDITS
from feedtide.plans.vandalism_sql import IS_REVERT

_SERIES_PARTITION = "PARTITION BY tick_ms, channel, page"


def _buckets(edits_sql: str, active_hours_threshold: int) -> str:
    return f"""
WITH sparse AS (
    SELECT tick_ms, channel, page, (tick_ms - timestamp_ms) // 3600000 AS bucket, count(*) AS n
    FROM ({edits_sql}) WHERE page IS NOT NULL AND tick_ms - timestamp_ms BETWEEN 0 AND 86399999 GROUP BY ALL),
grid AS (SELECT *, unnest(range(24)) AS bucket
         FROM (SELECT tick_ms, channel, page FROM sparse GROUP BY ALL HAVING count(*) > {active_hours_threshold}))
SELECT tick_ms, channel, page, bucket, coalesce(n, 0) AS c, sum(n * (24 - bucket)) OVER ({_SERIES_PARTITION}) AS weighted
FROM grid LEFT JOIN sparse USING (tick_ms, channel, page, bucket)"""


def profiles(edits_sql: str) -> str:
    """Build the anomaly profile query. ``edits_sql`` must include the evaluation time as ``tick_ms``."""
    return f"""
SELECT tick_ms, channel, page, weighted / 300 AS mean, sqrt(avg((c - weighted / 300) ** 2)) AS standard_deviation,
       max(c) FILTER (bucket = 0) AS count, sum((300 * c - weighted) * (300 * c - weighted)) AS scaled_squares,
       300 * count - weighted AS scaled_excess
FROM ({_buckets(edits_sql, 10)}) GROUP BY tick_ms, channel, page, weighted"""


_EDITS_AS_OF = f"SELECT *, {DEFAULT_AS_OF} AS tick_ms FROM ({EDITS})"
_EDITS_PER_TICK = f"""
SELECT channel, page, timestamp_ms, ((timestamp_ms + 599999) // 600000 + unnest(range(144))) * 600000 AS tick_ms
FROM ({EDITS} QUALIFY count(*) OVER (PARTITION BY channel, page) > 10)"""

BUCKET_COUNTS = f"""
SELECT channel, page, bucket::INT AS bucket, tick_ms - bucket * 3600000 AS bucket_end_ms, c AS count
FROM ({_buckets(_EDITS_AS_OF, 0)})"""

SERIES_STATISTICS = f"""
SELECT channel, page, count(*) FILTER (c > 0) AS active_hours, avg(c) AS plain_mean, weighted / 300 AS weighted_mean,
       stddev_pop(c) AS plain_deviation, sqrt(avg((c - weighted / 300) ** 2)) AS weighted_deviation
FROM ({_buckets(_EDITS_AS_OF, 0)}) GROUP BY channel, page, weighted"""

ANOMALY_PROFILE = f"""
SELECT channel, page, mean, standard_deviation, count, tick_ms AS timestamp_ms FROM ({profiles(_EDITS_AS_OF)})"""

SLIDING_PROFILES = f"SELECT tick_ms, channel, page, mean, standard_deviation, count FROM ({profiles(_EDITS_PER_TICK)})"

ANOMALY_EPISODES = f"""
SELECT channel, page, min(tick_ms) AS from_ms, max(tick_ms) AS to_ms, max(count) AS peak_count,
       first(tick_ms ORDER BY count DESC, tick_ms) AS peak_ms
FROM (SELECT *, tick_ms - 600000 * row_number() OVER (PARTITION BY channel, page ORDER BY tick_ms) AS episode
      FROM ({profiles(_EDITS_PER_TICK)})
      WHERE scaled_excess > 0 AND 24 * scaled_excess * scaled_excess > 9 * scaled_squares)
GROUP BY channel, page, episode"""

ANOMALY_TRIAGE = f"""
WITH editors AS (
    SELECT channel, page, username, count(username) AS n, count(*) FILTER ({IS_REVERT}) AS undone
    FROM ({_EDITS_AS_OF}) WHERE tick_ms - timestamp_ms BETWEEN 0 AND 3599999 GROUP BY ALL)
SELECT channel, page, count, (count - mean) / standard_deviation AS score, count(username) AS editors,
       first(username ORDER BY n DESC, username) AS top_username, max(n) AS top_count, sum(undone)::BIGINT AS reverts
FROM ({ANOMALY_PROFILE}) JOIN editors USING (channel, page) WHERE count > mean GROUP BY 1, 2, 3, 4"""

CLIPPED_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT channel, page, bucket, c, 0::BIGINT AS pass FROM ({_buckets(_EDITS_AS_OF, 10)})
    UNION ALL
    SELECT channel, page, bucket, c, pass + 1
    FROM (SELECT *, n * c > s AND (n * c - s) * (n * c - s) > 9 * (n * q - s * s) AS outlying
          FROM (SELECT *, count(*) OVER w AS n, sum(c) OVER w AS s, sum(c * c) OVER w AS q
                FROM passes WINDOW w AS (PARTITION BY channel, page)))
    QUALIFY bool_or(outlying) OVER (PARTITION BY channel, page) AND NOT outlying)
SELECT channel, page, pass AS rounds, count(*) AS kept, avg(c) AS mean, stddev_pop(c) AS standard_deviation,
       min(bucket) > 0 AS spike
FROM (FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY channel, page)) GROUP BY ALL"""
