"""DuckDB SQL queries that compute the final results of `plans.streams` over the full input."""

from feedtide.plans.activity_sql import NEW_EVENTS
from feedtide.plans.notices_sql import EDITS, PARSE_EDITS
from feedtide.plans.vandalism_sql import UNDO_MATCHES

STREAM_NEW_EVENTS = NEW_EVENTS

STREAM_BATCH_VOLUMES = """
SELECT batch_ms, channel, count(*) AS count, count(*) FILTER (epoch_ms(landed_at) > batch_ms) AS late
FROM (SELECT *, (epoch_ms(timestamp) // 10000 + 1) * 10000 AS batch_ms FROM edits) GROUP BY ALL"""

# Omit the timestamp, since it may come from any of the duplicates.
STREAM_EDIT_DEDUP = (
    f"SELECT DISTINCT channel, page, diff, username, comment FROM ({PARSE_EDITS})"
)

STREAM_UNDO_MATCH = UNDO_MATCHES

STREAM_PAGE_BURSTS = f"""
WITH paused AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY channel, page ORDER BY timestamp_ms) AS pause
    FROM ({EDITS}) WHERE page IS NOT NULL)
SELECT channel, page, min(timestamp_ms) AS from_ms, max(timestamp_ms) AS to_ms, count(*) AS count,
       count(DISTINCT username) AS editors
FROM (SELECT *, count(*) FILTER (pause > 600000) OVER (PARTITION BY channel, page ORDER BY timestamp_ms) AS run
      FROM paused)
GROUP BY channel, page, run HAVING count(*) > 10"""
