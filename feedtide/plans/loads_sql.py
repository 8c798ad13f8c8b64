"""DuckDB reference SQL for the final state of the stores in `plans.loads`, computed over the full input."""

from feedtide.plans.activity_sql import (
    MEMBERSHIPS,
    NEW_EVENTS,
    PARSE_ACTIVITY,
    RECOVERABLE_EVENTS,
    REJECTED_ACTIVITY,
)
from feedtide.plans.notices_sql import EDITS, PARSE_EDITS, REJECTED_LINES

EDIT_LINES_LOAD = f"""
SELECT strftime(epoch_ms(timestamp_ms), '%Y-%m-%d') AS day, channel, count(page) AS parsed,
       count(*) - count(page) AS rejected, count(DISTINCT page) AS pages
FROM (SELECT timestamp_ms, channel, page FROM ({PARSE_EDITS})
      UNION ALL SELECT timestamp_ms, channel[2:], NULL FROM ({REJECTED_LINES}))
GROUP BY ALL"""

POLLS_LOAD = f"""
SELECT username, count(DISTINCT poll_seq) AS attempts,
       (SELECT count(*) FROM ({PARSE_ACTIVITY}) e WHERE e.username = p.username) AS seen,
       (SELECT count(*) FROM ({NEW_EVENTS}) e WHERE e.username = p.username) AS stored,
       (SELECT count(*) FROM ({REJECTED_ACTIVITY}) e WHERE e.username = p.username) AS rejected
FROM polls p GROUP BY username"""

QUARANTINE_REPLAY = f"""
SELECT *, poll_seq > 0 AND NOT EXISTS (FROM ({NEW_EVENTS}) e WHERE e.username = r.username AND e.id = r.id) AS added
FROM ({RECOVERABLE_EVENTS}) r"""

EDIT_ARCHIVE_UPSERT = f"""
SELECT *, max(timestamp_ms) OVER change AS last_ms, count(*) OVER change AS sightings
FROM ({EDITS}) WHERE diff != '' WINDOW change AS (PARTITION BY channel, diff)
QUALIFY 1 = row_number() OVER (
    change ORDER BY timestamp_ms, page NULLS FIRST, username NULLS FIRST, comment NULLS FIRST)"""

PANE_COUNTS_MERGE = f"""
SELECT channel, page, (timestamp_ms + 599999) // 600000 * 600000 AS pane_end_ms, count(*) AS count
FROM ({EDITS}) WHERE page IS NOT NULL AND pane_end_ms > (SELECT epoch_ms(max(timestamp)) - 86400000 FROM edits)
GROUP BY ALL"""

USER_CURSOR_UPSERT = f"""
SELECT username,
       (SELECT greatest(max(id), -1) FROM ({PARSE_ACTIVITY}) e WHERE e.username = p.username) AS last_id,
       max(poll_seq) AS last_poll_seq, epoch_ms(arg_max(polled_at, poll_seq)) AS last_polled_ms,
       (SELECT count(*) FROM ({NEW_EVENTS}) e WHERE e.username = p.username) AS emitted
FROM polls p GROUP BY username"""

ROSTER_MERGE = MEMBERSHIPS
