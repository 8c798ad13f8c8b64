"""DuckDB reference SQL for the restart drills in `plans.drills`, computed as an uninterrupted run."""

from feedtide.plans.activity_sql import NEW_EVENTS
from feedtide.plans.applications_sql import (
    EDIT_LOG_JOB,
    EDIT_MONITOR_JOB,
    FIRST_ROSTERS,
    LAST_DAY_COUNTS,
)
from feedtide.plans.drills import DEFAULT_LEADERBOARD_STOP, DEFAULT_MONITOR_STOP
from feedtide.plans.loads_sql import USER_CURSOR_UPSERT

EDIT_MONITOR_RESTART = f"""
WITH landed AS (FROM edit_lines WHERE epoch_ms(landed_at) < {DEFAULT_MONITOR_STOP}),
first_log AS (WITH edit_lines AS (FROM landed) {EDIT_LOG_JOB})
SELECT channel, (SELECT count(*) FROM first_log f WHERE f.channel = o.channel) AS logged_before_stop,
       count(*) FILTER (output = 'log') AS logged, count(*) FILTER (output = 'vandalism') AS reverts,
       coalesce(max(count) FILTER (output = 'page_edits'), 0) AS count,
       count(*) FILTER (output = 'anomalies') AS profiles
FROM ({EDIT_MONITOR_JOB}) o GROUP BY channel"""

LEADERBOARD_RESTART = f"""
WITH early AS (
    SELECT username, count(*) AS n FROM ({NEW_EVENTS}) e
    WHERE NOT EXISTS (FROM polls p WHERE p.username = e.username AND p.poll_seq <= e.poll_seq
                      AND epoch_ms(p.polled_at) >= {DEFAULT_LEADERBOARD_STOP})
    GROUP BY ALL)
SELECT username, last_id, coalesce(n, 0) AS emitted_before_stop, emitted, coalesce(count, 0) AS count
FROM ({USER_CURSOR_UPSERT}) LEFT JOIN early USING (username) LEFT JOIN ({LAST_DAY_COUNTS}) USING (username)
WHERE username IN (SELECT username FROM ({FIRST_ROSTERS}))"""
