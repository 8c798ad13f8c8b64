"""DuckDB reference SQL for the expected output of `plans.applications`, computed over the full input."""

from feedtide.plans.activity_sql import MEMBERSHIPS, NEW_EVENTS, ORG_MEMBERS
from feedtide.plans.anomalies_sql import profiles
from feedtide.plans.counts_sql import REPORT_LINE, ranked
from feedtide.plans.notices_sql import LANDED_EDITS, PARSE_EDITS, SUBSCRIPTION
from feedtide.plans.vandalism_sql import IS_REVERT

EDIT_LOG_JOB = f"SELECT * FROM ({PARSE_EDITS}) WHERE channel IN ({SUBSCRIPTION})"


def _last_hour_counts(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS count, tick_ms AS timestamp_ms
FROM (SELECT *, (SELECT (epoch_ms(max(received_at)) // 10000 + 1) * 10000 FROM edit_lines) AS tick_ms
      FROM ({EDIT_LOG_JOB})) e
WHERE e.timestamp_ms >= tick_ms - 3600000 GROUP BY {keys}, tick_ms"""


_EDITS_AT_PROFILE_TICK = f"""
SELECT *, (SELECT (epoch_ms(max(received_at)) + 599999) // 600000 * 600000 FROM edit_lines) AS tick_ms
FROM ({EDIT_LOG_JOB})"""

VANDALISM_JOB = f"{EDIT_LOG_JOB} AND {IS_REVERT}"

CHANNEL_COUNTS_JOB = ranked(_last_hour_counts("channel"), "1", "channel", None)

TOP_PAGES_JOB = ranked(_last_hour_counts("channel, page"), "channel", "page")

TOP_USERS_JOB = ranked(_last_hour_counts("channel, username"), "channel", "username")

ANOMALY_JOB = f"""
SELECT channel, page, mean, standard_deviation, count, tick_ms AS timestamp_ms FROM ({profiles(_EDITS_AT_PROFILE_TICK)})"""

EDIT_MONITOR_JOB = f"""
SELECT 'log' AS output, * FROM ({EDIT_LOG_JOB})
UNION ALL BY NAME SELECT 'page_edits' AS output, * FROM ({CHANNEL_COUNTS_JOB})
UNION ALL BY NAME SELECT 'top_pages' AS output, * FROM ({TOP_PAGES_JOB})
UNION ALL BY NAME SELECT 'top_users' AS output, * FROM ({TOP_USERS_JOB})
UNION ALL BY NAME SELECT 'vandalism' AS output, * FROM ({VANDALISM_JOB})
UNION ALL BY NAME SELECT 'anomalies' AS output, * FROM ({ANOMALY_JOB})"""


def _point_in_time_edits(step_ms: int, ticks_ahead: int) -> str:
    return f"""
SELECT * FROM (
    SELECT channel, page, timestamp_ms, landed_ms,
           (timestamp_ms // {step_ms} + unnest(range({ticks_ahead + 1}))) * {step_ms} AS tick_ms
    FROM ({LANDED_EDITS}) WHERE channel IN ({SUBSCRIPTION}))
WHERE tick_ms BETWEEN landed_ms AND (SELECT epoch_ms(max(landed_at)) FROM edit_lines)"""


_POINT_IN_TIME_COUNTS = f"""
SELECT tick_ms, channel, count(*) AS count FROM ({_point_in_time_edits(10000, 360)})
WHERE timestamp_ms < tick_ms GROUP BY ALL"""

EDIT_MONITOR_CATCH_UP = f"""
SELECT 'page_edits' AS output, * FROM ({ranked(_POINT_IN_TIME_COUNTS, "tick_ms", "channel", None)})
UNION ALL BY NAME
SELECT 'anomalies' AS output, tick_ms, channel, page, mean, standard_deviation, count
FROM ({profiles(_point_in_time_edits(600000, 144))})"""

FIRST_ROSTERS = f"""
SELECT org, username FROM ({ORG_MEMBERS}) m
WHERE fetched_ms = (SELECT epoch_ms(min(fetched_at)) FROM member_pages p WHERE p.org = m.org)"""

LAST_DAY_COUNTS = f"""
SELECT username, count(*) AS count, tick_ms AS timestamp_ms
FROM (SELECT *, (SELECT (epoch_ms(max(polled_at)) // 10000 + 1) * 10000 FROM polls) AS tick_ms FROM ({NEW_EVENTS})) e
WHERE e.timestamp_ms >= tick_ms - 86400000 GROUP BY username, tick_ms"""

_MEMBER_COUNTS = f"FROM ({FIRST_ROSTERS}) JOIN ({LAST_DAY_COUNTS}) USING (username)"

LEADERBOARD_JOB = f"SELECT *, {REPORT_LINE} AS line FROM ({ranked(_MEMBER_COUNTS, 'org', 'username')})"

_COUNTS_DURING_MEMBERSHIP = f"""
SELECT org, username, tick_ms AS timestamp_ms, bool_or(left_ms IS NULL) AS is_member,
       count(*) FILTER (event_ms >= joined_ms AND (left_ms IS NULL OR event_ms < left_ms)) AS count
FROM (SELECT username, timestamp_ms AS event_ms,
             (SELECT (epoch_ms(max(polled_at)) // 10000 + 1) * 10000 FROM polls) AS tick_ms FROM ({NEW_EVENTS}))
JOIN ({MEMBERSHIPS}) USING (username)
WHERE event_ms >= tick_ms - 86400000 GROUP BY org, username, tick_ms HAVING count > 0"""

ROSTER_FOLLOW_JOB = f"SELECT *, {REPORT_LINE} AS line FROM ({ranked(_COUNTS_DURING_MEMBERSHIP, 'org', 'username')})"
