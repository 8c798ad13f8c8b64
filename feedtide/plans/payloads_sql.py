"""DuckDB SQL equivalents of the queries in `plans.payloads`."""

from feedtide.functions.times import HOUR, MINUTE, REFRESH_INTERVAL_MS
from feedtide.plans.anomalies_sql import ANOMALY_PROFILE
from feedtide.plans.counts_sql import PAGE_COUNTS, USER_COUNTS, counts_at_ticks, ranked
from feedtide.plans.notices_sql import EDITS
from feedtide.plans.vandalism_sql import VANDALISM_REVERTS


def _ticks(step_ms: int) -> str:
    return f"""
SELECT unnest(range(min(pane) + 1, max(pane) + 2)) * {step_ms} AS tick_ms
FROM (SELECT epoch_ms(timestamp) // {step_ms} AS pane FROM edits)"""


def _batch_payloads(edits_sql: str) -> str:
    return f"""
WITH numbered AS (
    SELECT *, (timestamp_ms // {REFRESH_INTERVAL_MS} + 1) * {REFRESH_INTERVAL_MS} AS tick_ms, row_number() OVER (
        PARTITION BY timestamp_ms // {REFRESH_INTERVAL_MS} ORDER BY timestamp_ms, channel, page NULLS FIRST,
        diff NULLS FIRST, username NULLS FIRST, comment NULLS FIRST) - 1 AS n
    FROM ({edits_sql})),
chunks AS (
    SELECT tick_ms, n // 100 AS chunk, count(*) AS records, to_json(list(struct_pack(
        channel, comment, diff, page, timestamp := timestamp_ms, username) ORDER BY n))::VARCHAR AS body
    FROM numbered GROUP BY ALL)
SELECT tick_ms AS batch_ms, coalesce(chunk, 0) AS chunk, coalesce(records, 0) AS records, coalesce(body, '[]') AS body
FROM ({_ticks(REFRESH_INTERVAL_MS)}) LEFT JOIN chunks USING (tick_ms)"""


def _snapshot_payloads(
    source_sql: str, step_ms: int, name: str, fields: str, order_by: str
) -> str:
    records_expr = f"coalesce(list(struct_pack({fields}) ORDER BY {order_by}) FILTER (count > 0), [])"
    return f"""
SELECT tick_ms, count(count) AS records,
       to_json(struct_pack(timestamp := tick_ms, {name} := {records_expr}))::VARCHAR AS body
FROM ({_ticks(step_ms)}) LEFT JOIN ({source_sql}) USING (tick_ms) GROUP BY tick_ms"""


EDIT_LOG_PAYLOAD = _batch_payloads(EDITS)

VANDALISM_PAYLOAD = _batch_payloads(VANDALISM_REVERTS)

CHANNEL_COUNTS_PAYLOAD = _snapshot_payloads(
    counts_at_ticks("edits", "channel", HOUR, 10 * MINUTE),
    10 * MINUTE,
    "page_edits",
    "channel, count",
    "count DESC, channel",
)

TOP_PAGES_PAYLOAD = _snapshot_payloads(
    ranked(PAGE_COUNTS, "tick_ms, channel", "page"),
    HOUR,
    "top_pages",
    "channel, page, count",
    "channel, rank",
)

TOP_USERS_PAYLOAD = _snapshot_payloads(
    ranked(USER_COUNTS, "tick_ms, channel", "username"),
    HOUR,
    "top_users",
    "channel, username, count",
    "channel, rank",
)

# Omit the chunk column, since any profiles may end up in the same body.
ANOMALY_PAYLOAD = ANOMALY_PROFILE

POST_JSON_DELIVERY = f"""
SELECT 'api/add_log' AS route, batch_ms, chunk, records, batch_ms % 600000 != 0 AS delivered,
       if(delivered, 1, 3)::BIGINT AS attempts
FROM ({EDIT_LOG_PAYLOAD})"""

UNDELIVERED_RESEND = f"""
SELECT *, CASE WHEN batch_ms % 600000 = 0 THEN 'pending'
               WHEN epoch_ms(batch_ms) >= '2024-01-01 12:00:00' AND epoch_ms(batch_ms) < '2024-01-01 18:00:00'
               THEN 'resent' ELSE 'sent' END AS state
FROM (SELECT 'api/add_log' AS route, * FROM ({EDIT_LOG_PAYLOAD})
      UNION ALL SELECT 'api/add_vandalism', * FROM ({VANDALISM_PAYLOAD}))"""
