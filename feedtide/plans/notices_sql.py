"""DuckDB reference SQL for `plans.notices`."""

_NOTICE_PATTERN = r"(?s)\[\[\d\d(.*?)\d\d\]\]\d (\S*)\d\d \d\d(\S*) 5\* \d\d(.*?) 5\* \([^)]*\) \d\d(.*)$"
_ASCII_MESSAGE = r"regexp_replace(message, '[^\x20-\x7F]', '', 'g')"
_UNICODE_MESSAGE = r"regexp_replace(message, '[\x00-\x1F]', '', 'g')"


def _parsed(message_expr: str, extra_cols: str = "") -> str:
    return f"""
SELECT channel[2:] AS channel, m.page, m.diff, m.username, m.comment, epoch_ms(received_at) AS timestamp_ms{extra_cols}
FROM (SELECT *, regexp_extract({message_expr}, '{_NOTICE_PATTERN}', ['page', 'flags', 'diff', 'username', 'comment']) AS m
      FROM edit_lines WHERE regexp_matches({message_expr}, '{_NOTICE_PATTERN}'))"""


SUBSCRIPTION = """
SELECT DISTINCT regexp_replace(channel, '^#', '') AS channel FROM channels WHERE channel NOT IN ('', '#')"""

READ_CHANNELS = f"""
SELECT 'file' AS source, channel FROM ({SUBSCRIPTION})
UNION ALL
SELECT 'default', unnest(['en.wikisource', 'en.wikibooks', 'en.wikinews', 'en.wikiquote', 'en.wikipedia',
                          'wikidata.wikipedia'])"""

CLEAN_LINES = f"SELECT channel, {_ASCII_MESSAGE} AS cleaned, epoch_ms(received_at) AS timestamp_ms FROM edit_lines"

PARSE_EDITS = _parsed(_ASCII_MESSAGE)

LANDED_EDITS = _parsed(_ASCII_MESSAGE, ", epoch_ms(landed_at) AS landed_ms")

PARSE_EDITS_UNICODE = _parsed(_UNICODE_MESSAGE)

PARSE_EDITS_BY_OFFSETS = rf"""
WITH title AS (SELECT channel, timestamp_ms, cleaned AS s, strpos(s, '[[') - 1 AS opening,
                      strpos(s, ']]') - 1 AS closing FROM ({CLEAN_LINES})),
link AS (SELECT *, s[opening + 5 : closing - 2] AS page, split_part(s[closing + 10 :], ' ', 1) AS diff
         FROM title WHERE opening + 4 <= closing - 2 AND closing + 9 <= length(s) AND contains(s, ' 5* ')),
bounds AS (SELECT *, strpos(s, diff) - 1 + length(diff) + 6 AS user_start,
                  length(regexp_extract(s, '^(.*) 5\* ', 1)) AS user_end FROM link),
editor AS (SELECT *, s[user_start + 1 : user_end] AS username FROM bounds WHERE user_start <= user_end),
rest AS (SELECT *, regexp_extract(s[strpos(s, username) + length(username) :], '\).*') AS tail FROM editor)
SELECT channel[2:] AS channel, page, diff, username, tail[5:] AS comment, timestamp_ms,
       regexp_matches(s, '{_NOTICE_PATTERN}') AND page = regexp_extract(s, '{_NOTICE_PATTERN}', 1)
           AND diff = regexp_extract(s, '{_NOTICE_PATTERN}', 3) AND username = regexp_extract(s, '{_NOTICE_PATTERN}', 4)
           AND tail[5:] = regexp_extract(s, '{_NOTICE_PATTERN}', 5) AS agrees
FROM rest WHERE length(tail) >= 4"""

# Omits the reason column because its wording is unspecified.
REJECTED_LINES = f"""
SELECT channel, message, epoch_ms(received_at) AS timestamp_ms
FROM edit_lines WHERE message IS NULL OR NOT regexp_matches({_ASCII_MESSAGE}, '{_NOTICE_PATTERN}')"""

EDITS = "SELECT channel, page, diff, username, comment, epoch_ms(timestamp) AS timestamp_ms FROM edits"

SUBSCRIBED_EDITS = f"{EDITS} WHERE channel IN ({SUBSCRIPTION})"

MERGE_FEEDS = f"SELECT 'edits' AS feed, * FROM ({EDITS}) UNION ALL SELECT 'edit_lines', * FROM ({PARSE_EDITS})"

TITLE_COLLISIONS = rf"""
SELECT channel, regexp_replace(page, '[^\x00-\x7F]', '', 'g') AS ascii_page, count(*) AS titles,
       sum(n)::BIGINT AS count, first(page ORDER BY n DESC, page) AS main_page, max(n) AS main_count
FROM (SELECT channel, page, count(*) AS n FROM ({PARSE_EDITS_UNICODE}) GROUP BY ALL)
GROUP BY ALL HAVING titles > 1"""

FEED_GAPS = f"""
WITH subscription AS ({SUBSCRIPTION}),
times AS (
    SELECT channel[2:] AS channel, received_at FROM edit_lines WHERE channel[2:] IN (FROM subscription)
    UNION SELECT channel, (SELECT min(received_at) FROM edit_lines) FROM subscription
    UNION SELECT channel, (SELECT max(received_at) FROM edit_lines) FROM subscription)
SELECT channel, epoch_ms(received_at) AS from_ms,
       lead(epoch_ms(received_at)) OVER (PARTITION BY channel ORDER BY received_at) AS to_ms
FROM times QUALIFY to_ms - from_ms > 600000"""
