"""DuckDB SQL equivalents of the queries in `plans.vandalism`."""

from feedtide.plans.counts_sql import ranked
from feedtide.plans.notices_sql import EDITS, MERGE_FEEDS, SUBSCRIPTION

_NORMALIZED_COMMENT = r"lower(regexp_replace(comment, '^[\x00-\x20]+', ''))"
_REVISIONS = f"""
SELECT *, nullif(regexp_extract(diff, 'diff=([0-9]*)', 1), '') AS revision,
       nullif(regexp_extract({_NORMALIZED_COMMENT}, '^undid revision ([0-9]+)', 1), '') AS named
FROM ({EDITS})"""

IS_ENGLISH = "(starts_with(channel, 'en.') OR channel = 'wikidata.wikipedia')"

IS_REVERT = f"""coalesce({IS_ENGLISH} AND (starts_with({_NORMALIZED_COMMENT}, 'reverting possible vandalism')
    OR starts_with({_NORMALIZED_COMMENT}, 'undid revision') AND contains({_NORMALIZED_COMMENT}, 'vandalism')), false)"""

VANDALISM_REVERTS = f"{EDITS} WHERE {IS_REVERT}"

REVERTED_EDITS = f"""
WITH others AS ({EDITS} WHERE NOT {IS_REVERT} QUALIFY 1 = row_number() OVER (
    PARTITION BY channel, page, timestamp ORDER BY diff DESC NULLS LAST, username DESC NULLS LAST))
SELECT r.channel, r.page, r.diff, r.username, r.timestamp_ms, t.diff AS reverted_diff,
       t.username AS reverted_username, r.timestamp_ms - t.timestamp_ms AS delay_ms
FROM ({VANDALISM_REVERTS} AND page IS NOT NULL) r ASOF LEFT JOIN others t
    ON r.channel = t.channel AND r.page = t.page AND r.timestamp_ms > t.timestamp_ms"""

_VANDALS = f"""
SELECT channel, reverted_username AS username, count(*) AS count, count(DISTINCT page) AS pages,
       max(timestamp_ms) AS last_ms
FROM ({REVERTED_EDITS}) WHERE reverted_username IS NOT NULL GROUP BY 1, 2"""

TOP_VANDALS = ranked(_VANDALS, "channel", "username")

VANDAL_GROUPS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT channel, page, timestamp_ms // 3600000 AS hour, reverted_username AS name
    FROM ({REVERTED_EDITS}) WHERE reverted_username IS NOT NULL),
links AS (SELECT DISTINCT a.name, b.name AS other FROM seen a JOIN seen b USING (channel, page, hour)),
reach AS (SELECT name, name AS label FROM seen
          UNION SELECT other, label FROM reach JOIN links USING (name) WHERE label < other)
SELECT name AS username, min(label) AS group_name, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reach GROUP BY name"""

VANDALISM_RATES = f"""
SELECT (timestamp_ms // 3600000 + 1) * 3600000 AS tick_ms, channel, count(*) AS count,
       count(*) FILTER (revert) AS reverts, count(DISTINCT page) FILTER (revert) AS reverted_pages,
       avg(revert::INT) AS rate
FROM (SELECT *, {IS_REVERT} AS revert FROM ({MERGE_FEEDS}))
WHERE {IS_ENGLISH} AND channel IN ({SUBSCRIPTION}) GROUP BY ALL"""

UNDO_MATCHES = f"""
WITH revisions AS ({_REVISIONS})
SELECT DISTINCT u.channel, u.page, u.diff, u.username, u.timestamp_ms, t.diff AS target_diff,
       t.username AS target_username, t.timestamp_ms AS target_ms
FROM revisions u JOIN revisions t ON t.channel = u.channel AND t.revision = u.named
WHERE t.timestamp_ms BETWEEN u.timestamp_ms - 86400000 AND u.timestamp_ms"""

EDIT_WARS = f"""
WITH sides AS (
    SELECT channel, page, username, target_username, count(DISTINCT target_diff) AS undone,
           min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
    FROM ({UNDO_MATCHES}) GROUP BY ALL)
SELECT channel, page, a.username AS user_a, b.username AS user_b, a.undone AS a_undid_b, b.undone AS b_undid_a,
       least(a.first_ms, b.first_ms) AS first_ms, greatest(a.last_ms, b.last_ms) AS last_ms
FROM sides a JOIN sides b USING (channel, page)
WHERE a.username = b.target_username AND b.username = a.target_username AND a.username < b.username"""

UNDO_CHAINS = f"""
WITH RECURSIVE parents AS (
    SELECT channel, revision, min(named) AS parent FROM ({_REVISIONS})
    WHERE revision IS NOT NULL AND named IS NOT NULL GROUP BY ALL),
rooted AS (
    SELECT channel, revision, parent AS root_revision, 1::BIGINT AS depth FROM parents p
    WHERE NOT EXISTS (FROM parents q WHERE q.channel = p.channel AND q.revision = p.parent)
    UNION ALL
    SELECT p.channel, p.revision, root_revision, depth + 1
    FROM rooted r JOIN parents p ON p.channel = r.channel AND p.parent = r.revision)
SELECT channel, revision, root_revision, depth FROM parents LEFT JOIN rooted USING (channel, revision)"""
