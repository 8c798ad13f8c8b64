"""DuckDB SQL reference implementations of the queries in `plans.activity`."""

from feedtide.operators.activity import EVENT_TYPES

_IS_VALID_RESPONSE = "coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)"
_BODY_ELEMENTS = "json_extract(CASE WHEN good THEN body ELSE '[]' END, '$[*]')"
_POLLS = f"SELECT DISTINCT *, {_IS_VALID_RESPONSE} AS good FROM polls"
_MEMBER_PAGES = f"SELECT DISTINCT *, epoch_ms(fetched_at) AS fetched_ms, {_IS_VALID_RESPONSE} AS good FROM member_pages"
_ELEMENTS = f"""
SELECT *, element ->> 'type' AS event_type,
       CASE WHEN (element ->> 'type') IN {EVENT_TYPES} AND regexp_full_match(element ->> 'id', '[+-]?[0-9]+')
            THEN TRY_CAST(element ->> 'id' AS BIGINT) END AS id
FROM (SELECT username, poll_seq, status, epoch_ms(polled_at) AS timestamp_ms, unnest(items) AS element,
             generate_subscripts(items, 1) - 1 AS element_no
      FROM (SELECT *, {_BODY_ELEMENTS} AS items FROM ({_POLLS})))"""
_IS_FIRST_OCCURRENCE = (
    "row_number() OVER (PARTITION BY username, id ORDER BY poll_seq, element_no) = 1"
)

PARSE_ACTIVITY = f"""
SELECT username, poll_seq, element_no, id, event_type, timestamp_ms FROM ({_ELEMENTS}) WHERE id IS NOT NULL"""

# Omits the free-form detail column.
REJECTED_ACTIVITY = f"""
SELECT username, poll_seq, status, 'element' AS reason, element_no FROM ({_ELEMENTS}) WHERE id IS NULL
UNION ALL
SELECT username, poll_seq, status, CASE status WHEN 200 THEN 'body' ELSE 'status' END, NULL
FROM ({_POLLS}) WHERE NOT good"""

ACTIVITY_EVENT_DETAILS = f"""
SELECT username, id, event_type, poll_seq,
       CASE WHEN json_type(element, '$.repo.name') = 'VARCHAR' THEN element ->> '$.repo.name' END AS repo_name,
       CASE WHEN event_type IN ('CreateEvent', 'DeleteEvent') AND kind IN ('repository', 'branch', 'tag')
            THEN kind END AS ref_type,
       CASE WHEN event_type = 'MembershipEvent' AND verb IN ('added', 'removed') THEN verb
            WHEN event_type = 'IssuesEvent'
                 AND verb IN ('assigned', 'unassigned', 'labeled', 'unlabeled', 'opened', 'closed', 'reopened')
            THEN verb END AS action
FROM (SELECT *, element ->> '$.payload.ref_type' AS kind, element ->> '$.payload.action' AS verb
      FROM ({_ELEMENTS}) WHERE id IS NOT NULL QUALIFY {_IS_FIRST_OCCURRENCE})"""

# The first occurrence of each element that was rejected only for an unrecognized event type name.
RECOVERABLE_EVENTS = f"""
SELECT username, id, event_type, poll_seq, timestamp_ms, count(*) OVER (PARTITION BY username, id) AS sightings
FROM (SELECT * REPLACE (TRY_CAST(element ->> 'id' AS BIGINT) AS id) FROM ({_ELEMENTS}) e
      WHERE e.id IS NULL AND regexp_full_match(event_type, '[A-Za-z]*Event')
        AND regexp_full_match(element ->> 'id', '[+-]?[0-9]+'))
WHERE id IS NOT NULL QUALIFY {_IS_FIRST_OCCURRENCE}"""

_EVENTS_WITH_HIGH_WATER_MARK = f"""
WITH seen AS ({PARSE_ACTIVITY}),
tops AS (SELECT username, poll_seq, max(id) AS top FROM seen GROUP BY ALL)
SELECT *, (SELECT greatest(max(top), -1) FROM tops
           WHERE tops.username = seen.username AND tops.poll_seq < seen.poll_seq) AS mark
FROM seen"""

NEW_EVENTS = f"""
SELECT id, username, event_type, poll_seq, timestamp_ms FROM ({_EVENTS_WITH_HIGH_WATER_MARK}) WHERE poll_seq > 0 AND id > mark"""

MISSED_EVENTS = f"""
SELECT username, id, event_type, poll_seq, timestamp_ms, mark
FROM ({_EVENTS_WITH_HIGH_WATER_MARK}) QUALIFY {_IS_FIRST_OCCURRENCE} AND poll_seq > 0 AND id <= mark"""

FEED_OVERFLOWS = f"""
SELECT username, poll_seq, timestamp_ms, mark, min(id) AS oldest_id
FROM ({_EVENTS_WITH_HIGH_WATER_MARK})
SEMI JOIN (SELECT username, poll_seq FROM ({_ELEMENTS}) WHERE element_no = 29) USING (username, poll_seq)
WHERE mark >= 0 AND id >= 0 GROUP BY ALL HAVING oldest_id > mark"""

POLL_HEALTH = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (good) OVER (PARTITION BY username ORDER BY poll_seq) AS good_so_far,
           epoch_ms(polled_at) - lag(epoch_ms(polled_at)) OVER (PARTITION BY username, good ORDER BY polled_at) AS wait
    FROM ({_POLLS})),
streaks AS (SELECT *, count(*) FILTER (NOT good) OVER (PARTITION BY username, good_so_far) AS streak FROM numbered)
SELECT username, count(*) AS attempts, count(*) FILTER (NOT good) AS failures, max(streak) AS longest_streak,
       max(epoch_ms(polled_at)) FILTER (good) AS last_good_ms, max(wait) FILTER (good) AS longest_wait_ms
FROM streaks GROUP BY ALL"""

ORG_MEMBERS = f"""
SELECT DISTINCT org, fetched_ms, element ->> 'login' AS username
FROM (SELECT org, fetched_ms, unnest({_BODY_ELEMENTS}) AS element FROM ({_MEMBER_PAGES}))
WHERE json_type(element, '$.login') = 'VARCHAR'"""

MEMBER_ACTIVITY = f"""
SELECT id, username, event_type, poll_seq, epoch_ms(timestamp) AS timestamp_ms
FROM activity WHERE username IN (SELECT username FROM ({ORG_MEMBERS}))"""

_VALID_FETCHES = f"""
SELECT org, fetched_ms, row_number() OVER (PARTITION BY org ORDER BY fetched_ms) AS n
FROM ({_MEMBER_PAGES}) GROUP BY org, fetched_ms HAVING bool_and(good) AND list_sort(list(page_no)) = range(1, count(*) + 1)"""

MEMBERSHIPS = f"""
WITH sound AS ({_VALID_FETCHES}),
listed AS (SELECT *, n - row_number() OVER (PARTITION BY org, username ORDER BY n) AS stay
           FROM ({ORG_MEMBERS}) JOIN sound USING (org, fetched_ms)),
stays AS (SELECT org, username, min(fetched_ms) AS joined_ms, max(n) + 1 AS n
          FROM listed GROUP BY org, username, stay)
SELECT org, username, joined_ms, fetched_ms AS left_ms FROM stays LEFT JOIN sound USING (org, n)"""

ROSTER_DRIFT = f"""
WITH rosters AS (SELECT org, fetched_ms, list(username) AS names FROM ({ORG_MEMBERS}) GROUP BY ALL),
ends AS (SELECT org, (SELECT epoch_ms(min(fetched_at)) FROM member_pages p WHERE p.org = s.org) AS first_ms,
                max(fetched_ms) AS latest_ms FROM ({_VALID_FETCHES}) s GROUP BY org)
SELECT ends.*, len(list_intersect(coalesce(a.names, []), coalesce(b.names, []))) AS stayed,
       coalesce(len(b.names), 0) - stayed AS joined, coalesce(len(a.names), 0) - stayed AS departed
FROM ends LEFT JOIN rosters a ON a.org = ends.org AND a.fetched_ms = first_ms
          LEFT JOIN rosters b ON b.org = ends.org AND b.fetched_ms = latest_ms"""

ORG_ACTIVITY_MIX = f"""
SELECT org, event_type, count(*) AS count, count(DISTINCT username) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY org) AS share
FROM activity JOIN ({MEMBERSHIPS}) USING (username)
WHERE joined_ms <= epoch_ms(timestamp) AND (left_ms IS NULL OR left_ms > epoch_ms(timestamp))
GROUP BY org, event_type"""

ROSTER_PAGE_WALK = f"""
WITH RECURSIVE fetched AS ({_MEMBER_PAGES}),
steps AS (
    SELECT org, fetched_ms, page_no,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
                WHEN link IS NULL OR NOT contains(link, ' rel="next",') THEN 'end' END AS halt,
           (SELECT min(page_no) FROM fetched b WHERE (b.org, b.fetched_ms) = (a.org, a.fetched_ms)
                AND strpos(a.link, '>') > 1 AND b.url = a.link[2 : strpos(a.link, '>') - 1]) AS next_no
    FROM fetched a),
walk AS (
    SELECT *, [page_no] AS path FROM steps WHERE page_no = 1
    UNION ALL
    SELECT s.*, list_append(w.path, s.page_no) FROM walk w JOIN steps s
        ON s.org = w.org AND s.fetched_ms = w.fetched_ms AND s.page_no = w.next_no
    WHERE w.halt IS NULL AND NOT list_contains(w.path, s.page_no))
SELECT org, fetched_ms, page_no, len(path) - 1 AS hop,
       CASE WHEN halt IS NOT NULL THEN halt WHEN next_no IS NULL THEN 'missing'
            WHEN list_contains(path, next_no) THEN 'loop' ELSE 'next' END AS outcome
FROM walk"""
