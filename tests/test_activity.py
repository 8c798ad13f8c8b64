import json
import random

from feedtide.functions.times import HOUR
from feedtide.operators import activity, rosters
from tests.support import T, event, feed, poll, roster, make_roster_page, rows, table


def parsed(spark, polls):
    return activity.parse_polls(table(spark, "polls", polls), for_rejects=True)


def test_high_water_mark(spark):
    invalid = json.dumps([{"id": "99", "type": "UnknownEvent"}, "x"])
    bodies = [feed(10, 9), feed(12, 11, 10), feed(13, 13, 8), invalid, feed(14)]
    polls = [poll(seq, body) for seq, body in enumerate(bodies)]
    polls += [poll(0, feed(9), "bob", status=500), poll(1, feed(5, 4), "bob")]
    responses = parsed(spark, polls * 2)
    assert rows(activity.new_events(responses), "username", "poll_seq", "id") == [
        *[
            ("ann", 1, 11),
            ("ann", 1, 12),
            ("ann", 2, 13),
            ("ann", 2, 13),
            ("ann", 4, 14),
        ],
        *[("bob", 1, 4), ("bob", 1, 5)],
    ]
    assert rows(activity.find_missed_events(responses), "username", "id", "mark") == [
        ("ann", 8, 12)
    ]


def test_rejects_bodies_that_are_not_strict_json_arrays(spark):
    # Synthetic test data: deliberately malformed JSON.
    bodies = [
        None,
        "",
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "[NaN]",
        "['a']",
        "{}",
        "null",
        '"[]"',
    ]
    bodies.append(feed(5) + ',"nothing follows the document"] junk')
    rejects = activity.rejects(
        parsed(spark, [poll(seq, body) for seq, body in enumerate([*bodies, " [\n] "])])
    )
    assert rows(rejects, "poll_seq", "reason", "detail") == [
        (seq, "body", body) for seq, body in enumerate(bodies)
    ]


def test_invalid_elements_do_not_affect_valid_siblings(spark):
    valid_ids = ['"7"', "8", '"+9"', '"-3"', '"007"', str(2**63 - 1)]
    invalid_ids = [
        '" 7"',
        '"7\\n"',
        "7.0",
        "7e0",
        '"7.0"',
        '""',
        "null",
        "true",
        "[7]",
        str(2**63),
        f'"{2**63}"',
    ]
    elements = [
        f'{{"id":{raw_id},"type":"PushEvent","twice":1,"twice":2}}'
        for raw_id in valid_ids + invalid_ids
    ]
    elements += [
        "null",
        "5",
        json.dumps(elements[0]),
        '{"payload":{"id":"1","type":"PushEvent"}}',
    ]
    responses = parsed(spark, [poll(1, f"[{','.join(elements)}]")])
    assert rows(activity.extract_valid_events(responses), "element_no", "id") == list(
        enumerate([7, 8, 9, -3, 7, 2**63 - 1])
    )
    details = dict(rows(activity.rejects(responses), "element_no", "detail"))
    assert list(details) == list(range(len(valid_ids), len(elements)))
    assert list(details.values()) == elements[len(valid_ids) :]


def test_rejected_elements_preserve_raw_text(spark):
    elements = [
        '{"type":"PushEvent", "id":7.0}',
        "[ 1,\n[ {} ] ]",
        r'"a, \"]\\"',
        '{"\\u00e9" : "}{é"}',
    ]
    elements += ["1E2", "null"]
    body = " [\n" + " ,\t".join([feed(1)[1:-1], *elements]) + "\r\n] "
    rejects = activity.rejects(parsed(spark, [poll(1, body)]))
    assert rows(rejects, "element_no", "detail") == list(enumerate(elements, 1))


def test_element_exceeding_parser_limits_does_not_affect_siblings(spark):
    # Synthetic test data: valid but oversized JSON, plus variants with syntax errors.
    oversized = [
        '{"id":' + "9" * 1200 + "}",
        "[" * 1100 + "]" * 1100,
        json.dumps({"k" * 60_000: [-1.5e3, True, "\n"]}),
    ]
    invalid_suffixes = [
        ", 01",
        ", [1,]",
        ", tru",
        ', "\t"',
        ", 1 2",
        ", {1:2}",
        "], [",
        ", \x02",
        ', "\\x"',
    ]
    valid = feed(5)[1:-1]
    bodies = [
        f"[{element}, {valid}]"
        for element in [
            *oversized,
            *(oversized[0] + suffix for suffix in invalid_suffixes),
            oversized[1][1:],
        ]
    ]
    responses = parsed(spark, [poll(seq, body) for seq, body in enumerate(bodies)])
    assert rows(
        activity.extract_valid_events(responses), "poll_seq", "element_no", "id"
    ) == [(n, 1, 5) for n in range(3)]
    rejects = [
        row[1:]
        for row in rows(activity.rejects(responses), "poll_seq", "reason", "detail")
    ]
    assert rejects == [("element", element) for element in oversized] + [
        ("body", body) for body in bodies[3:]
    ]
    pages = table(
        spark, "member_pages", [make_roster_page(f'[{oversized[1]},{{"login":"ann"}}]')]
    )
    assert rows(rosters.extract_members(rosters.parse_pages(pages)), "username") == [
        ("ann",)
    ]


def test_failure_streaks_span_sequence_gaps_and_block_boundaries(spark):
    status_by_seq = {
        0: 500,
        1: 200,
        4095: 500,
        4096: None,
        90_000: 404,
        90_001: 200,
        90_002: 500,
    }
    polls = [poll(seq, "[]", status=status) for seq, status in status_by_seq.items()]
    polls += [poll(seq, "[]", "tied", ms=T) for seq in (0, 1)] + [poll(0, "{}", "down")]
    assert rows(activity.poll_health(parsed(spark, polls))) == [
        ("ann", 7, 5, 3, T + 90_001_000, 90_000_000),
        ("down", 1, 1, 1, None, None),
        ("tied", 2, 0, 0, T, 0),
    ]


def test_incomplete_or_failed_fetches_do_not_end_memberships(spark):
    pages = [
        make_roster_page(roster("ann", "bob"), 1),
        make_roster_page(roster("bob"), 2, number=2),
        make_roster_page(roster("bob"), 3, status=502),
        make_roster_page(roster("ann"), 4),
        make_roster_page(roster("ann", "bob"), 5),
    ]
    history = rosters.build_membership_history(table(spark, "member_pages", pages))
    assert rows(history, "username", "joined_ms", "left_ms") == [
        ("ann", 1, None),
        ("bob", 1, 4),
        ("bob", 5, None),
    ]


def test_activity_mix_from_running_totals_matches_join(spark):
    rng = random.Random(3)
    times = range(T, T + 6 * HOUR, HOUR // 2)
    events = [
        event(rng.choice(times), rng.choice("abc"), rng.choice("XY"))
        for _ in range(200)
    ]
    memberships = [
        (f"org{n}", user, *sorted(rng.sample(times, 2)))
        for n in range(6)
        for user in "ab"[: 1 + n % 2]
    ]
    memberships.append(("open", "a", T + HOUR, None))
    inputs = table(spark, "activity", events), table(
        spark, rosters.MEMBERSHIP_SCHEMA, memberships
    )
    assert (
        rows(rosters.compute_activity_mix(*inputs, max_joined_stays=3))
        == rows(rosters.compute_activity_mix(*inputs))
        != []
    )
