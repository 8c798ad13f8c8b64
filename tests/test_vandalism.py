from feedtide.functions.times import DAY, HOUR
from feedtide.operators import reverts, undos
from tests.support import REVERT_COMMENT, T, edit, sort_records, rows, table


def test_filters_vandalism_reverts_by_comment_and_channel(spark):
    matching = [
        ("en.wikipedia", REVERT_COMMENT),
        ("wikidata.wikipedia", " \t\x00Undid revision 7\n(VANDALISM)"),
        ("en.wikibooks", "Undid revision 9, not vandalism"),
    ]
    non_matching_comments = [
        "Undid revision 8 good faith",
        "rv vandalism",
        "\xa0" + REVERT_COMMENT,
        REVERT_COMMENT.replace(" ", "  "),
        None,
    ]
    non_matching = [
        ("de.wikipedia", REVERT_COMMENT),
        ("EN.wikipedia", REVERT_COMMENT),
        *(("en.wikipedia", text) for text in non_matching_comments),
    ]
    edits = table(
        spark,
        "edits",
        [
            edit(channel=channel, comment=comment)
            for channel, comment in matching + non_matching
        ],
    )
    assert rows(
        reverts.filter_vandalism_reverts(edits), "channel", "comment"
    ) == sort_records(matching)


def test_vandals_are_linked_by_page_and_clock_hour(spark):
    vandal_edits = [
        ("b", "One", 0),
        ("c", "One", 10),
        ("c", "Two", 20),
        ("a", "Two", 30),
        ("z", "One", HOUR),
    ]
    edits = [
        e
        for name, page, ms in vandal_edits
        for e in (
            edit(T + ms, page, name),
            edit(T + ms + 1, page, comment=REVERT_COMMENT),
        )
    ]
    groups = reverts.vandal_groups(
        reverts.find_reverted_edits(table(spark, "edits", edits))
    )
    assert rows(groups) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 1)]


def test_undo_lookback_is_one_day_inclusive(spark):
    edits = [edit(T + ms, diff="diff=7") for ms in (-DAY - 1, -DAY, 0, 0, 1)]
    edits += [edit(T, diff="diff=07"), edit(T, diff="diff=7", channel="other")]
    edits += [edit(T, diff=None, comment="Undid revision 7 by Ann")] * 2
    distinct_edits = table(spark, "edits", edits).distinct()
    assert rows(
        undos.match_undos_to_targets(
            undos.undos(distinct_edits), undos.targets(distinct_edits)
        ),
        "target_ms",
    ) == [(T - DAY,), (T,)]


def test_edit_war_requires_mutual_undos(spark):
    usernames = ["ann", "bob", "ann", "bob", "cy"]
    edits = [
        edit(T + n, "Apple", name, f"Undid revision {n - 1}", f"diff={n}")
        for n, name in enumerate(usernames)
    ]
    edit_wars = undos.find_edit_wars(table(spark, "edits", edits))
    assert rows(edit_wars) == [
        ("en.wikipedia", "Apple", "ann", "bob", 1, 2, T + 1, T + 3)
    ]


def test_edit_war_counts_only_undos_within_one_day_of_any_target_duplicate(spark):
    duplicate_targets = [
        edit(T + ms, username="ann", diff="diff=1") for ms in (*range(500), 3 * DAY)
    ]
    candidate_undos = [
        edit(T + ms, "Apple", "bob", "Undid revision 1", "diff=2")
        for ms in (-1, 0, DAY + 499, DAY + 500)
    ]
    reciprocal_undo = edit(T + 5, "Apple", "ann", "Undid revision 2", "")
    edit_wars = undos.find_edit_wars(
        table(spark, "edits", [*duplicate_targets, *candidate_undos, reciprocal_undo])
    )
    assert rows(edit_wars, "a_undid_b", "b_undid_a", "first_ms", "last_ms") == [
        (1, 1, T, T + DAY + 499)
    ]
