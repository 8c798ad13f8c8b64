from feedtide.functions.notices import clean_text
from feedtide.functions.times import MINUTE
from feedtide.operators import notices
from feedtide.sources.subscription import read_subscription
from tests.support import T, sort_records, line, make_notice, rows, table

DIFF_URL = "http://example.org/d?diff=2"
FIELDS = ("page", "diff", "username", "comment")


def test_parses_fields_with_flags_and_embedded_delimiters(spark):
    cases = [
        ("Apple", ""),
        ("2014", "see [[Pear]] (fruit)"),
        ("Ann (singer)", "a 5* hotel"),
        ("", r"$1 \ $2"),
    ]
    lines = [
        line(make_notice(page, flags, comment=comment))
        for page, comment in cases
        for flags in ("", "M", "NMB")
    ]
    parsed = notices.parse_notices(table(spark, "edit_lines", lines))
    assert rows(parsed, *FIELDS) == sort_records(
        (page, DIFF_URL, "Ann", comment) for page, comment in cases * 3
    )


def test_ascii_only_controls_removal_of_non_ascii_characters(spark):
    lines = table(
        spark,
        "edit_lines",
        [line(make_notice("Café", username="Zoë", comment="a b\u0085") + "\r\n")],
    )
    assert rows(notices.parse_notices(lines), *FIELDS) == [
        ("Caf", DIFF_URL, "Zo", "ab")
    ]
    assert rows(notices.parse_notices(lines, ascii_only=False), *FIELDS) == [
        ("Café", DIFF_URL, "Zoë", "a b\u0085")
    ]


def test_clean_text_preserves_nulls_and_is_idempotent(spark):
    texts = table(spark, "text STRING", [(None,), ("\x03é",), (" \x0312a\x7f\t ",)])
    assert rows(texts, clean_text("text"), clean_text(clean_text("text"))) == [
        (None, None),
        ("", ""),
        (" 12a\x7f ",) * 2,
    ]


def test_unparsable_lines_are_preserved_with_rejection_reason(spark):
    # Synthetic data: a chat message, a log notice and a truncated notice.
    messages = [
        None,
        "",
        "hello",
        "[[Special:Log/block]] blocked Bob",
        make_notice()[:40],
    ]
    parsed = notices.parse_notice_lines(
        table(spark, "edit_lines", [line(text) for text in [*messages, make_notice()]])
    )
    rejected = rows(notices.get_rejected_notices(parsed), "message", "reason")
    assert [(message,) for message, _ in rejected] == sort_records(
        (text,) for text in messages
    )
    assert len({reason for _, reason in rejected}) == len(messages)


def test_line_with_many_partial_matches_is_rejected_without_hanging(spark):
    # Synthetic data: thousands of concatenated notices, each truncated before its size field.
    pathological_message = make_notice().partition("(+12)")[0] * 5000
    assert rows(
        notices.parse_notice_lines(
            table(spark, "edit_lines", [line(pathological_message)])
        ),
        "parsed",
    ) == [(False,)]


def test_offset_parser_mishandles_flags_and_embedded_delimiters(spark):
    lines = [
        line(make_notice()),
        line(make_notice(flags="M")),
        line(make_notice(comment="a 5* hotel")),
        line("hello"),
    ]
    parsed = notices.parse_by_offsets(table(spark, "edit_lines", lines))
    assert rows(parsed, "diff", "comment", "agrees") == [
        ("2" + DIFF_URL, "fix typo", False),
        (DIFF_URL, "fix typo", True),
    ]


def test_subscription_file_and_defaults(spark, tmp_path):
    (tmp_path / "some.txt").write_bytes(b"#a\r\na\n##b\n#\n\n#C \n")
    (tmp_path / "none.txt").write_text("#\n\n")
    assert rows(read_subscription(spark, str(tmp_path / "some.txt"))) == [
        ("#b",),
        ("C ",),
        ("a",),
    ]
    assert rows(read_subscription(spark, str(tmp_path / "none.txt"))) == []
    assert read_subscription(spark).count() == 6


def test_gaps_exceed_threshold_and_extend_to_feed_boundaries(spark):
    end = T + 20 * MINUTE + 1
    lines = table(
        spark, "edit_lines", [line(None, ms, "#a") for ms in (T, T + 10 * MINUTE, end)]
    )
    subscription = table(spark, "channels", [("a",), ("silent",)])
    assert rows(notices.feed_gaps(lines, subscription)) == [
        ("a", T + 10 * MINUTE, end),
        ("silent", T, end),
    ]
