"""SQL expressions for cleaning and parsing edit notices broadcast over IRC."""

from feedtide.functions import quoted

# Matches a notice with control characters stripped; the digits of colour codes remain. Captures page, diff,
# username and comment, skipping the flags between page and diff. If the first title or link yields no match,
# neither can a later one, so those groups are atomic to prevent catastrophic backtracking on malicious input.
NOTICE_PATTERN = (
    r"(?s)\A(?>.*?\[\[\d\d)"
    r"(?>(.*?)\d\d\]\]\d \S*\d\d \d\d(\S*) 5\* \d\d)"
    r"(.*?) 5\* \([^)]*\) \d\d(.*)"
)
NOTICE_FIELDS = ("page", "diff", "username", "comment")


def clean_text(text: str, ascii_only: bool = True) -> str:
    """Strip control characters below U+0020 and, by default, non-ASCII characters from ``text``.

    The colour code U+0003 is removed first, so most notices need only a single regex match.
    """
    allowed_pattern = r"[\x20-\x7F]+" if ascii_only else r"[^\x00-\x1F]+"
    return f"array_join(regexp_extract_all(replace({text}, chr(3)), {quoted(allowed_pattern)}, 0), '')"


def extract_notice_fields(cleaned_text: str) -> str:
    """Return an array with `NOTICE_FIELDS` at indices 1 to 4, or a single-element array if there is no match.

    All four fields are extracted in one regex pass by delimiting the capture groups with a control
    character, which cannot occur in cleaned text.
    """
    replacement = quoted("\x01$1\x01$2\x01$3\x01$4")
    return f"split(regexp_replace({cleaned_text}, {quoted(NOTICE_PATTERN)}, {replacement}), chr(1))"
