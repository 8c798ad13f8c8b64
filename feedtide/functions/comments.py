"""SQL expressions for parsing and classifying edit summaries and diff links."""

from feedtide.functions import quoted

# Channels whose summaries are written in English.
ENGLISH_PREFIX = "en."
ENGLISH_DATA_CHANNEL = "wikidata.wikipedia"

# Standard phrases in the edit summaries generated by revert tools.
AUTOMATIC_REVERT_PHRASE = "reverting possible vandalism"
UNDO_PHRASE = "undid revision"
VANDALISM_KEYWORD = "vandalism"

_COMMENT_START_PATTERN = r"(?is)\A[\x00-\x20]*"


def is_english(channel: str = "channel") -> str:
    """Check whether the channel uses English edit summaries."""
    return f"(startswith({channel}, '{ENGLISH_PREFIX}') OR {channel} = '{ENGLISH_DATA_CHANNEL}')"


def is_vandalism_revert(channel: str = "channel", comment: str = "comment") -> str:
    """Check whether the edit summary indicates a vandalism revert. Case-insensitive and never null."""
    pattern = quoted(
        f"{_COMMENT_START_PATTERN}(?:{AUTOMATIC_REVERT_PHRASE}|{UNDO_PHRASE}.*{VANDALISM_KEYWORD})"
    )
    return f"({is_english(channel)} AND {comment} IS NOT NULL AND {comment} RLIKE {pattern})"


def revision(diff: str = "diff") -> str:
    """Extract the revision ID after the link's first ``diff=``, or an empty string if there is none."""
    return f"regexp_extract({diff}, 'diff=([0-9]*)', 1)"


def get_revision_partition(revision_id: str) -> str:
    """Partition revision IDs by ranges of one million. IDs increase over time, so recent edits span few partitions."""
    return f"(coalesce(try_cast({revision_id} AS BIGINT), 0) div 1000000 % 4096)"


def extract_undone_revision(comment: str = "comment") -> str:
    """Extract the revision ID from an undo summary, or an empty string for other edits."""
    return f"regexp_extract({comment}, {quoted(f'{_COMMENT_START_PATTERN}{UNDO_PHRASE} ([0-9]+)')}, 1)"
