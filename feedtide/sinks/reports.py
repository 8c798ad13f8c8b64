"""Write human-readable rankings to fixed-width text files and the console."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row

from feedtide.functions import exprs, is_in, quoted
from feedtide.operators.ranking import top_k
from feedtide.operators.tallies import union_by_name
from feedtide.session import spread_by
from feedtide.sinks.files import AtomicFileWriter, safe_filename, resolve_shared_uri

# Report line format: the rank, then the name and count, dot-padded to 63 and 4 characters.
LINE_FORMAT = "#%02d - %s actions / day"
FIELDS_FORMAT = "%-63s%4d"

_REPORT_TEXT_EXPR = r"array_join(sort_array(collect_list(struct(rank, line || '\n' AS line))).line, '') AS text"


def with_report_lines(rankings: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted from ``rank``, ``username`` and ``count``. Long values are never truncated."""
    fields_expr = (
        f"replace(format_string('{FIELDS_FORMAT}', username, count), ' ', '.')"
    )
    return rankings.selectExpr(
        "*", f"format_string('{LINE_FORMAT}', rank, {fields_expr}) AS line"
    )


def write_report(lines: DataFrame, folder: str, name: str = "leaderboard") -> None:
    """Write one top-k list to ``<folder>/<name>.txt``, overwriting any existing file."""
    _write_texts(lines.selectExpr(f"{quoted(name)} AS name", _REPORT_TEXT_EXPR), folder)


def write_org_reports(lines: DataFrame, orgs: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/org-<org>.txt`` with each org's top-k list. Orgs with no activity get an empty file."""
    lines_by_org = spread_by(
        union_by_name(lines, orgs.select("org").distinct()), "org"
    ).groupBy("org")
    _write_texts(
        lines_by_org.agg(*exprs("'org-' || org AS name", _REPORT_TEXT_EXPR)), folder
    )


def print_org_reports(lines: DataFrame, orgs: Sequence[str]) -> None:
    """Print the full report for each org in ``orgs``."""
    reports_by_org = dict(
        lines.filter(is_in("org", orgs))
        .groupBy("org")
        .agg(*exprs(_REPORT_TEXT_EXPR))
        .collect()
    )
    for org in orgs:
        print(f"{org}\n{reports_by_org.get(org, '')}", flush=True)


def print_top_channels(counts: DataFrame, k: int) -> None:
    """Print the top ``k`` channels and their counts as indented JSON."""
    top_channels = top_k(counts.select("channel", "count"), "channel", k).collect()
    print(
        json.dumps(
            [
                {"channel": row["channel"], "count": row["count"]}
                for row in top_channels
            ],
            indent=2,
        ),
        flush=True,
    )


def _write_texts(reports: DataFrame, folder: str) -> None:
    uri = resolve_shared_uri(reports.sparkSession, folder)

    def write_partition(rows: Iterator[Row]) -> None:
        writer = AtomicFileWriter(uri)
        for row in rows:
            writer.write(f"{safe_filename(row.name)}.txt", row.text)

    reports.foreachPartition(write_partition)
