"""Load successive roster snapshots into an org membership history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import exprs
from feedtide.operators.rosters import (
    FETCH_KEYS,
    MEMBERSHIP_SCHEMA,
    validate_fetches,
    memberships,
    parse_pages,
)
from feedtide.session import cached, ensure_min_partitions
from feedtide.sinks.tables import AppendTable, MergeTable


class RosterHistory:
    """Stores one row per membership interval in ``memberships`` and logs every fetch in ``fetches``.

    A fetch must not be split across batches. Invalid fetches are skipped, with the reason in ``flaw``, so
    that a failed page isn't mistaken for thirty members leaving. Stale fetches, which are no newer than
    the org's last merged fetch, are also skipped.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 10):
        self.fetches = AppendTable(
            spark, f"{path}/fetches", "org STRING, fetched_ms BIGINT, flaw STRING"
        )
        self.memberships = MergeTable(
            spark,
            f"{path}/memberships",
            MEMBERSHIP_SCHEMA,
            combine_stays,
            compact_every,
        )

    def load(self, pages: DataFrame, batch_id: int) -> None:
        """Open membership intervals for users who joined and close them for users who left."""
        if not self.memberships.needs(batch_id):
            return
        if pages.isEmpty():
            self.memberships.skip(batch_id)
            return
        with cached(parse_pages(ensure_min_partitions(pages))) as parsed_pages:
            accepted_fetches = self.fetches.read().filter("flaw IS NULL")
            last_merged = accepted_fetches.groupBy("org").agg(
                *exprs("max(fetched_ms) AS merged_ms")
            )
            validation_results = (
                validate_fetches(parsed_pages)
                .join(last_merged, "org", "left")
                .selectExpr(
                    *FETCH_KEYS,
                    "if(fetched_ms <= merged_ms, 'out of date', flaw) AS flaw",
                )
            )
            self.fetches.append(batch_id, validation_results)
            valid_fetches = self.fetches.read(batch_id).filter("flaw IS NULL")
            active_memberships = self.memberships.read_matching(
                valid_fetches.select("org")
            ).filter("left_ms IS NULL")
            self.memberships.merge(
                batch_id, memberships(parsed_pages, valid_fetches, active_memberships)
            )


def combine_stays(stays: DataFrame) -> DataFrame:
    """Return one row per membership interval, closed if any of its rows has a ``left_ms``."""
    return stays.groupBy("org", "username", "joined_ms").agg(
        *exprs("max(left_ms) AS left_ms")
    )
