"""Idempotent output targets for the edit monitor. Each batch is published once per route, even if retried."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feedtide.sinks.delivery import (
    RECEIPT_SCHEMA,
    FolderSender,
    HttpSender,
    RetryPolicy,
    Sender,
    deliver,
)
from feedtide.sinks.files import resolve_shared_uri
from feedtide.sinks.tables import AppendTable

# An unresponsive service delays a refresh by one timeout, regardless of the number of payloads.
_LIVE_RETRY_POLICY = RetryPolicy(patience_s=3)


class Target(Protocol):
    """Interface for the sinks that the monitor publishes to."""

    def publish(self, route: str, batch_id: int, bodies_df: DataFrame) -> None:
        """Publish rows of ``chunk``, ``records`` and ``body``. Multi-tick input has each row's tick in ``batch``."""

    def is_used(self, route: str) -> bool:
        """Return whether any batch has been published to the route."""


class FolderTarget:
    """Writes payloads to ``<folder>/<route>/load=<batch_id>``, one per line, for downstream consumers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def publish(self, route: str, batch_id: int, bodies_df: DataFrame) -> None:
        self._table(route).append(batch_id, bodies_df.select("body"))

    def is_used(self, route: str) -> bool:
        return self._table(route).last_load() >= 0

    def bodies(self, route: str) -> DataFrame:
        """Return every ``body`` published to the route, with its batch ID in ``load``."""
        return self._table(route).read()

    def last_bodies(self, route: str) -> DataFrame:
        """Return the payloads of the route's latest batch."""
        table = self._table(route)
        return table.read(table.last_load())

    def _table(self, route: str) -> AppendTable:
        return AppendTable(
            self._spark, f"{self._folder}/{route}", "body STRING", file_format="text"
        )


class WebTarget:
    """Sends payloads through ``sender`` and stores a delivery receipt for each under ``receipts_path``.

    Receipts for failed deliveries include the payload so that `resend` can retry them.
    """

    def __init__(
        self,
        spark: SparkSession,
        sender: Sender,
        receipts_path: str,
        retry_policy: RetryPolicy = RetryPolicy(),
    ):
        self._spark = spark
        self._sender = sender
        self._receipts = receipts_path
        self._retries = retry_policy

    def publish(self, route: str, batch_id: int, bodies_df: DataFrame) -> None:
        batch_df = (
            bodies_df
            if "batch" in bodies_df.columns
            else bodies_df.selectExpr("*", f"{batch_id}L AS batch")
        )
        self._table(route).append(
            batch_id, deliver(batch_df, route, self._sender, self._retries)
        )

    def is_used(self, route: str) -> bool:
        return self._table(route).last_load() >= 0

    def receipts(self, route: str) -> DataFrame:
        """Return the route's receipts for both successful and failed deliveries."""
        return self._table(route).read().drop("load")

    def resent(self, route: str) -> DataFrame:
        """Return the receipts of payloads delivered by `resend`."""
        return self.receipts(f"resent/{route}")

    def pending(self, route: str) -> DataFrame:
        """Return the receipts of payloads that are still undelivered."""
        return (
            self.receipts(route)
            .filter("NOT delivered")
            .join(self.resent(route), "key", "left_anti")
        )

    def resend(self, route: str) -> None:
        """Retry the `pending` payloads unchanged and record the successes. Safe to run alongside the monitor."""
        resent_table = self._table(f"resent/{route}")
        receipts_df = deliver(self.pending(route), route, self._sender, self._retries)
        resent_table.append(
            resent_table.last_load() + 1, receipts_df.filter("delivered")
        )

    def _table(self, route: str) -> AppendTable:
        return AppendTable(self._spark, f"{self._receipts}/{route}", RECEIPT_SCHEMA)


def open_target(spark: SparkSession, destination: str, receipts_path: str) -> Target:
    """Return a `WebTarget` for an HTTP(S) URL, or a `FolderTarget` for any other path."""
    if _is_http_url(destination):
        return WebTarget(
            spark, HttpSender(destination), receipts_path, _LIVE_RETRY_POLICY
        )
    return FolderTarget(spark, destination)


def open_sender(spark: SparkSession, destination: str) -> Sender:
    """Return an `HttpSender` for an HTTP(S) URL, or a `FolderSender` for any other path."""
    return (
        HttpSender(destination)
        if _is_http_url(destination)
        else FolderSender(resolve_shared_uri(spark, destination))
    )


def _is_http_url(destination: str) -> bool:
    return destination.startswith(("http://", "https://"))
