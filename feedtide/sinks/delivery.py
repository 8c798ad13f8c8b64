"""Send JSON bodies from the executors, with retries and a delivery receipt for each."""

import hashlib
import itertools
import logging
import math
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from feedtide.session import set_defaults, spread_by
from feedtide.sinks.files import AtomicFileWriter, safe_filename

# A receipt includes the body only if it was not delivered.
RECEIPT_SCHEMA = (
    "route STRING, batch BIGINT, chunk BIGINT, records BIGINT, delivered BOOLEAN, attempts BIGINT,"
    " key STRING, body STRING"
)
_OUTCOME_SCHEMA = pa.schema(
    {
        "delivered": pa.bool_(),
        "attempts": pa.int64(),
        "key": pa.string(),
        "body": pa.string(),
    }
)

# Number of body characters a task buffers before yielding a batch to Spark.
_MAX_BATCH_CHARS = 1 << 20

# Limit the Arrow input batch size. The 64 MB default holds thousands of bodies, which are sent one at a time anyway.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Message:
    """A request body and the route to send it to."""

    route: str
    batch: int
    chunk: int
    body: str
    content_type: str = "application/json"

    @property
    def key(self) -> str:
        """The idempotency key, stable across retries, task reruns and reprocessed micro-batches.

        It ends with a hash of the body, because batch IDs restart from 0 when a job uses a new checkpoint.
        """
        return f"{self.route}/{self.batch}/{self.chunk}/{hashlib.sha256(self.body.encode()).hexdigest()[:16]}"


# A sender takes a message and raises if it was not accepted. It must be picklable.
Sender = Callable[[Message], None]


@dataclass(frozen=True)
class HttpSender:
    """POSTs to ``<base_url>/<route>``, with the message's key in the ``Idempotency-Key`` header."""

    base_url: str
    timeout_s: float = 5.0

    def __call__(self, message: Message) -> None:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{message.route}",
            data=message.body.encode(),
            headers={
                "Content-Type": message.content_type,
                "Idempotency-Key": message.key,
            },
        )
        urllib.request.urlopen(request, timeout=self.timeout_s).close()


class FolderSender:
    """A mock web service that writes each accepted body to its own file, deduplicated by idempotency key.

    ``refuses`` is a predicate that selects messages to reject, to simulate an outage.
    """

    def __init__(self, folder: str, refuses: Callable[[Message], bool] | None = None):
        self._folder = folder
        self._refuses = refuses

    @cached_property
    def _writer(self) -> AtomicFileWriter:
        return AtomicFileWriter(self._folder)

    def __call__(self, message: Message) -> None:
        if self._refuses and self._refuses(message):
            raise ConnectionRefusedError("the service refused the body")
        filename = self._file_name(message.key)
        if not self._writer.exists(filename):
            self._writer.write(filename, message.body)

    def fill_in(self, receipts: DataFrame) -> DataFrame:
        """Populate ``body`` in the receipts of accepted messages, using the file stored for each key."""

        def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record_batch in batches:
                updates = (
                    {"body": self._writer.read(self._file_name(key))}
                    for key in record_batch["key"].to_pylist()
                )
                yield from _iter_updated_batches(
                    record_batch, updates, record_batch.schema
                )

        return receipts.mapInArrow(read_bodies, receipts.schema)

    @staticmethod
    def _file_name(key: str) -> str:
        return f"{safe_filename(key)}.json"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with a maximum number of attempts and exponential backoff.

    A message that exhausts its attempts is logged and left undelivered, unless ``fail_job`` is set. Once a task
    has spent ``patience_s`` on failed deliveries, it assumes the route is down and skips the remaining messages.
    """

    attempts: int = 3
    first_pause_s: float = 0.2
    fail_job: bool = False
    patience_s: float = math.inf

    def send(
        self, sender: Sender, message: Message, failure_time_s: float = 0
    ) -> tuple[bool, int]:
        """Send a message with retries and return ``(delivered, attempts)``.

        ``failure_time_s`` is the time the task has already spent on failed deliveries.
        """
        if failure_time_s >= self.patience_s:
            return False, 0
        deadline = time.monotonic() + self.patience_s - failure_time_s
        for attempt in itertools.count(1):
            try:
                sender(message)
                return True, attempt
            except Exception as error:
                if attempt < self.attempts and time.monotonic() < deadline:
                    time.sleep(self.first_pause_s * 2 ** (attempt - 1))
                elif self.fail_job:
                    raise
                else:
                    log.error(
                        "Could not deliver %s in %d attempts: %s",
                        message.key,
                        attempt,
                        error,
                    )
                    return False, attempt


def deliver(
    bodies: DataFrame,
    route: str,
    sender: Sender,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send rows of ``batch``, ``chunk``, ``records`` and ``body``, and return their delivery receipts.

    Bodies are sent every time the result is evaluated, so materialize it before reuse. Unless the session
    already sets a limit, Arrow batches are capped at 4 MB so that a task holds few bodies in memory at once.
    """
    set_defaults(bodies.sparkSession, _BATCH_SETTINGS)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failure_time_s = 0.0

        def send_row(batch: pa.Scalar, chunk: pa.Scalar, body: pa.Scalar) -> dict:
            nonlocal failure_time_s
            message, start_time = (
                Message(route, batch.as_py(), chunk.as_py(), body.as_py()),
                time.monotonic(),
            )
            delivered, attempts = retry_policy.send(sender, message, failure_time_s)
            failure_time_s += 0 if delivered else time.monotonic() - start_time
            return dict(
                zip(
                    _OUTCOME_SCHEMA.names,
                    (
                        delivered,
                        attempts,
                        message.key,
                        None if delivered else message.body,
                    ),
                )
            )

        for record_batch in batches:
            metadata = record_batch.drop_columns("body").add_column(
                0, "route", pa.repeat(route, record_batch.num_rows)
            )
            outcomes = map(
                send_row,
                record_batch["batch"],
                record_batch["chunk"],
                record_batch["body"],
            )
            yield from _iter_updated_batches(
                metadata, outcomes, pa.schema([*metadata.schema, *_OUTCOME_SCHEMA])
            )

    repartitioned = spread_by(
        bodies.select("batch", "chunk", "records", "body"), "batch", "chunk"
    )
    return repartitioned.mapInArrow(send_partition, RECEIPT_SCHEMA)


def _iter_updated_batches(
    record_batch: pa.RecordBatch, updates: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply one update per row, setting ``body`` and optionally other columns, and yield small batches.

    Updates are consumed lazily, so a task buffers only one output batch of bodies, regardless of input batch size.
    """
    buffer, buffered_chars = [], 0
    for end, update in enumerate(updates, 1):
        buffer.append(update)
        buffered_chars += len(update["body"] or "")
        if buffered_chars >= _MAX_BATCH_CHARS or end == record_batch.num_rows:
            input_columns = dict(
                zip(
                    record_batch.column_names,
                    record_batch[end - len(buffer) : end].columns,
                )
            )
            yield pa.RecordBatch.from_pydict(
                input_columns
                | {name: [row[name] for row in buffer] for name in update},
                schema,
            )
            buffer, buffered_chars = [], 0
