"""Send a DataFrame of requests from the executors and return a DataFrame of responses."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Transient failures where a retry can succeed: expired token, throttling and server errors.
RETRYABLE_STATUSES = (401, 429, 500, 502, 503, 504)
UNLIMITED = 0
# Keep Arrow batches small, as a dispatch task holds several copies of each batch in memory.
DISPATCH_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_RESULT_FIELDS = [
    StructField("tries", IntegerType()),
    StructField("response_status", IntegerType()),
    StructField("response_json", StringType()),
]
_CONTROL_COLUMNS = ("lane", "position", "context")


class Request(NamedTuple):
    """A single request. `key` is an idempotency key that lets receivers deduplicate retries."""

    key: str
    body: str
    url: str | None = None
    attempt: int = 1
    context: Any = None


class Response(NamedTuple):
    status: int | None
    body: str | None


Sender = Callable[[Request], Response]


@dataclass(frozen=True)
class DeliverySettings:
    """Endpoint, concurrency and retry settings for sending requests.

    `sender` is pickled, so it should fetch its secrets at call time. `max_parallel` limits
    concurrent requests across the cluster; `UNLIMITED` allows one per core. `retry_pauses` holds
    the delay in seconds before each retry, so its length is the maximum number of retries.
    `step_size` is the number of requests sent before they are logged. `batch_pause` is the delay
    between steps, and between batches identified by a `batch_nbr` column.
    """

    sender: Sender
    url: str | None = None
    max_parallel: int = 15
    retry_pauses: tuple[float, ...] = ()
    batch_pause: float = 0
    step_size: int = 5_000_000


def dispatch(requests: DataFrame, delivery: DeliverySettings) -> DataFrame:
    """Send each row's `request_json` and add `tries`, `response_status` and `response_json`.

    Each task sends one request at a time, so concurrency is limited by repartitioning on
    `request_key` into `max_parallel` partitions. An exception in the sender produces a null status,
    with its message in the body. Three optional control columns are dropped from the output: `lane`
    selects the partition, `position` orders the rows within it, and `context` is passed to the
    sender.

    Evaluating the result sends the requests, so write it once and read it back. Failed tasks resend
    their requests, so delivery is at-least-once. Write it with `DISPATCH_SPARK_CONF` applied to
    keep task memory low even when a partition has many large requests.
    """
    if "lane" in requests.columns:
        partitioned = requests.repartitionById(delivery.max_parallel, "lane").drop(
            "lane"
        )
    elif delivery.max_parallel == UNLIMITED:
        partitioned = requests
    else:
        partitioned = requests.repartition(delivery.max_parallel, "request_key")
    if "position" in requests.columns:
        partitioned = partitioned.sortWithinPartitions("position").drop("position")
    data_fields = [
        field for field in requests.schema if field.name not in _CONTROL_COLUMNS
    ]
    return partitioned.mapInArrow(
        partial(_send_partition, delivery), StructType(data_fields + _RESULT_FIELDS)
    )


def pause(seconds: float) -> None:
    if seconds:
        time.sleep(seconds)


def _send_partition(
    delivery: DeliverySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_batch_nbr = None
    for batch in batches:
        attempts, statuses, bodies = [], [], []
        columns = ("request_key", "request_json", "context", "batch_nbr")
        for key, body, context, batch_nbr in zip(
            *(_column_values_or_nulls(batch, name) for name in columns)
        ):
            if current_batch_nbr not in (None, batch_nbr):
                pause(delivery.batch_pause)
            current_batch_nbr = batch_nbr
            attempt, response = _send(
                delivery, Request(key, body, delivery.url, 1, context)
            )
            attempts.append(attempt)
            statuses.append(response.status)
            bodies.append(response.body)
        yield (
            batch.select([name for name in batch.schema.names if name != "context"])
            .append_column("tries", pa.array(attempts, pa.int32()))
            .append_column("response_status", pa.array(statuses, pa.int32()))
            .append_column("response_json", pa.array(bodies, pa.string()))
        )


def _column_values_or_nulls(batch: pa.RecordBatch, name: str) -> list:
    return (
        batch[name].to_pylist()
        if name in batch.schema.names
        else [None] * batch.num_rows
    )


def _send(delivery: DeliverySettings, request: Request) -> tuple[int, Response]:
    response = _try_send(delivery.sender, request)
    for retry_delay in delivery.retry_pauses:
        if response.status is not None and response.status not in RETRYABLE_STATUSES:
            break
        pause(retry_delay)
        request = request._replace(attempt=request.attempt + 1)
        response = _try_send(delivery.sender, request)
    return request.attempt, response


def _try_send(sender: Sender, request: Request) -> Response:
    try:
        return sender(request)
    except Exception as error:
        return Response(None, json.dumps({"exception": str(error)}))
