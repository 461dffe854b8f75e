"""One-off replays of the input tables through the streams, each stopped and resumed once."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidewharf.operators.dispatch import UNLIMITED
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import audit_log
from tidewharf.plans.feed.queue import queue_table
from tidewharf.plans.feed.receivers import check_contact
from tidewharf.plans.scanner.loads import keyed_table
from tidewharf.run import Run
from tidewharf.sources.landing import loaded
from tidewharf.streaming import cards, contacts, responses, scanner
from tidewharf.streaming.replay import replay

STOP_AT = datetime(2025, 11, 1)


def scan_ingest_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Replay all scanner files through the ingestion stream and return the loaded elements."""
    run = Run.scratch(spark, data_dir)
    replay(run, scanner.stream_scans, ["landed_files"], stop_at)
    return loaded(keyed_table(run).read()).select(
        "file_path", "element_index", "feed", "load_timestamp", "element_key", "payload"
    )


def contact_feed_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stream the update queue to a stub receiver and return the audit log."""
    run = Run.scratch(spark, data_dir)
    start_query = partial(
        contacts.stream_contact_feed, sender=check_contact, max_parallel=UNLIMITED
    )
    replay(run, start_query, ["update_queue"], stop_at)
    return (
        audit_log(run, CONTACT)
        .read()
        .select("update_id", "request_json", "response_status")
    )


def contact_change_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2016, 1, 1)
) -> DataFrame:
    """Replay the contact matrix and return the queue of distinct contact changes."""
    run = Run.scratch(spark, data_dir)
    replay(run, contacts.stream_contact_changes, ["contact_matrix"], stop_at)
    return queue_table(run, CONTACT).read().select(*CONTACT.columns)


def card_metrics_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Replay card activity and return monthly metrics per provider."""
    run = Run.scratch(spark, data_dir)
    replay(run, cards.stream_card_metrics, ["card_activity"], stop_at)
    return cards.card_metrics(run)


def response_health_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Replay the feed's response log and return counts by hour and status category."""
    run = Run.scratch(spark, data_dir)
    replay(run, responses.stream_response_health, ["response_log"], stop_at)
    return responses.response_health_table(run).read()


def feed_ack_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Return each queued update with its first HTTP 200 within 24 hours, or flagged as overdue."""
    run = Run.scratch(spark, data_dir)
    replay(run, responses.stream_answers, ["update_queue", "response_log"], stop_at)
    return responses.update_answers(run)
