"""Monthly card metrics, updated incrementally from the activity stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewharf.functions.aggregates import sum_money
from tidewharf.plans.cards.metrics import acceptor_name, is_declined, is_settled
from tidewharf.run import Run
from tidewharf.sources.table import Table
from tidewharf.streaming.batches import start_micro_batch_query
from tidewharf.streaming.keys import BatchKeys

_KEY_COLUMNS = ["provider_id", "yearmonth"]


def card_metrics(run: Run) -> DataFrame:
    """Sum the stored increments into monthly metrics per provider, as of the latest batch."""
    increments_df = _metrics_table(run).read()
    return increments_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("declines").alias("declines"),
        sum_money("settlement_amount").alias("settlement_amount"),
        F.sum("distinct_acceptors").alias("distinct_acceptors"),
    )


def stream_card_metrics(
    run: Run, activity: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update monthly metrics per provider, dropping duplicates no matter how late they arrive.

    Each row yields two facts: a transaction and the use of an acceptor in a month. After these are
    deduplicated, all metrics are additive. Previously seen facts are stored in tables rather than
    in streaming state, and all writes are append-only.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Duplicates share the same `received_at`, so the lookup can skip most files.
        transactions_df = _append_new_facts(
            run.table("card_transactions_seen"), batch_df, "received_at", label
        )
        acceptors_df = transactions_df.select(
            *_KEY_COLUMNS, acceptor_name().alias("used_acceptor")
        ).dropna()
        hashed_df = acceptors_df.withColumn(
            "use_hash", F.xxhash64(*acceptors_df.columns)
        )
        new_acceptors_df = _append_new_facts(
            run.table("card_acceptors_seen"), hashed_df, "use_hash", label
        )
        facts_df = transactions_df.unionByName(
            new_acceptors_df, allowMissingColumns=True
        )
        _metrics_table(run).append(_compute_metric_increments(facts_df), label)

    valid_df = activity.dropna(subset=_KEY_COLUMNS)
    return start_micro_batch_query(
        run, "card_metrics", valid_df, process_batch, interval=interval
    )


def _metrics_table(run: Run) -> Table:
    schema = """
        provider_id bigint, yearmonth int, transactions bigint, declines bigint,
        settlement_amount decimal(22,2), distinct_acceptors bigint"""
    return run.table("card_metrics", schema)


def _append_new_facts(
    seen_table: Table, facts_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Append and return the distinct facts not yet in `seen_table`, sorted by month and `key`."""
    new_df = facts_df.distinct()
    if seen_table.exists():
        months, keys = BatchKeys.of(facts_df, "yearmonth", key)
        new_df = new_df.subtract(
            keys.narrow(seen_table.read().filter(months.in_range()))
        )
    return seen_table.append(new_df.sortWithinPartitions("yearmonth", key), label)


def _compute_metric_increments(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy(*_KEY_COLUMNS).agg(
        F.count_if(F.col("used_acceptor").isNull()).alias("transactions"),
        F.count_if(is_declined()).alias("declines"),
        sum_money(F.when(is_settled(), F.col("pymt_amt"))).alias("settlement_amount"),
        F.count("used_acceptor").alias("distinct_acceptors"),
    )
