"""Build request bodies from queue rows: per record, in waves, in chunks, or nested by account."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.json_text import compact_json, upper_case_struct
from tidewharf.operators.numbering import (
    CountedDataFrame,
    batch_number,
    add_row_numbers,
    position_in_batch,
)
from tidewharf.plans.entities import CONTACT, Entity

SEND_ORDER = ("row_cre_dt", "update_id")


def payload(entity: Entity) -> Column:
    """Serialize a queue row's non-null IDs and fields as a JSON object with uppercase keys."""
    return compact_json(upper_case_struct(entity.columns))


def build_record_requests(
    df: DataFrame, entity: Entity, as_array: bool = False
) -> DataFrame:
    """Build one request per row. `as_array` wraps the payload in a single-element array."""
    return df.select(*_single_request_columns(entity, as_array))


def build_wave_requests(
    df: DataFrame, entity: Entity, batch_size: int, wave_size: int
) -> DataFrame:
    """Build one request per row and assign its batch, wave and lane in send order.

    Each wave has one row per lane.
    """
    batch_position = position_in_batch(F.col("position"), batch_size)
    return _add_send_position(df).rows.select(
        *_record_columns(entity, payload(entity)),
        "position",
        batch_number(F.col("position"), batch_size).alias("batch_nbr"),
        batch_number(batch_position, wave_size).cast("int").alias("wave_nbr"),
        (position_in_batch(batch_position, wave_size) - 1).cast("int").alias("lane"),
    )


def build_chunk_requests(df: DataFrame, entity: Entity, chunk_size: int) -> DataFrame:
    """Build one request per `chunk_size` rows, as a JSON array of their payloads in send order."""
    chunk_nbr = batch_number(F.col("position"), chunk_size).alias("chunk_nbr")
    body = _collect_json_array(payload(entity)).alias("request_json")
    return _add_send_position(df).rows.groupBy(chunk_nbr).agg(*_group_columns(), body)


def build_page_requests(df: DataFrame, page_size: int) -> tuple[DataFrame, int]:
    """Return one request per page and account with nested contacts, plus the input row count."""
    contact_json = compact_json(upper_case_struct(("contactid", *CONTACT.fields)))
    numbered_df, row_count = _add_send_position(df)
    grouped_df = numbered_df.groupBy(
        batch_number(F.col("position"), page_size).alias("page_nbr"), "accountid"
    ).agg(*_group_columns(), _collect_json_array(contact_json).alias("contacts"))
    account_json = compact_json(upper_case_struct(["accountid"]))
    body_prefix = F.nvl2(
        "accountid", F.regexp_replace(account_json, r"\}\z", ","), F.lit("{")
    )
    body = F.concat(body_prefix, F.lit('"contactsInfo":'), "contacts", F.lit("}"))
    return grouped_df.withColumn("request_json", body).drop("contacts"), row_count


@cache
def _single_request_columns(entity: Entity, as_array: bool) -> tuple[Column | str, ...]:
    """Build the per-record request columns. Cached because staged sends reuse them for each batch."""
    body = _wrap_in_brackets(payload(entity)) if as_array else payload(entity)
    return *_record_columns(entity, body), F.col("update_id").alias("position")


def _record_columns(entity: Entity, body: Column) -> list[Column | str]:
    return [
        "update_id",
        *entity.ids,
        F.lit(1).alias("record_count"),
        F.col("update_id").cast("string").alias("request_key"),
        body.alias("request_json"),
    ]


def _group_columns() -> list[Column]:
    return [
        F.min("position").alias("position"),
        F.min("update_id").alias("first_update_id"),
        F.count("*").cast("int").alias("record_count"),
        F.concat_ws("-", F.min("update_id"), F.max("update_id"), F.count("*")).alias(
            "request_key"
        ),
    ]


def _add_send_position(df: DataFrame) -> CountedDataFrame:
    """Add each row's `position`. Only the sort keys are numbered, so only they are materialized."""
    keys_df, row_count = add_row_numbers(df.select(*SEND_ORDER), SEND_ORDER, "position")
    return CountedDataFrame(
        df.join(keys_df.select("update_id", "position"), "update_id", "left"), row_count
    )


def _collect_json_array(element: Column) -> Column:
    """Collect a group into a JSON array in send order. Groups are bounded by chunk or page size."""
    sorted_elements = F.sort_array(
        F.collect_list(F.struct("position", element.alias("entry")))
    )
    return _wrap_in_brackets(F.array_join(sorted_elements["entry"], ","))


def _wrap_in_brackets(elements: Column) -> Column:
    return F.concat(F.lit("["), elements, F.lit("]"))
