"""Parse and classify logged responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.json_text import is_json, object_member
from tidewharf.functions.text import null_if_empty, empty_if_null, trim_whitespace
from tidewharf.operators.dispatch import RETRYABLE_STATUSES

OK, UNAUTHORIZED, THROTTLED = 200, 401, 429

_CONTACT_ID_PATTERN = r'"CONTACTID"\s*:\s*"([^"]+)"'


def has_status(status: int) -> Column:
    return F.col("response_status") == status


def is_retryable(status: Column) -> Column:
    """Check whether a retry could succeed. A null status means the request raised an exception."""
    return status.isNull() | status.isin(*RETRYABLE_STATUSES)


def is_acknowledgement() -> Column:
    """Check for HTTP 200 with a top-level `success` field set to boolean true. Never null."""
    success = object_member("response_json", "success", "boolean")
    return F.col("response_status").eqNullSafe(OK) & success.eqNullSafe(True)


def body_as_json() -> Column:
    """Return the response body if it is valid JSON, otherwise wrap it in an object under `raw`."""
    body = F.col("response_json")
    wrapped_body = F.to_json(F.struct(empty_if_null(body).alias("raw")))
    return F.when(is_json("response_json"), body).otherwise(wrapped_body)


def classify_responses(log_df: DataFrame) -> DataFrame:
    """Classify each response by body type and outcome (delivered, rejected, retryable or failed).

    HTTP 200 alone does not imply success: the CRM also returns it for rejected records.
    """
    body = F.col("response_json")
    body_kind_col = F.col("body_kind")
    body_kind_expr = (
        F.when(F.col("is_acknowledgement"), "object")
        .when(~is_json("response_json"), "raw")
        .when(trim_whitespace(body).startswith("{"), "object")
        .otherwise("other_json")
    )
    is_accepted = (body_kind_col == "other_json") | F.col("is_acknowledgement")
    outcome = (
        F.when(has_status(OK), F.when(is_accepted, "delivered").otherwise("rejected"))
        .when(is_retryable(F.col("response_status")), "retryable")
        .otherwise("failed")
    )
    flagged_df = log_df.withColumn("is_acknowledgement", is_acknowledgement())
    return flagged_df.withColumn("body_kind", body_kind_expr).select(
        "update_id",
        "row_cre_dt",
        "response_status",
        "body_kind",
        outcome.alias("outcome"),
    )


def extract_unauthorized_contacts(log_df: DataFrame) -> DataFrame:
    """Extract the first contact ID from each request rejected with HTTP 401.

    Uses a regex instead of a JSON parser because logged requests may be truncated.
    """
    contact_id = null_if_empty(F.regexp_extract("request_json", _CONTACT_ID_PATTERN, 1))
    return log_df.filter(has_status(UNAUTHORIZED)).select(
        "update_id", "row_cre_dt", contact_id.alias("contactid")
    )


def find_unresolved_unauthorized_contacts(log_df: DataFrame) -> DataFrame:
    """Return the contacts rejected with HTTP 401 that have no later acknowledged request.

    Unlike `extract_unauthorized_contacts`, this includes every contact in a chunk.
    """
    contact_ids = F.regexp_extract_all("request_json", F.lit(_CONTACT_ID_PATTERN))
    last_unauthorized_at, last_success_at = (
        F.max(F.when(has_status(status), F.col("row_cre_dt")))
        for status in (UNAUTHORIZED, OK)
    )
    return (
        log_df.filter(has_status(UNAUTHORIZED) | is_acknowledgement())
        .select(
            "row_cre_dt", "response_status", F.explode(contact_ids).alias("contactid")
        )
        .groupBy("contactid")
        .agg(
            (
                last_success_at.isNull() | (last_success_at <= last_unauthorized_at)
            ).alias("is_refused")
        )
        .filter("is_refused")
        .select("contactid")
    )
