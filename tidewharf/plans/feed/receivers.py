"""Mock CRM receivers for feed dry runs. None of them opens a network connection."""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.dispatch import Request, Response
from tidewharf.operators.groups import top_n_per_group
from tidewharf.plans.feed.retries import get_distinct_attempts

_ACCEPTED_BODY = '{"success":true}'
_REJECTED_BODY = '{"success":false}'
# Payloads are compact JSON with quotes escaped in values, so a field can be matched without parsing.
_ADDRESS_WITH_AT_SIGN = re.compile(r'"MKT_EMAIL":"(?:[^"\\@]++|\\.)*+@')


def accept_everything(request: Request) -> Response:
    return Response(200, "OK")


def check_contact(request: Request) -> Response:
    """Return 200 if the request's single contact has an ID and an email containing @, else 400."""
    if '"CONTACTID":' in request.body and _ADDRESS_WITH_AT_SIGN.search(request.body):
        return Response(200, _ACCEPTED_BODY)
    return Response(400, _REJECTED_BODY)


def check_account(request: Request) -> Response:
    """Always return 200, but report success only if the account has a website."""
    return Response(
        200,
        (
            _ACCEPTED_BODY
            if json.loads(request.body).get("MKT_WEBSITE")
            else _REJECTED_BODY
        ),
    )


def replay_statuses(request: Request) -> Response:
    """Replay one status from `get_logged_statuses` per attempt, then return 200.

    A null status raises ConnectionError.
    """
    statuses = request.context or []
    status = statuses[request.attempt - 1] if request.attempt <= len(statuses) else 200
    if status is None:
        raise ConnectionError("the logged try ended without a response")
    return Response(
        status, _ACCEPTED_BODY if status == 200 else f"replayed status {status}"
    )


def get_logged_statuses(log_df: DataFrame, max_attempts: int) -> DataFrame:
    """Collect each update's first `max_attempts` statuses as the `context` for `replay_statuses`."""
    order_cols = ["row_cre_dt", "response_status"]
    first_attempts_df = top_n_per_group(
        get_distinct_attempts(log_df),
        ["update_id"],
        order_cols,
        max_attempts,
        "try_nbr",
    )
    sorted_attempts = F.sort_array(
        F.collect_list(F.struct("try_nbr", "response_status"))
    )
    return first_attempts_df.groupBy("update_id").agg(
        sorted_attempts["response_status"].alias("context")
    )
