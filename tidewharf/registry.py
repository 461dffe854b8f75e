"""Registry of CLI entry points, keyed by function name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from tidewharf.plans.alerts import stores
from tidewharf.plans.catalog import comments, descriptions
from tidewharf.plans.claims import search
from tidewharf.plans.crm import mirror, queueing, staging, sync
from tidewharf.plans.entities import ACCOUNT, CONTACT
from tidewharf.plans.feed import audit, bulk, ledger, progress, queue, retries, sending
from tidewharf.plans.landing import channels
from tidewharf.plans.reports import closing, freight, parcels
from tidewharf.plans.scanner import assets, loads, mart, trend
from tidewharf.streaming import cards, contacts, responses, scanner

_QUERY_PACKAGES = (
    "plans.landing",
    "plans.scanner",
    "plans.crm",
    "plans.feed",
    "plans.alerts",
    "plans.cards",
    "plans.claims",
    "plans.providers",
    "plans.catalog",
    "plans.reports",
    "streaming",
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


def _discover_queries(package: str) -> list[Callable]:
    """Return the public functions defined in a package's `queries` module."""
    module = import_module(f"tidewharf.{package}.queries")
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES = _index_by_name(
    *(
        function
        for package in _QUERY_PACKAGES
        for function in _discover_queries(package)
    )
)

STREAMS = _index_by_name(
    scanner.stream_scans,
    contacts.stream_contact_changes,
    contacts.stream_contact_feed,
    cards.stream_card_metrics,
    responses.stream_response_health,
    responses.stream_answers,
)

# Merge-on-read tables, whose current state is reconstructed from a journal or incremental writes.
VIEWS = {
    "account_load_ledger": lambda run: ledger.Ledger(run, ACCOUNT).read(),
    "contact_load_ledger": lambda run: ledger.Ledger(run, CONTACT).read(),
    "account_load_progress": lambda run: progress.ProgressLog(run, ACCOUNT).read(),
    "contact_load_progress": lambda run: progress.ProgressLog(run, CONTACT).read(),
    "card_metrics": cards.card_metrics,
    "update_answers": responses.update_answers,
    "contact_stage": lambda run: staging.ContactStage(run).read(),
}
