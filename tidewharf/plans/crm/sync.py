"""End-to-end sync jobs: detect changes, enqueue them, send them and close the load.

Pass `resume` to finish a load left open by a previous run instead of starting a new one.
"""

from tidewharf.operators.dispatch import Sender
from tidewharf.plans.crm.queueing import queue_account_changes, queue_contact_changes
from tidewharf.plans.entities import ACCOUNT, CONTACT
from tidewharf.plans.feed.feeds import RecordFeed, StrictFeed
from tidewharf.plans.feed.ledger import Load
from tidewharf.plans.feed.settings import build_delivery
from tidewharf.run import Run


def sync_contacts(
    run: Run, app: str, sender: Sender, max_parallel: int = 15, resume: bool = False
) -> Load:
    """Enqueue and send changed contacts. Rejected records are logged and do not block the load."""
    feed = RecordFeed(
        run, CONTACT, build_delivery(run, CONTACT, app, sender, max_parallel)
    )
    if not feed.ledger.open_load():
        queue_contact_changes(run)
    return feed.send(resume)


def sync_accounts(
    run: Run,
    app: str,
    sender: Sender,
    max_parallel: int = 15,
    resume: bool = False,
    lenient: bool = False,
) -> Load:
    """Enqueue and send changed accounts.

    Unless `lenient` is set, any failed record fails the job and leaves the load open.
    """
    delivery = build_delivery(run, ACCOUNT, app, sender, max_parallel)
    feed = (RecordFeed if lenient else StrictFeed)(run, ACCOUNT, delivery)
    if not feed.ledger.open_load():
        queue_account_changes(run)
    return feed.send(resume)
