"""Feed destination settings for each application."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.operators.dispatch import DeliverySettings, Sender
from tidewharf.plans.entities import Entity
from tidewharf.run import Run


class FeedNotConfiguredError(JobError):
    """Raised when the application has no valid feed settings for the entity."""


class FeedSettings(NamedTuple):
    app: str
    target_db: str | None
    target_schema: str | None
    url: str


def get_feed_settings(
    ref_codes_df: DataFrame, entity: Entity, app: str
) -> FeedSettings:
    """Return the application's feed settings with the lowest code, which must include a URL."""
    settings_row = (
        ref_codes_df.filter(
            (F.col("code_set") == "feed") & (F.col("name") == entity.name)
        )
        .filter(F.col("feed.app") == app)
        .orderBy("code")
        .select("feed.*")
        .first()
    )
    if settings_row is None:
        raise FeedNotConfiguredError(f"{app} has no {entity.name} feed settings")
    if not settings_row.url:
        raise FeedNotConfiguredError(f"the {entity.name} feed of {app} has no url")
    return FeedSettings(**settings_row.asDict())


def build_delivery(
    run: Run, entity: Entity, app: str, sender: Sender, max_parallel: int
) -> DeliverySettings:
    """Build delivery settings for the application's configured URL."""
    return DeliverySettings(
        sender,
        get_feed_settings(run.inputs["ref_codes"], entity, app).url,
        max_parallel,
    )
