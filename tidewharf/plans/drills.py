"""Helpers for restart drills, which inject failures into a run to verify that it recovers."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class PlannedStop(RuntimeError):
    """Raised by a drill to simulate a failure."""


@contextmanager
def expecting(kind: type[Exception]) -> Iterator[None]:
    """Log and suppress the expected exception; raise `AssertionError` if the block succeeds."""
    try:
        yield
    except kind as error:
        log.info("stopped as planned: %s", error)
    else:
        raise AssertionError(
            f"the drill expected {kind.__name__}, but the step succeeded"
        )
