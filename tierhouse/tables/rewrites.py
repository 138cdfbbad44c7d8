"""Optimistic concurrency helpers for merge, compaction and clustering: conflict checks and retries."""

import itertools
import logging
import random
import time
from collections.abc import Callable

from tierhouse.errors import WriteConflict
from tierhouse.tables.versions import Version

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 20
RETRY_DELAY_SECONDS = 0.05


def require_same_layout(snapshot: Version, latest: Version) -> None:
    """Raise ``WriteConflict`` if the layout changed, since a stale schema would lose data in new columns."""
    if latest.layout != snapshot.layout:
        raise WriteConflict(
            "another writer changed the table's columns or partitioning"
        )


def retry_on_conflict[T](operation: Callable[[], T]) -> T:
    """Run a rewrite, retrying on ``WriteConflict`` against the latest table state with jittered backoff."""
    for attempt in itertools.count(1):
        try:
            return operation()
        except WriteConflict as conflict:
            if attempt == MAX_ATTEMPTS:
                raise
            log.info("Starting again: %s", conflict)
            time.sleep(random.uniform(0, RETRY_DELAY_SECONDS * attempt))
