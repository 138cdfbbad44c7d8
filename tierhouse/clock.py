"""Timestamp helpers. Timestamps are timezone-naive UTC, both in Python and in stored tables."""

from datetime import date, datetime, time, timezone

Moment = datetime | date | str


def utc(moment: Moment | None = None) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime. Defaults to the current time."""
    if moment is None:
        moment = datetime.now(timezone.utc)
    elif isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return moment
