"""Structured logging with one JSON object per event."""

import json
import logging
from datetime import UTC, datetime

LOGGER = logging.getLogger("tallyhouse")


def report(event: str, level: int = logging.INFO, **extra_fields: object) -> None:
    """Log an event as JSON with its timestamp, level and any extra fields."""
    timestamp = datetime.now(UTC).isoformat(timespec="milliseconds")
    entry = {
        "event": event,
        "time": timestamp,
        "level": logging.getLevelName(level),
        **extra_fields,
    }
    LOGGER.log(level, json.dumps(entry, default=str))
