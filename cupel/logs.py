"""Structured logging for job events, one JSON object per line."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone
from typing import TextIO

LOGGER = logging.getLogger("cupel")


def log_event(event: str, level: int = logging.INFO, /, **facts: object) -> None:
    """Log a structured event. Handlers can read `event` and `facts` as attributes of the log record."""
    payload = json.dumps(facts, default=str)
    LOGGER.log(level, "%s %s", event, payload, extra={"event": event, "facts": facts})


class JsonLinesFormatter(logging.Formatter):
    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, timezone.utc).isoformat(),
            "level": record.levelname,
            "event": getattr(record, "event", None) or record.getMessage(),
            **getattr(record, "facts", {}),
        }
        if record.exc_info:
            entry["error"] = self.formatException(record.exc_info)
        return json.dumps(entry, default=str)


def configure_json_logging(stream: TextIO, level: str = "INFO") -> None:
    """Write the library's logs to `stream` as JSON Lines, which log collectors can index."""
    handler = logging.StreamHandler(stream)
    handler.setFormatter(JsonLinesFormatter())
    LOGGER.handlers = [handler]
    LOGGER.setLevel(level)
