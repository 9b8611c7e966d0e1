"""Metrics reporting for completed jobs."""

from __future__ import annotations

import logging
from typing import Any

Report = dict[str, Any]

logger = logging.getLogger("laurelmart")


def report_metrics(job: str, **figures: Any) -> Report:
    """Log the given metrics for ``job`` and return them."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
    return figures
