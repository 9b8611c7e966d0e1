"""Array and map literals built from Python collections."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal of ``data_type``, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
