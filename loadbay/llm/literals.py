"""Embed configuration values as literals in a query plan."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a ``data_type`` literal that needs no Python workers."""
    return from_json(lit(json.dumps(value)), data_type)
