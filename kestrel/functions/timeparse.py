"""Parsing of clock text delivered as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly HH:MM:SS with hour 00-23 and minute and second 00-59.
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def clock_hour(text: Column) -> Column:
    """Hour of an HH:MM:SS string, null when the text is null or malformed."""
    return F.when(F.coalesce(text.rlike(CLOCK_TEXT), F.lit(False)), F.substring(text, 1, 2).cast("int"))
