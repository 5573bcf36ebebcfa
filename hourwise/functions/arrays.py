"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_first_field(array: str | Column, field: str) -> Column:
    """``field`` of the first element of an array of structs; null when the array is null or empty."""
    a = F.col(array) if isinstance(array, str) else array
    return F.get(a, 0).getField(field)
