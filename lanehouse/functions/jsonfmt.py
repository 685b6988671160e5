"""Canonical JSON text for nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import ColumnOrName, _col


def canonical_json(c: ColumnOrName, data_type: T.DataType | None = None) -> Column:
    """JSON text of an array, map or struct with sorted keys; NULL, [] and {} give NULL.

    Array elements keep their order and NULL elements; map keys are sorted before rendering.
    """
    col = _col(c)
    if isinstance(data_type, T.MapType):
        sorted_map = F.map_from_entries(F.array_sort(F.map_entries(col)))
        return F.when(F.size(col) > 0, F.to_json(sorted_map))
    if isinstance(data_type, T.ArrayType) or data_type is None:
        return F.when(F.size(col) > 0, F.to_json(col))
    return F.to_json(col)
