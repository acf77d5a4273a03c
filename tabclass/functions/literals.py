"""Typed array and map literals built from driver-side model values.

Small models (tree nodes, vocabularies, weights) travel to executors inside
the plan as literals, like a broadcast but with no join. The literal is
written as SQL text, so a large array is one parser call instead of one JVM
round trip per element, and Catalyst folds it to a single constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_value(value: object, elem_type: str) -> str:
    if value is None:
        return "NULL"
    if elem_type.startswith("array<"):
        inner = elem_type[len("array<") : -1]
        items = ", ".join(_sql_value(v, inner) for v in value)
        return f"CAST(array({items}) AS {elem_type})"
    if elem_type == "string":
        return sql_string(str(value))
    if elem_type == "boolean":
        return "true" if value else "false"
    if elem_type == "double":
        x = float(value)
        if math.isnan(x):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(x):
            return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
        return f"{x!r}D"
    return str(int(value))


def array_sql(values: Sequence[object], elem_type: str) -> str:
    """SQL text of an ``array<elem_type>`` literal holding ``values``."""
    items = ", ".join(_sql_value(v, elem_type) for v in values)
    return f"CAST(array({items}) AS array<{elem_type}>)"


def array_literal(values: Sequence[object], elem_type: str) -> Column:
    """An ``array<elem_type>`` literal holding ``values`` (None is null)."""
    return F.expr(array_sql(values, elem_type))


def map_sql(pairs: Iterable[tuple[object, object]], key_type: str, value_type: str) -> str:
    """SQL text of a ``map<key_type, value_type>`` literal; keys must be distinct."""
    pairs = list(pairs)
    keys = ", ".join(_sql_value(k, key_type) for k, _ in pairs)
    vals = ", ".join(_sql_value(v, value_type) for _, v in pairs)
    return (
        f"map_from_arrays(CAST(array({keys}) AS array<{key_type}>), "
        f"CAST(array({vals}) AS array<{value_type}>))"
    )


def map_literal(pairs: Iterable[tuple[object, object]], key_type: str, value_type: str) -> Column:
    """A ``map<key_type, value_type>`` literal; keys must be distinct."""
    return F.expr(map_sql(pairs, key_type, value_type))
