"""Route rows through binary trees with one expression per row.

A tree (or a forest of trees) is flattened into parallel arrays indexed by
node number: the test kind, the tested position, the compared value or
threshold and the two child numbers. A row walks from its root with
``aggregate(sequence(1, depth), root, step)``: each step reads the node's
test from the literal arrays and moves to a child; leaves point to
themselves. Routing therefore needs no join and no shuffle, and every row
costs ``depth`` array lookups, whatever the number of nodes.

The expression is produced as SQL text: one parser call builds it, however
large the tree, and Catalyst folds the arrays into constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabclass.functions.literals import array_sql

# Test kinds of a node.
STOP = 0  # leaf (or a node not yet split)
EQUALS = 1  # trait == value
AT_LEAST = 2  # measurement >= threshold
FAILS = 3  # a test missing its feature, operator or compared value: always false


@dataclass
class FlatTree:
    """Parallel node arrays; node numbers start at 1."""

    kind: list[int] = field(default_factory=list)
    pos: list[int] = field(default_factory=list)
    value: list[str | None] = field(default_factory=list)
    threshold: list[float | None] = field(default_factory=list)
    t_child: list[int] = field(default_factory=list)
    f_child: list[int] = field(default_factory=list)
    depth: int = 0

    def add(
        self,
        kind: int = STOP,
        pos: int = 1,
        value: str | None = None,
        threshold: float | None = None,
    ) -> int:
        """Append a node and return its number; children are set later."""
        self.kind.append(kind)
        self.pos.append(pos)
        self.value.append(value)
        self.threshold.append(threshold)
        number = len(self.kind)
        self.t_child.append(number)
        self.f_child.append(number)
        return number

    def __len__(self) -> int:
        return len(self.kind)


def route_sql(tree: FlatTree, traits: str, measurements: str | None, start: str) -> str:
    """SQL for the node number reached from ``start`` by a row.

    ``traits`` is SQL for the row's ``array<string>`` of trait values and
    ``measurements`` for its ``array<double>`` (NaN already turned into
    null); ``pos`` indexes the first for ``EQUALS`` tests and the second for
    ``AT_LEAST`` tests. A null value fails its test; a ``FAILS`` node sends
    every row to its false child.
    """
    kind = array_sql(tree.kind, "int")
    pos = array_sql(tree.pos, "int")
    tests = []
    if EQUALS in tree.kind:
        value = array_sql(tree.value, "string")
        tests.append(
            f"WHEN 1 THEN coalesce(element_at({traits}, element_at({pos}, _at)) = element_at({value}, _at), false)"
        )
    if AT_LEAST in tree.kind:
        if measurements is None:
            raise ValueError("tree tests measurements but rows carry none")
        threshold = array_sql(tree.threshold, "double")
        tests.append(
            f"WHEN 2 THEN coalesce(element_at({measurements}, element_at({pos}, _at)) "
            f">= element_at({threshold}, _at), false)"
        )
    if all(k == STOP for k in tree.kind):
        return f"({start})"
    passed = f"CASE element_at({kind}, _at) {' '.join(tests)} ELSE false END" if tests else "false"
    t_child = array_sql(tree.t_child, "int")
    f_child = array_sql(tree.f_child, "int")
    step = f"element_at(CASE WHEN {passed} THEN {t_child} ELSE {f_child} END, _at)"
    steps = max(tree.depth, 1)
    return f"aggregate(sequence(1, {steps}), {start}, (_at, _k) -> {step})"


def route(tree: FlatTree, traits: str, measurements: str | None, start: str = "1") -> Column:
    """Column form of ``route_sql``."""
    return F.expr(route_sql(tree, traits, measurements, start))


def quote(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def traits_sql(traits: list[str]) -> str:
    """SQL for the row's trait values as one array, in trait order."""
    return "array(" + ", ".join(quote(t) for t in traits) + ")"


def measurements_sql(measurements: list[str]) -> str:
    """SQL for the row's measurements as ``array<double>``, NaN as null."""
    cells = [f"nanvl(CAST({quote(m)} AS DOUBLE), CAST(NULL AS DOUBLE))" for m in measurements]
    return "CAST(array(" + ", ".join(cells) + ") AS array<double>)"


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: Spark orders NaN above every number."""
    return F.nanvl(c, F.lit(None).cast("double"))
