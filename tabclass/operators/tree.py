"""Unpruned binary decision trees, grown one level at a time.

Growth follows the level-wise scheme of Panda et al., *PLANET* (VLDB 2009). Trees
and rows are both tables, so neither has to fit on one machine, and any number of
trees grow together: a tree's number stands beside the node's, and each level takes
two jobs however many trees there are.

1. Rows carry the number of the node they have reached. Joining them with the level's best tests
   moves them one step down. The tests of a level are few and are broadcast when
   Spark finds them small enough, else joined by a shuffle.
   A row's trait values are one string of codes; moved rows are written every second
   level. The trait values themselves, as many as the one-hot columns, are in the plan.
2. The *counts* of a level hold rows and positives per node and trait value. Only
   the smaller child of each split node is unpivoted and counted, with map-side
   combining; its sibling's counts are the parent's minus its own.

Gains are computed from the counts, and an aggregate keeps the best valid test of
each node. A child's row counts come with its parent's test, so pure children close
at once. Rows that a tree does not learn from (validation and test rows, or the group
that the tree leaves out) move along without being counted: growing a tree also
classifies them.

Every table is a record in the job's folder (``sources.records``): a stopped run
continues from its last complete level when given the same folder.

A node splits on the valid test with the highest gain rounded to 12 decimals, then
the earlier feature position, then the smaller value (or threshold). A test is valid
when both sides are non-empty and the rounded gain is above 0. A leaf predicts 1 when
positives are a strict majority.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.impurity import GAIN_DECIMALS, Impurity, entropy, gain
from tabclass.functions.literals import map_literal
from tabclass.functions.routing import quote
from tabclass.operators.gains import nested_array, range_bounds, running_from_top
from tabclass.operators.numbering import number_in_order
from tabclass.operators.prepare import class_name, measurement_array, trait_array
from tabclass.schema import CLASS_NAMES, LISTING_LEAF, LISTING_NO, LISTING_RULE, LISTING_TITLE, LISTING_YES
from tabclass.sources.records import Records

NODE_COLUMNS = ["node_id", "depth", "is_leaf", "feature", "value", "gain", "n", "n_pos", "prediction"]

#: A level's rows are read by one task for each so many, if there are not fewer files.
ROWS_PER_TASK = 20_000

#: Rows are written after so many levels. Moving them again costs less than each write.
LEVELS_A_WRITE = 2


@dataclass
class FittedTree:
    """``nodes``: one row per node, ``NODE_COLUMNS`` plus ``op`` and
    ``threshold``. ``predictions``: the given rows' kept columns, ``leaf_id``
    and ``prediction``. With several trees, both name the ``tree`` first."""

    nodes: DataFrame
    predictions: DataFrame


@dataclass(frozen=True)
class TreeSpec:
    """A tree to grow: its name, its impurity (any ``(n_pos, n) -> Column`` that is 0 on
    a pure set) and the group of rows that it does not learn from, if any."""

    name: str
    impurity: Impurity = entropy
    left_out: str | None = None


def majority(n: Column, n_pos: Column) -> Column:
    """The class of a leaf: 1 for a strict majority of positives."""
    return (n_pos > n - n_pos).cast("int")


@dataclass
class _Features:
    """What a level's jobs need to know of the features, built once per run."""

    traits: Sequence[str]
    measurements: Sequence[str]
    values: dict[tuple[int, str], str]  # the code of every value, by the place of its trait and the value
    gain: Column
    bounds: Column | None  # cut points of each measurement's ranges

    @classmethod
    def of(
        cls, traits: Sequence[str], measurements: Sequence[str], trees: Sequence[TreeSpec], values: dict, bounds: list
    ) -> _Features:
        counts = [F.col(c) for c in ("n", "n_pos", "n_true", "n_pos_true")]
        found, *others = list(dict.fromkeys(t.impurity for t in trees))
        chosen = gain(found, *counts)
        for impurity in others:
            own = [i for i, t in enumerate(trees) if t.impurity is impurity]
            chosen = F.when(F.col("_tree").isin(own), gain(impurity, *counts)).otherwise(chosen)
        cuts = F.get(nested_array(bounds), F.col("_at") - len(traits)) if measurements else None
        return cls(traits, measurements, values, chosen.alias("gain"), cuts)


CELL = ["_at", "code", "threshold"]
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase  # in code-point order


def _known_values(rows: DataFrame) -> DataFrame:
    """Every trait value of ``rows`` with the place of its trait."""
    return rows.selectExpr("posexplode(_traits) AS (_at, value)").where("value IS NOT NULL").distinct()


def _codes(known: Sequence[tuple[int, str]]) -> dict[tuple[int, str], str]:
    """A code for each value of a trait, all of one length and in the values' order."""
    ranks: dict[tuple[int, str], int] = {}
    for at, values in groupby(sorted(known), key=lambda k: k[0]):  # Python orders strings by code point, as Spark does
        ranks |= {key: i for i, key in enumerate(values)}
    length = 1
    while len(DIGITS) ** length <= max(ranks.values(), default=0):
        length += 1
    return {k: "".join(DIGITS[i // len(DIGITS) ** d % len(DIGITS)] for d in reversed(range(length))) for k, i in ranks.items()}


def _coded(traits: Sequence[str], values: dict[tuple[int, str], str]) -> Column:
    """The row's trait values as one string of codes: cheap to move, however many traits
    there are. Blank where no tree can test for the value."""
    blank = F.lit(" " * len(next(iter(values.values()), " ")))
    cells = []
    for at, trait in enumerate(traits):
        own = [(value, code) for (place, value), code in values.items() if place == at]
        cells.append(F.coalesce(F.try_element_at(map_literal(own, "string", "string"), F.col(trait)), blank) if own else blank)
    return F.concat(*cells) if cells else F.lit("")


def _cell_counts(rows: DataFrame, features: _Features, *keys: str) -> DataFrame:
    """Rows and positives by ``keys`` and cell: a feature's place with a ``code`` or ``threshold``."""
    sums = [F.expr("count(*) AS n_at"), F.expr("sum(_label) AS n_pos_at")]
    length = len(next(iter(features.values.values()), " "))
    codes = ", ".join(f"substring(_traits, {at * length + 1}, {length})" for at in range(len(features.traits)))
    cells = rows.selectExpr(*keys, "_label", f"posexplode(array({codes})) AS (_at, code)")
    cells = cells.where(F.col("code") != " " * length)
    counts = cells.groupBy(*keys, "_at", "code").agg(*sums).withColumn("threshold", F.lit(None).cast("double"))
    if features.measurements:
        measured = rows.selectExpr(*keys, "_label", "posexplode(_meas) AS (_at, threshold)").where("threshold IS NOT NULL")
        measured = measured.groupBy(*keys, "_at", "threshold").agg(*sums)
        places = F.col("_at") + len(features.traits)
        counts = counts.unionByName(measured.withColumns({"_at": places, "code": F.lit(None).cast("string")}))
    return counts


def _root_counts(start: DataFrame, roots: DataFrame, n_trees: int, features: _Features) -> DataFrame:
    """The counts of every tree's root: those of all rows minus its left-out group's own."""
    per_group = _cell_counts(start.where("_counted"), features, "_group")
    totals = per_group.groupBy(*CELL).agg(F.expr("sum(n_at) AS n_at"), F.expr("sum(n_pos_at) AS n_pos_at"))
    every = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("_tree")
    own = per_group.join(roots.select("_tree", "_left_out"), F.expr("_group = _left_out")).selectExpr("_tree", *CELL, "-n_at AS n_at", "-n_pos_at AS n_pos_at")
    return (
        totals.select(every, *CELL, "n_at", "n_pos_at")
        .unionByName(own)
        .groupBy("_tree", *CELL)
        .agg(F.expr("sum(n_at) AS n_at"), F.expr("sum(n_pos_at) AS n_pos_at"))
        .join(roots.where("n_pos > 0 AND n_pos < n").drop("_left_out"), "_tree")
        .where("n_at > 0")
        .select("_tree", "_node", "n", "n_pos", *CELL, "n_at", "n_pos_at")
    )


def _child_counts(moved: DataFrame, counts: DataFrame, tests: DataFrame, features: _Features) -> DataFrame:
    """The counts of the next level's open nodes, from the smaller child of each split."""
    # Only counted rows are marked; naming both lets the others be left out before they are moved.
    small = moved.where("_counted AND _smaller").withColumn("_key", F.expr("_node div 10"))
    own = _cell_counts(small, features, "_key").selectExpr(
        "_key", *CELL, "n_at AS n_own", "n_pos_at AS n_pos_own", "0L AS n_all", "0L AS n_pos_all"
    )
    parents = counts.selectExpr(
        f"{_KEY} AS _key", *CELL, "0L AS n_own", "0L AS n_pos_own", "n_at AS n_all", "n_pos_at AS n_pos_all"
    )
    both = own.unionByName(parents).groupBy("_key", *CELL).agg(*[F.sum(c).alias(c) for c in ("n_own", "n_pos_own", "n_all", "n_pos_all")])
    split = tests.where(_HAS_OPEN_CHILD).selectExpr(f"{_KEY} AS _key", "_tree", "_node", "n", "n_pos", "n_true", "n_pos_true")
    own, rest = "n_own AS n_at, n_pos_own AS n_pos_at", "n_all - n_own AS n_at, n_pos_all - n_pos_own AS n_pos_at"
    true, false = "n_true AS n, n_pos_true AS n_pos", "n - n_true AS n, n_pos - n_pos_true AS n_pos"
    children = (
        f"inline(if({_TRUE_IS_SMALLER}, "
        f"array(struct(_node || 'T' AS _node, {true}, {own}), struct(_node || 'F' AS _node, {false}, {rest})), "
        f"array(struct(_node || 'T' AS _node, {true}, {rest}), struct(_node || 'F' AS _node, {false}, {own}))))"
    )
    return (
        both.join(split, "_key")
        .selectExpr("_tree", *CELL, children)
        .where("n_at > 0 AND n_pos > 0 AND n_pos < n")
        .select("_tree", "_node", "n", "n_pos", *CELL, "n_at", "n_pos_at")
    )


#: Rows name their node by a number, which is far cheaper to join, group and write than its
#: path. A split node has a key, a hash of its tree and path; its children's numbers are that
#: key with one more digit, 1 for true and 2 for false. A root's number is its tree's. Among a
#: million nodes, two would get one key with a chance below one in a million.
_KEYS = 900_000_000_000_000_000
_KEY = f"pmod(xxhash64(_tree, _node), {_KEYS}L)"
_NUMBER = (
    "if(length(_node) = 1, bigint(_tree), "
    f"10 * pmod(xxhash64(_tree, substring(_node, 1, length(_node) - 1)), {_KEYS}L) + if(endswith(_node, 'T'), 1, 2))"
)

_TRUE_IS_SMALLER = "2 * n_true <= n"
_TRUE_IS_OPEN = "n_pos_true > 0 AND n_pos_true < n_true"
_FALSE_IS_OPEN = "n_pos_true < n_pos AND n_pos - n_pos_true < n - n_true"
_HAS_OPEN_CHILD = f"({_TRUE_IS_OPEN}) OR ({_FALSE_IS_OPEN})"


def _best_tests(counts: DataFrame, features: _Features) -> DataFrame:
    """The best valid test of every counted node that has one."""
    columns = ["_tree", "_node", "n", "n_pos", "_at + 1 AS position", "code", "threshold", "n_true", "n_pos_true"]
    traits = counts.where("threshold IS NULL").withColumnsRenamed({"n_at": "n_true", "n_pos_at": "n_pos_true"})
    tests = traits.selectExpr(*columns)
    if features.measurements:
        measured = counts.where("threshold IS NOT NULL")
        numeric = running_from_top(measured, ["_tree", "_node", "_at"], "threshold", features.bounds)
        tests = tests.unionByName(numeric.selectExpr(*columns))
    rounded = f"round(gain, {GAIN_DECIMALS})"
    return (
        tests.where("n_true < n")
        .select("*", features.gain)
        .groupBy("_tree", "_node")
        .agg(
            F.expr(
                f"min(struct(-{rounded} AS _rank, position, code, threshold, gain, n, n_pos, n_true, n_pos_true)) AS b"
            )
        )
        # Asked of the best tests only: a filter on all of them would work out each gain anew, and far slower.
        .where("b._rank < 0")
        .selectExpr("_tree", "_node", "b.*")
        .drop("_rank")
    )


def _move(rows: DataFrame, tests: DataFrame, n_traits: int) -> DataFrame:
    """Rows one level further down; those in nodes without a test stay, closed.

    ``_smaller`` marks the rows to count for the next level.
    """
    passes = (
        "coalesce(substring(_traits, (position - 1) * length(code) + 1, length(code)) = code, "
        f"get(_meas, position - 1 - {n_traits}) >= threshold, false)"
    )
    kept = [quote(c) for c in rows.columns if c not in ("_node", "_open", "_smaller")]
    steps = tests.selectExpr(
        f"{_NUMBER} AS _tested",
        f"{_KEY} AS _key",
        "position",
        "code",
        "threshold",
        f"int({_TRUE_IS_OPEN}) AS _true_open",
        f"int({_FALSE_IS_OPEN}) AS _false_open",
        f"if({_HAS_OPEN_CHILD}, {_TRUE_IS_SMALLER}, NULL) AS _small_side",
    )
    return (
        rows.join(steps, F.expr("_node = _tested"), "left")
        .selectExpr("*", f"CASE WHEN _tested IS NOT NULL THEN {passes} END AS _passes")
        .selectExpr(
            *kept,
            "if(_passes IS NULL, _node, 10 * _key + if(_passes, 1, 2)) AS _node",
            "coalesce(_counted AND _passes = _small_side, false) AS _smaller",
            "CASE WHEN _passes THEN _true_open WHEN NOT _passes THEN _false_open ELSE 0 END AS _open",
        )
    )


def _node_table(roots: DataFrame, tests: DataFrame, trees: Sequence[TreeSpec], features: _Features) -> DataFrame:
    """All nodes: the roots and both children of every test."""
    names = F.array(*[F.lit(c) for c in [*features.traits, *features.measurements]])
    coded = [(f"{at + 1} {code}", value) for (at, value), code in features.values.items()]
    value_of = map_literal(coded, "string", "string")
    tests = tests.select(
        "*",
        F.try_element_at(value_of, F.concat_ws(" ", "position", "code")).alias("value"),
        F.get(names, F.col("position") - 1).alias("feature"),
        F.when(F.col("position") > len(features.traits), ">=").otherwise("==").alias("op"),
    )
    children = tests.selectExpr(
        "_tree",
        "inline(array("
        "struct(_node || 'T' AS _node, n_true AS n, n_pos_true AS n_pos), "
        "struct(_node || 'F' AS _node, n - n_true AS n, n_pos - n_pos_true AS n_pos)))",
    )
    split = tests.select("_tree", "_node", "feature", "op", "value", "threshold", "gain")
    is_leaf = F.col("feature").isNull()
    found = {
        "node_id": F.col("_node"),
        "depth": F.length("_node") - 1,
        "is_leaf": is_leaf,
        "prediction": F.when(is_leaf, majority(F.col("n"), F.col("n_pos"))),
    }
    return (
        roots.drop("_left_out")
        .unionByName(children)
        .join(split, ["_tree", "_node"], "left")
        .select(_name_of(trees), *[found[c].alias(c) if c in found else c for c in [*NODE_COLUMNS, "op", "threshold"]])
    )


def _name_of(trees: Sequence[TreeSpec]) -> Column:
    return F.get(F.array(*[F.lit(t.name) for t in trees]), F.col("_tree")).alias("tree")


#: What the rows of a written level keep beside their node, in one number: writing it costs
#: far less than a column for each.
_STATE = "coalesce(_label, 0) + 2 * int(_counted) + 4 * int(_smaller) + 8 * _open AS _state"
_FROM_STATE = {
    "_label": "_state & 1",
    "_counted": "(_state & 2) > 0",
    "_smaller": "(_state & 4) > 0",
    "_open": "shiftright(_state, 3)",
}


def _unpacked(stored: DataFrame) -> DataFrame:
    """The rows of a written level as ``_move`` takes them."""
    return stored.selectExpr(
        *[quote(c) for c in stored.columns if c != "_state"],
        *([] if "_meas" in stored.columns else ["CAST(NULL AS array<double>) AS _meas"]),
        *[f"{value} AS {name}" for name, value in _FROM_STATE.items()],
    )


def _tasks(n_rows: int) -> int:
    return 1 + n_rows // ROWS_PER_TASK


def code_rows(
    rows: DataFrame,
    folder: str,
    traits: Sequence[str],
    measurements: Sequence[str] = (),
    keep: Sequence[str] = (),
    counted: str = "true",
    group: str = "CAST(NULL AS STRING)",
) -> tuple[DataFrame, dict[tuple[int, str], str]]:
    """``rows`` as trees grow on them, stored in ``folder``, and the codes of their trait
    values. Takes the arguments of ``grow_trees``."""
    records = Records(rows.sparkSession, folder)
    known = records.table("values", lambda: _known_values(rows.where(counted).select(trait_array(traits).alias("_traits"))))
    values = _codes([tuple(r) for r in known.collect()])
    arrays = rows.select(
        *keep,
        _coded(traits, values).alias("_traits"),
        (measurement_array(measurements) if measurements else F.lit(None).cast("array<double>")).alias("_meas"),
        F.col("label").cast("int").alias("_label"),
        F.expr(f"coalesce({counted}, false)").alias("_counted"),
        F.expr(group).alias("_group"),
    )
    return records.table("start", lambda: arrays), values


def grow_trees(
    rows: DataFrame,
    folder: str,
    trees: Sequence[TreeSpec],
    traits: Sequence[str],
    measurements: Sequence[str] = (),
    keep: Sequence[str] = (),
    counted: str = "true",
    group: str = "CAST(NULL AS STRING)",
    max_depth: int | None = None,
    coded: tuple[DataFrame, dict[tuple[int, str], str]] | None = None,
) -> FittedTree:
    """Grow ``trees`` together on the rows meeting ``counted`` (SQL) and classify all rows.

    ``rows`` hold ``label``, the trait and the measurement columns, and ``keep``, which
    goes to the predictions. Each tree learns from all counted rows but those whose
    ``group`` (SQL, a string) it leaves out; in its predictions the rows that it did not
    learn from are ``unseen``. ``folder`` must be reachable by every executor; levels it
    already holds are not grown again. Without rows to count a tree is a single leaf of
    class 0. A null trait or measurement fails its tests. ``coded`` is what ``code_rows``
    returns for the same arguments, when several calls share it.
    """
    spark = rows.sparkSession
    records = Records(spark, folder)
    start, values = coded or code_rows(rows, folder, traits, measurements, keep, counted, group)

    # Sizes of all counted rows and of each group that a tree leaves out.
    left_out = sorted({t.left_out for t in trees if t.left_out is not None})
    named = F.when(F.col("_group").isin(left_out), F.col("_group"))
    sizes = start.where("_counted").groupBy(named.alias("_group")).agg(F.count("*"), F.sum("_label")).collect()
    n, n_pos = sum(r[1] for r in sizes), sum(r[2] for r in sizes)
    own = {r[0]: (r[1], r[2]) for r in sizes if r[0] is not None}
    of_roots = [(i, "r", t.left_out, *[x - y for x, y in zip((n, n_pos), own.get(t.left_out, (0, 0)))]) for i, t in enumerate(trees)]
    roots = spark.createDataFrame(of_roots, "_tree int, _node string, _left_out string, n long, n_pos long")
    bounds = range_bounds(start.where("_counted"), "_meas", len(measurements)) if measurements else []
    features = _Features.of(traits, measurements, trees, values, bounds)
    types = {"_node": "long", "_left_out": "string", "_open": "int"}
    root_states = [(i, g, int(0 < pos < size)) for i, _, g, size, pos in of_roots]
    at_root = F.inline(F.array(*[F.struct(*[F.lit(v).cast(t).alias(c) for v, (c, t) in zip(r, types.items())]) for r in root_states]))
    moving = start.select("*", at_root).selectExpr(
        *[quote(c) for c in keep], "_traits", "_meas", "_label", "_node",
        "_counted AND NOT (_left_out IS NOT NULL AND _group <=> _left_out) AS _counted",
        "_open",
    )
    packed = [*[quote(c) for c in keep], "_traits", *(["_meas"] if measurements else []), "_node", _STATE]
    level, written, n_moving = 0, [], n * len(trees)
    counts = records.table("counts=00000", lambda: _root_counts(start, roots, len(trees), features))
    tests = None
    while max_depth is None or level < max_depth:
        tests = records.table(f"tests={level:05d}", lambda: _best_tests(counts, features))
        still_open = tests.agg(F.expr(f"sum(if({_TRUE_IS_OPEN}, n_true, 0) + if({_FALSE_IS_OPEN}, n - n_true, 0))")).first()[0]
        # Deep levels have few rows: fewer tasks read them and write fewer files.
        moved = _move(moving, tests, len(traits)).coalesce(_tasks(n_moving))
        level += 1
        is_written = level % LEVELS_A_WRITE == 0 or not still_open
        if is_written:
            written.append(f"rows={level:05d}")
            stored = records.table(written[-1], lambda: moved.selectExpr(*packed))
            moved = _unpacked(stored)
        moving = moved.where("_open = 1") if is_written else moved
        if not still_open:
            break
        counts = records.table(f"counts={level:05d}", lambda: _child_counts(moved, counts, tests, features))
        n_moving = still_open

    used = _best_tests(counts, features).limit(0) if tests is None else records.together([f"tests={i:05d}" for i in range(level)], tests)
    nodes = records.table("nodes", lambda: _node_table(roots, used, trees, features))
    columns = [*keep, "_node", "_counted"]
    reached = moving.select(*columns)
    if written:
        reached = reached.unionByName(_unpacked(records.together(written, stored)).where("_open = 0").select(*columns))
    names = F.array(*[F.lit(t.name) for t in trees])
    leaves = nodes.where("is_leaf").select(
        "tree", F.col("node_id").alias("_node"), "prediction", (F.array_position(names, F.col("tree")) - 1).cast("int").alias("_tree")
    )
    leaves = leaves.selectExpr("tree", "_node AS leaf_id", "prediction", f"{_NUMBER} AS _node")
    predictions = records.table(
        "predictions",
        lambda: reached.join(leaves, "_node").select("tree", *keep, "leaf_id", "prediction", (~F.col("_counted")).alias("unseen")),
    )
    return FittedTree(nodes, predictions)


def grow_tree(
    rows: DataFrame,
    folder: str,
    traits: Sequence[str],
    measurements: Sequence[str] = (),
    impurity: Impurity = entropy,
    keep: Sequence[str] = (),
    counted: str = "true",
    max_depth: int | None = None,
    coded: tuple[DataFrame, dict[tuple[int, str], str]] | None = None,
) -> FittedTree:
    """``grow_trees`` for a single tree, which then needs no name."""
    fitted = grow_trees(rows, folder, [TreeSpec("tree", impurity)], traits, measurements, keep, counted, max_depth=max_depth, coded=coded)
    return FittedTree(fitted.nodes.drop("tree"), fitted.predictions.drop("tree", "unseen"))


def classify(
    nodes: DataFrame,
    rows: DataFrame,
    folder: str,
    traits: Sequence[str],
    keep: Sequence[str],
    levels_at_once: int = 8,
) -> DataFrame:
    """``keep`` columns, ``leaf_id`` and ``prediction`` of rows under a saved
    tree of trait tests, whatever its size.

    Every level is a join with that level's tests. After ``levels_at_once``
    levels the rows are written to ``folder``, so plans stay short and a lost
    executor repeats few levels.
    """
    records = Records(rows.sparkSession, folder)
    names = F.array(*[F.lit(t) for t in traits])
    tests = nodes.where("NOT is_leaf").select(
        F.col("node_id").alias("_tested"), "depth", F.array_position(names, F.col("feature")).alias("_at"), "value"
    )
    moving = rows.select(*keep, trait_array(traits).alias("_traits"), F.lit("r").alias("_node"))
    deepest = nodes.agg(F.max("depth")).first()[0]
    passes = "coalesce(get(_traits, int(_at) - 1) = value, false)"
    step = f"CASE WHEN _tested IS NULL THEN _node WHEN {passes} THEN _node || 'T' ELSE _node || 'F' END AS _node"
    for first in range(0, deepest, levels_at_once):
        for depth in range(first, min(first + levels_at_once, deepest)):
            level = tests.where(F.col("depth") == depth).drop("depth")
            moving = moving.join(level, F.expr("_node = _tested"), "left").selectExpr(
                *[quote(c) for c in keep], "_traits", step
            )
        moving = records.table(f"routed={first:05d}", lambda: moving)
    leaves = nodes.where("is_leaf").select(F.col("node_id").alias("_node"), "prediction")
    return moving.join(leaves, "_node").select(*keep, F.col("_node").alias("leaf_id"), "prediction")


# -- rules and listings ------------------------------------------------------


def _fmt_threshold(c: Column) -> Column:
    return c.cast("string")


def path_rules(nodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, leaf_id, rule)`` for every leaf of a node table.

    The rule joins the conditions met on the path from the root with
    ``' AND '``: ``feature == 'v'`` / ``feature != 'v'`` for trait tests and
    ``feature >= t`` / ``feature < t`` for measurement tests, on the true and
    false step respectively. A root leaf has the empty rule. Built by joining
    every leaf's path prefixes to the node table, so it runs on the cluster
    for any number of trees.
    """
    keys = list(keys)
    op = F.col("op") if "op" in nodes.columns else F.lit(None).cast("string")
    threshold = F.col("threshold") if "threshold" in nodes.columns else F.lit(None).cast("double")
    tests = nodes.where(~F.col("is_leaf")).select(
        *keys,
        F.col("node_id").alias("_anc"),
        "feature",
        F.coalesce(op, F.lit("==")).alias("_op"),
        "value",
        threshold.alias("_thr"),
    )
    leaves = nodes.where(F.col("is_leaf")).select(*keys, F.col("node_id").alias("leaf_id"), "depth")
    steps = leaves.where(F.col("depth") > 0).select(
        *keys, "leaf_id", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("_k")
    ).select(
        *keys,
        "leaf_id",
        "_k",
        F.substring(F.col("leaf_id"), 1, F.col("_k")).alias("_anc"),
        F.substring(F.col("leaf_id"), F.col("_k") + 1, 1).alias("_step"),
    )
    is_true = F.col("_step") == "T"
    cond = (
        F.when(
            F.col("_op") == ">=",
            F.concat(
                F.col("feature"),
                F.when(is_true, F.lit(" >= ")).otherwise(F.lit(" < ")),
                _fmt_threshold(F.col("_thr")),
            ),
        ).otherwise(
            F.concat(
                F.col("feature"),
                F.when(is_true, F.lit(" == '")).otherwise(F.lit(" != '")),
                F.col("value"),
                F.lit("'"),
            )
        )
    )
    conds = steps.join(tests, [*keys, "_anc"]).select(*keys, "leaf_id", "_k", cond.alias("_cond"))
    rules = conds.groupBy(*keys, "leaf_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_k", "_cond"))), lambda s: s["_cond"]),
            " AND ",
        ).alias("rule")
    )
    return leaves.join(rules, [*keys, "leaf_id"], "left").select(
        *keys, "leaf_id", F.coalesce(F.col("rule"), F.lit("")).alias("rule")
    )


def rule_listing(nodes: DataFrame, criterion: str, ranges: int | None = None) -> DataFrame:
    """The tree as indented text lines ``(line_no, line)``, pre-order with
    the true branch first.

    Every line gets a sort key built from its node path (``T`` -> 2,
    ``F`` -> 4) and a slot digit: 0 for the node's own line, 1 for ``Si:``,
    3 for ``No:``. Sorting the keys gives the pre-order listing; ``ranges`` tasks
    number it (by default as many as shuffles have partitions).
    """
    indent = F.repeat(F.lit("   "), F.col("depth"))
    path = F.translate(F.col("node_id"), "TF", "24")
    threshold = F.col("threshold") if "threshold" in nodes.columns else F.lit(None).cast("double")
    own = F.when(
        F.col("is_leaf"),
        F.concat(
            indent,
            F.lit(LISTING_LEAF),
            F.when(F.col("prediction") == 1, F.lit(CLASS_NAMES[1])).otherwise(F.lit(CLASS_NAMES[0])),
        ),
    ).when(F.col("value").isNull(), F.concat(indent, F.col("feature"), F.lit(" >= "), _fmt_threshold(threshold), F.lit(" ?")))
    own = own.otherwise(F.concat(indent, F.col("feature"), F.lit(" == '"), F.col("value"), F.lit("' ?")))
    lines = nodes.select(
        F.inline(
            F.array(
                F.struct(F.concat(path, F.lit("0")).alias("key"), own.alias("line"), F.lit(True).alias("keep")),
                F.struct(
                    F.concat(path, F.lit("1")).alias("key"),
                    F.concat(indent, F.lit(LISTING_YES)).alias("line"),
                    (~F.col("is_leaf")).alias("keep"),
                ),
                F.struct(
                    F.concat(path, F.lit("3")).alias("key"),
                    F.concat(indent, F.lit(LISTING_NO)).alias("line"),
                    (~F.col("is_leaf")).alias("keep"),
                ),
            )
        )
    ).where("keep")
    header = nodes.sparkSession.createDataFrame(
        [("!0", LISTING_TITLE.format(criterion=criterion)), ("!1", LISTING_RULE)], "key string, line string"
    )
    listing = number_in_order(header.unionByName(lines.select("key", "line")), ["key"], "place", ranges)
    return listing.select((F.col("place") + 1).cast("int").alias("line_no"), "line")


def leaf_coverage(
    predictions: DataFrame, rules: DataFrame, nodes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Rule rows with the train/test rows reaching each leaf."""
    keys = list(keys)
    counts = predictions.groupBy(*keys, "leaf_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if((F.col("split") == "test") & (F.col("label") == F.col("prediction"))).alias(
            "n_test_correct"
        ),
    )
    leaf_info = nodes.where("is_leaf").select(*keys, F.col("node_id").alias("leaf_id"), "prediction")
    return (
        rules.join(leaf_info, [*keys, "leaf_id"])
        .join(counts, [*keys, "leaf_id"], "left")
        .select(
            *keys,
            "leaf_id",
            "rule",
            "prediction",
            class_name(F.col("prediction")).alias("class_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test", "n_test_correct")],
        )
    )


def depth_profile(nodes: DataFrame) -> DataFrame:
    """Nodes, leaves, internal nodes, rows at leaves and impure leaves per depth."""
    leaf = F.col("is_leaf")
    return nodes.groupBy("depth").agg(
        F.count("*").alias("n_nodes"),
        F.count_if(leaf).alias("n_leaves"),
        F.count_if(~leaf).alias("n_internal"),
        F.coalesce(F.sum(F.when(leaf, F.col("n"))), F.lit(0)).cast("long").alias("rows_at_leaves"),
        F.count_if(leaf & (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n"))).alias("impure_leaves"),
    )
