"""Fitted and chosen models shared by the training and evaluation jobs.

Models are small driver-side objects (node lists, weight vectors), so a
session remembers the ones it has fitted for a given input folder: the jobs
that compare or explain the chosen models then do not refit them.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.impurity import CRITERIA, Impurity
from tabclass.operators.encode import collect_vocabulary, indices_column, onehot_vocabulary
from tabclass.operators.logistic import DescentRun, LinearModel, gradient_descent, pack_rows
from tabclass.operators.split import stratified_split
from tabclass.operators.tree import FittedTree, code_rows, grow_tree
from tabclass.plans.inputs import labelled, split_labelled
from tabclass.plans.memo import in_parallel, remember, session_key
from tabclass.schema import MEASUREMENTS, TRAITS
from tabclass.session import run_folder
from tabclass.sources.sinks import write_table

# The logistic grid: learning rates (outer loop) by iteration counts.
GRID_LRS = (0.01, 0.1, 0.5)
GRID_ITS = (50, 100)


def split_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The labelled-and-split table of ``table_dir``."""
    return split_labelled(spark, table_dir)


KEPT = ["specimen_id", "split", "label"]


def stored_labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """The labelled table as all fits of a session read it: joined once, then stored."""

    def build() -> DataFrame:
        rows = labelled(spark, table_dir, whole=True).select("specimen_id", "label", *TRAITS, *MEASUREMENTS)
        folder = posixpath.join(run_folder(spark, "labelled_rows", table_dir), "rows")
        return spark.read.parquet(write_table(rows, folder))

    return remember(session_key(spark, table_dir, "stored_labelled"), build)


def stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """``stored_labelled`` with its split, which each reader takes from the row's id: no second copy."""

    def build() -> DataFrame:
        return stratified_split(stored_labelled(spark, table_dir)).select(*KEPT, *TRAITS, *MEASUREMENTS)

    return remember(session_key(spark, table_dir, "stored_rows"), build)


LEARNED = "split = 'train'"


def coded_rows(spark: SparkSession, table_dir: str, measurements=()):
    """``stored_rows`` as trees grow on them, stored once for all trees of a session."""

    def build():
        folder = run_folder(spark, "coded_rows", table_dir)
        return code_rows(stored_rows(spark, table_dir), folder, TRAITS, measurements, KEPT, LEARNED)

    return remember(session_key(spark, table_dir, "coded_rows", *measurements), build)


def grow_on(
    spark: SparkSession, table_dir: str, folder: str, impurity: Impurity, measurements=(), coded=None
) -> FittedTree:
    """The unpruned tree of the training rows, with every labelled row classified.

    ``coded`` are the ``coded_rows``, unless ``folder`` shall hold its own to resume from."""
    rows = stored_rows(spark, table_dir)
    return grow_tree(rows, folder, TRAITS, measurements, impurity, keep=KEPT, counted=LEARNED, coded=coded)


def fitted_tree(
    spark: SparkSession, table_dir: str, criterion: str = "entropy", with_measurements: bool = False
) -> FittedTree:
    """The tree of ``grow_on`` for a named criterion, fitted once per session."""

    def build() -> FittedTree:
        folder = run_folder(spark, "tree", table_dir)
        measurements = MEASUREMENTS if with_measurements else ()
        coded = coded_rows(spark, table_dir, measurements)
        return grow_on(spark, table_dir, folder, CRITERIA[criterion], measurements, coded)

    return remember(session_key(spark, table_dir, "tree", criterion, with_measurements), build)


@dataclass
class TreeChoice:
    criterion: str
    tree: FittedTree
    scores: list[tuple[str, float, int, int]]  # criterion, val accuracy, leaves, max depth


def chosen_tree(spark: SparkSession, table_dir: str) -> TreeChoice:
    """Entropy and Gini trees scored on validation; entropy wins ties."""

    def build() -> TreeChoice:
        names = list(CRITERIA)
        trees = dict(zip(names, in_parallel(*[lambda c=c: fitted_tree(spark, table_dir, c) for c in names])))
        scores = []
        for name, tree in trees.items():
            hit = (F.col("prediction") == F.col("label")).cast("double")
            accuracy = tree.predictions.where("split = 'val'").agg(F.avg(hit)).first()[0]
            leaves, depth = tree.nodes.where("is_leaf").agg(F.count("*"), F.max("depth")).first()
            scores.append((name, float(accuracy or 0.0), leaves, depth))
        best = max(scores, key=lambda s: (s[1], s[0] == "entropy"))
        return TreeChoice(best[0], trees[best[0]], scores)

    return remember(session_key(spark, table_dir, "chosen_tree"), build)


@dataclass
class Encoded:
    vocab: list[tuple[int, str, str, str]]
    rows: DataFrame  # specimen_id, split, label, indices
    base: DataFrame  # packed train + val rows, stored

    @property
    def width(self) -> int:
        return len(self.vocab)

    @property
    def names(self) -> list[str]:
        return [v[3] for v in self.vocab]


def packed(spark: SparkSession, table_dir: str, rows: DataFrame, part: str = "split") -> DataFrame:
    """The blocks of ``pack_rows``, written once for all passes."""
    folder = posixpath.join(run_folder(spark, "packed_rows", table_dir), "blocks")
    return spark.read.parquet(write_table(pack_rows(rows, part), folder))


def encoded(spark: SparkSession, table_dir: str) -> Encoded:
    """One-hot rows of every labelled specimen against the training
    vocabulary, plus the packed training and validation rows for descent."""

    def build() -> Encoded:
        df = stored_rows(spark, table_dir)
        vocab = collect_vocabulary(onehot_vocabulary(df.where(F.col("split") == "train")))
        rows = df.select("specimen_id", "split", "label", indices_column(vocab).alias("indices"))
        base = packed(spark, table_dir, rows.where(F.col("split").isin("train", "val")))
        return Encoded(vocab, rows, base)

    return remember(session_key(spark, table_dir, "encoded"), build)


def logit_grid(spark: SparkSession, table_dir: str) -> list[DescentRun]:
    """Gradient descent for every grid learning rate, run together for
    ``max(GRID_ITS) + 1`` steps with snapshots after ``its + 1`` steps and a
    per-step trace."""

    def build() -> list[DescentRun]:
        enc = encoded(spark, table_dir)
        steps = max(GRID_ITS) + 1
        return gradient_descent(
            enc.base, enc.width, GRID_LRS, steps, snapshot_at=[i + 1 for i in GRID_ITS], trace=True
        )

    return remember(session_key(spark, table_dir, "logit_grid"), build)


def logit_model(spark: SparkSession, table_dir: str, lr: float = 0.1, max_its: int = 100) -> LinearModel:
    """Weights after ``max_its + 1`` full-batch steps at rate ``lr``."""
    if lr in GRID_LRS and max_its in GRID_ITS:
        run = next(r for r in logit_grid(spark, table_dir) if r.lr == lr)
        return run.snapshots[max_its + 1]

    def build() -> LinearModel:
        enc = encoded(spark, table_dir)
        (run,) = gradient_descent(enc.base, enc.width, [lr], max_its + 1)
        return run.model

    return remember(session_key(spark, table_dir, "logit", lr, max_its), build)


@dataclass
class LogitChoice:
    lr: float
    max_its: int
    model: LinearModel
    grid: list[tuple[int, float, int, float]]  # grid_pos, lr, max_its, val accuracy


def chosen_logit(spark: SparkSession, table_dir: str) -> LogitChoice:
    """The grid candidate with the best validation accuracy, first wins ties."""

    def build() -> LogitChoice:
        runs = {r.lr: r for r in logit_grid(spark, table_dir)}
        grid = []
        pos = 0
        for lr in GRID_LRS:
            by_step = {m.step: m for m in runs[lr].trace}
            for its in GRID_ITS:
                pos += 1
                grid.append((pos, lr, its, by_step[its + 1].val_accuracy))
        best = max(grid, key=lambda g: (g[3], -g[0]))
        return LogitChoice(best[1], best[2], runs[best[1]].snapshots[best[2] + 1], grid)

    return remember(session_key(spark, table_dir, "chosen_logit"), build)
