"""Unregularised logistic regression over one-hot rows.

Two solvers share the model ``p = 1 / (1 + exp(-(w . x + b)))``:

* full-batch gradient descent from zero weights, ``max_its + 1`` steps of
  ``w <- w - lr * mean((p - y) x)``, ``b <- b - lr * mean(p - y)``;
* L-BFGS from MLlib, for a converged fit.

Gradient descent is iterative, so its rows are packed once: blocks of some
thousand encoded rows become one row each, codes that stand for several columns
beside the labels, written to the shared folder. One step is one job. The weights
(model-sized) go to every task, which scores whole blocks and returns one
partial sum per column, however many rows it holds. Any number of models advance
in the same job: several learning rates, or models that each leave out one part
of the rows, so a grid or a cross-validation costs the passes of one fit.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.literals import array_literal
from tabclass.functions.ratios import sigmoid
from tabclass.operators.prepare import spread

# The functions of a pass travel with the job, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinearModel:
    """Weights by one-hot column number plus the intercept."""

    weights: list[float]
    bias: float = 0.0

    def score(self, indices: Column) -> Column:
        """``z = b + sum of the weights at the row's indices``."""
        w = array_literal(self.weights, "double")
        total = F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + F.element_at(w, i + 1))
        return F.lit(float(self.bias)) + total


@dataclass
class StepMetrics:
    """Training log-loss and validation accuracy of one model state."""

    step: int
    train_log_loss: float
    val_accuracy: float


@dataclass
class DescentRun:
    """A model on its way: what it learns from and is measured on, by the name of a part."""

    lr: float
    model: LinearModel
    left_out: str | None = None
    learns_from: Callable[[str], bool] = lambda part: part == "train"
    measured_on: Callable[[str], bool] = lambda part: part == "val"
    snapshots: dict[int, LinearModel] = field(default_factory=dict)
    trace: list[StepMetrics] = field(default_factory=list)


def collapse(encoded: DataFrame) -> DataFrame:
    """Identical ``(indices, label, split)`` rows as one row with weight ``_w``,
    spread over at least the cluster's default parallelism so that every
    pass runs in parallel."""
    collapsed = encoded.groupBy("indices", "label", "split").agg(F.count("*").cast("double").alias("_w"))
    return spread(collapsed)


#: Neighbouring places of a block share a code while their values have at most so many combinations.
COMBINATIONS = 1024


def _joint_codes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, places)`` of a matrix of column numbers.

    ``places`` has a row for each of the matrix's columns: the code that it is part of, its
    smallest number and how many numbers it spans. ``codes`` has a row for each code.
    """
    places, codes, combined = [], [], 1
    for numbers in matrix.T:
        first = int(numbers.min(initial=numbers[0]))
        size = int(numbers.max(initial=first)) - first + 1
        own = numbers.astype("i8") - first
        if codes and combined * size <= COMBINATIONS:
            codes[-1], combined = codes[-1] * size + own, combined * size
        else:
            codes.append(own)
            combined = size
        places.append((len(codes) - 1, first, size))
    largest = max(c.max() for c in codes)
    return np.array(codes, "<u2" if largest < 1 << 16 else "<u4"), np.array(places, "<i4")


def pack_rows(encoded: DataFrame, part: str = "split") -> DataFrame:
    """``part, n, codes, places, labels``: the rows in blocks that hold one ``part`` each.

    A row's column numbers are in order, so each place in it spans few numbers. Several
    places together make one code, as ``_joint_codes`` describes, and steps look up and sum
    one value for all of them. A row with fewer columns than others is filled up with the
    number -1. ``labels`` has a byte for each row.
    """
    names = ["part", "n", "codes", "places", "labels"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            lengths = np.array(rows["indices"].value_lengths())
            values = rows["indices"].flatten().to_numpy()
            matrix = np.full((len(lengths), max(1, lengths.max(initial=0))), -1, "<i4")
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
            parts, labels = np.array(rows["part"].to_pylist(), "O"), rows["label"].to_numpy().astype("u1")
            for name in set(parts):
                own = parts == name
                codes, places = _joint_codes(matrix[own])
                cells = [[name], [int(own.sum())], [codes.tobytes()], [places.tobytes()], [labels[own].tobytes()]]
                types = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, types, strict=True)], names)

    rows = encoded.select(F.col(part).cast("string").alias("part"), F.col("label").cast("int").alias("label"), "indices")
    return spread(rows).mapInArrow(pack, "part string, n long, codes binary, places binary, labels binary")


class _Block:
    """The rows of one packed block. The number -1, of no column, stands for the last weight, which is 0."""

    def __init__(self, n: int, codes: bytes, places: bytes, labels: bytes) -> None:
        self.n = n
        self.labels = np.frombuffer(labels, "u1")
        found = np.frombuffer(places, "<i4").reshape(-1, 3)
        n_codes = int(found[-1, 0]) + 1
        self.columns = [[np.arange(first, first + size) for at, first, size in found if at == code] for code in range(n_codes)]
        stored = np.frombuffer(codes, f"<u{len(codes) // (n * n_codes)}")
        self.codes = stored.reshape(n_codes, n).astype("i8")

    def score(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """``z`` of every row."""
        z = np.full(self.n, bias)
        for codes, columns in zip(self.codes, self.columns, strict=True):
            z += reduce(np.add.outer, [weights[c] for c in columns]).ravel().take(codes)
        return z

    def add_sums(self, values: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total``, by column, the ``values`` of the rows that have the column."""
        for codes, columns in zip(self.codes, self.columns, strict=True):
            shape = [len(c) for c in columns]
            sums = np.bincount(codes, values, np.prod(shape)).reshape(shape)
            for axis, own in enumerate(columns):
                total[own] += sums.sum(tuple(a for a in range(len(shape)) if a != axis))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for rows in batches:
        for part, *packed in zip(*[rows[c].to_pylist() for c in ("part", "n", "codes", "places", "labels")], strict=True):
            yield part, _Block(*packed)


def _pass(
    base: DataFrame, runs: Sequence[DescentRun], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """One job: for every model the sums of its gradient (the intercept last), and its
    training rows, summed log-loss, held-out rows and hits among them."""
    weights = np.array([[*r.model.weights, 0.0] for r in runs])
    biases = np.array([r.model.bias for r in runs])
    learned, held = [r.learns_from for r in runs], [r.measured_on for r in runs]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), width + 6))
        for part, block in _blocks(batches):
            y = block.labels.astype("f8")
            for k, own in enumerate(total):
                learns, measured = learned[k](part), held[k](part)
                if not (learns or measured):
                    continue
                z = block.score(weights[k], biases[k])
                if learns:
                    # e is at most 1, so neither the probability nor the loss overflows.
                    e = np.exp(-np.abs(z))
                    rest = np.where(z < 0, e, 1) / (1 + e) - y
                    block.add_sums(rest, own[: width + 1])
                    # -y ln p - (1 - y) ln(1 - p), in a form that never takes log(0).
                    loss = np.log1p(e) + np.maximum(z, 0) - y * z
                    own[width + 1 : width + 4] += rest.sum(), block.n, loss.sum()
                if measured:
                    own[width + 4 :] += block.n, ((z > 0) == y).sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total.ravel()[found])], ["place", "value"])

    parts = base.mapInArrow(sums, "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((len(weights), width + 6))
    for r in found:
        total.flat[r["place"]] = r["value"]
    return np.delete(total[:, : width + 2], width, 1), total[:, width + 2 :]


StepCallback = Callable[[int, list[DescentRun]], None]


def gradient_descent(
    base: DataFrame,
    width: int,
    lrs: Sequence[float],
    steps: int,
    snapshot_at: Sequence[int] = (),
    trace: bool = False,
    start: tuple[int, list[LinearModel]] | None = None,
    on_step: StepCallback | None = None,
    left_out: Sequence[str] | None = None,
) -> list[DescentRun]:
    """Run ``steps`` full-batch steps for every learning rate at once.

    ``base`` is the table of ``pack_rows``, stored. The models learn from the part
    'train'; with ``left_out``, there is one model for each learning rate and part
    named there, which learns from all other parts.
    ``snapshot_at`` keeps the weights after the listed step counts. With
    ``trace``, each run records the training log-loss and validation
    accuracy after every step (one extra pass at the end). ``start`` resumes
    from ``(steps_done, models)``; ``on_step(steps_done, runs)`` runs after
    each completed step. A model without training rows stays at zero.
    """
    if left_out is None:
        runs = [DescentRun(lr, LinearModel([0.0] * width)) for lr in lrs]
    else:
        runs = [
            DescentRun(lr, LinearModel([0.0] * width), part, lambda p, part=part: p != part, lambda p: False)
            for part in left_out
            for lr in lrs
        ]
    done = 0
    if start is not None:
        done, models = start
        for run, model in zip(runs, models):
            run.model = model
    while done < steps or (trace and done > 0):
        # The pass that computes step s + 1 also measures the state after s.
        gradients, measures = _pass(base, runs, width)
        for run, (n_train, loss, n_val, hits) in zip(runs, measures):
            if trace and done > 0:
                run.trace.append(StepMetrics(done, float(loss / n_train) if n_train else 0.0, float(hits / n_val) if n_val else 0.0))
        if done >= steps:
            break
        if left_out is None and not measures[0][0]:
            raise ValueError("no training rows")
        for run, gradient, (n_train, *_) in zip(runs, gradients, measures):
            step = run.lr * gradient / max(n_train, 1)
            weights = np.array(run.model.weights) - step[:-1]
            run.model = LinearModel(weights.tolist(), float(run.model.bias - step[-1]))
        done += 1
        for run in runs:
            if done in snapshot_at:
                run.snapshots[done] = run.model
        if on_step is not None:
            on_step(done, runs)
    return runs


def confusion_on_parts(base: DataFrame, models: Sequence[tuple[str, LinearModel]]) -> DataFrame:
    """``at, tp, fp, fn, tn`` of every model on the packed rows of the part beside it.

    ``at`` is the model's place in ``models``; one whose part has no rows is absent.
    """
    weights = [(part, np.array([*m.weights, 0.0]), m.bias) for part, m in models]
    cells = ["tp", "fp", "fn", "tn"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), 4), "i8")
        for part, block in _blocks(batches):
            y = block.labels == 1
            for k, (own, w, bias) in enumerate(weights):
                if own == part:
                    said = block.score(w, bias) > 0
                    total[k] += [(said & y).sum(), (said & ~y).sum(), (~said & y).sum(), (~said & ~y).sum()]
        met = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, total[met].T)], ["at", *cells])

    parts = base.mapInArrow(count, "at long, tp long, fp long, fn long, tn long")
    return parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in cells])


def with_features(rows: DataFrame, width: int) -> DataFrame:
    """Add ``features``: the row's indices as a sparse 0/1 vector."""
    from pyspark.ml.feature import CountVectorizerModel

    columns = [str(i) for i in range(max(width, 1))]
    to_vector = CountVectorizerModel.from_vocabulary(columns, inputCol="_names", outputCol="features")
    return to_vector.transform(rows.withColumn("_names", F.expr("CAST(indices AS array<string>)"))).drop("_names")


def fit_lbfgs(
    encoded: DataFrame, width: int, max_iter: int = 50
) -> LinearModel:
    """MLlib L-BFGS fit with no regularisation and no standardisation.

    The rows are collapsed first (``weightCol``), then turned into sparse
    0/1 vectors.
    """
    from pyspark.ml.classification import LogisticRegression

    train = collapse(encoded.where(F.col("split") == "train"))
    data = with_features(train, width).select("features", F.col("label").cast("double").alias("label"), "_w")
    lr = LogisticRegression(
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial",
        weightCol="_w",
    )
    fitted = lr.fit(data)
    return LinearModel([float(x) for x in fitted.coefficients.toArray()], float(fitted.intercept))


def weight_table(spark, model: LinearModel, names: Sequence[str]) -> DataFrame:
    """``(idx, name, weight)`` rows plus ``(-1, '(intercept)', b)``."""
    rows = [(-1, "(intercept)", float(model.bias))]
    rows += [(i, names[i], float(w)) for i, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, "idx int, name string, weight double")


def load_weights(saved: DataFrame) -> tuple[list[tuple[int, str, str, str]], LinearModel]:
    """Vocabulary and model of a saved weight table with ``feature`` and ``value``."""
    rows = saved.orderBy("idx").collect()
    bias, columns = rows[0]["weight"], rows[1:]
    vocab = [(r["idx"], r["feature"], r["value"], r["name"]) for r in columns]
    return vocab, LinearModel([r["weight"] for r in columns], bias)


def predict_proba(encoded: DataFrame, model: LinearModel, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the linear score ``z`` and ``probability``."""
    z = model.score(F.col("indices"))
    return encoded.select(*keep, z.alias("z")).select("*", sigmoid(F.col("z")).alias("probability"))


def predict(proba: DataFrame, threshold: float = 0.5) -> Column:
    """Class 1 when the probability is strictly above ``threshold``."""
    return (F.col("probability") > F.lit(threshold)).cast("int")
