"""Training jobs that survive being stopped: they record their progress after
every completed unit of work and resume from the last one.

Progress lives below the shared checkpoint folder, in a place fixed by the
job and its input files. Each record is a new folder (``tests=00007-<run>``
for a tree's level or ``step=00042-<run>``) written once and never replaced; Spark's ``_SUCCESS``
marker tells complete records from ones a crash interrupted. A restarted
run loads the highest complete record and carries on from there, so no
level or step is repeated or skipped.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.impurity import entropy
from tabclass.operators.logistic import LinearModel, gradient_descent, weight_table
from tabclass.operators.tree import NODE_COLUMNS
from tabclass.plans.inputs import input_files
from tabclass.plans.models import encoded, grow_on
from tabclass.session import input_tag, is_complete, job_folder, list_folders
from tabclass.sources.sinks import write_table


def _latest(spark: SparkSession, state: str, prefix: str, limit: int) -> tuple[int, str] | None:
    """The highest complete record ``<prefix>=<n>-...`` below ``state`` with ``n`` up to ``limit``."""
    best: tuple[int, str] | None = None
    for name in list_folders(spark, state):
        if not name.startswith(prefix + "="):
            continue
        number = int(name[len(prefix) + 1 :].split("-", 1)[0])
        folder = posixpath.join(state, name)
        if number <= limit and (best is None or number > best[0]) and is_complete(spark, folder):
            best = (number, folder)
    return best


def resume_tree_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """The entropy tree of ``tree_fit``, grown in a folder fixed by the input
    files: each level's nodes are recorded there and never grown again."""
    folder = job_folder(spark, "resume", "numbered_tree", input_tag(*input_files(spark, table_dir)))
    return grow_on(spark, table_dir, folder, entropy).nodes.select(*NODE_COLUMNS)


def resume_gradient_training(
    spark: SparkSession, table_dir: str, lr: float = 0.1, max_its: int = 100
) -> DataFrame:
    """Full-batch gradient descent (``max_its + 1`` steps) with the weights
    recorded after every completed step."""
    steps = max_its + 1
    enc = encoded(spark, table_dir)
    state = job_folder(spark, "resume", "logit", input_tag(*input_files(spark, table_dir)), f"lr={lr!r}")
    run = uuid.uuid4().hex[:8]
    latest = _latest(spark, state, "step", steps)
    start = None
    if latest is not None:
        saved = {r["idx"]: r["weight"] for r in spark.read.parquet(latest[1]).collect()}
        model = LinearModel([float(saved[i]) for i in range(enc.width)], float(saved[-1]))
        start = (latest[0], [model])

    def record(done: int, runs) -> None:
        table = weight_table(spark, runs[0].model, enc.names)
        write_table(table, posixpath.join(state, f"step={done:05d}-{run}"))

    done = 0 if start is None else start[0]
    if done < steps:
        (result,) = gradient_descent(enc.base, enc.width, [lr], steps, start=start, on_step=record)
        model = result.model
    else:
        model = start[1][0]
    return weight_table(spark, model, enc.names).select("*", F.lit(steps).alias("steps_done"))
