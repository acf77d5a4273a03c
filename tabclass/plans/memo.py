"""Per-session reuse of derived inputs and fitted models.

A session remembers the models it has fitted and the rows encoded for them,
so jobs run one after another in the same application do not refit them.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tabclass.plans.inputs import input_files

_memo: dict[tuple, object] = {}
_locks: dict[tuple, threading.Lock] = {}
_guard = threading.Lock()


def session_key(spark: SparkSession, table_dir: str, *rest: object) -> tuple:
    """Changes when the input files do, so a grown table is fitted anew."""
    return (spark.sparkContext.applicationId, table_dir, *input_files(spark, table_dir), *rest)


def remember(key: tuple, build):
    """Build once per key, also when several threads ask at the same time."""
    with _guard:
        lock = _locks.setdefault(key, threading.Lock())
    with lock:
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def forget() -> None:
    """Drop everything remembered (cached tables stay until unpersisted)."""
    _memo.clear()


def in_parallel(*tasks):
    """Run independent model fits side by side: each submits its own Spark
    jobs, which the scheduler interleaves."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
