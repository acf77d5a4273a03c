"""tabclass: profile categorical tables and train, select, evaluate and explain
binary classifiers on them, as Spark DataFrame jobs.

The domain tables come from field collections of wild mushrooms: ``specimens`` (22
nominal traits and two measurements per record), ``verdicts`` (the lab's
edible/poisonous call), ``key_nodes`` (published identification keys, i.e.
decision trees stored one node per row) and ``weight_sets`` (published linear
scoring models over one-hot trait columns).

Subpackages:

* ``sources``   - table readers with declared schemas and the result sinks.
* ``functions`` - Column-level building blocks (impurities, ratios, tree
  routing expressions, literals).
* ``operators`` - DataFrame -> DataFrame operators: cleaning, profiling,
  stratified splitting, one-hot encoding, split gains, decision trees,
  logistic regression, weight sets, metrics and approximate summaries.
* ``plans``     - whole jobs composed of operators, one function per job
  taking ``(spark, table_dir)``.
* ``streaming`` - Structured Streaming versions of the scoring and profiling
  jobs.
"""

from tabclass.schema import MEASUREMENTS, TRAITS

__all__ = ["TRAITS", "MEASUREMENTS"]
