"""Declared schemas and fixed vocabulary of the specimen tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 nominal trait columns, in table order (position 1 to 22).
TRAITS: list[str] = [
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
]

# The two numeric measurements, positions 23 and 24 after the traits.
MEASUREMENTS: list[str] = ["cap_diameter", "stem_height"]

# Sentinel category that replaces a missing trait value.
FILL_TOKEN = "faltante"

# Class names of the 0/1 label: 1 is poisonous, 0 is edible.
CLASS_NAMES = {0: "Comestible", 1: "Venenoso"}

# Fixed text of the readable rule listing: its title (with the criterion),
# the rule under it, the labels of the true and false branches, and the
# arrow before a leaf's class name.
LISTING_TITLE = "ARBOL DE DECISION (criterio: {criterion})"
LISTING_RULE = "=" * 60
LISTING_YES = " Si:"
LISTING_NO = " No:"
LISTING_LEAF = "--> "

# Verdict code of the positive (poisonous) class.
POSITIVE_CODE = "p"

SEED = 42

SPECIMENS_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        *[T.StructField(t, T.StringType()) for t in TRAITS],
        *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
        T.StructField("notes", T.StringType()),
    ]
)

VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("poisonous", T.StringType()),
        T.StructField("examined_at", T.TimestampType()),
        T.StructField("lab_code", T.StringType()),
    ]
)

KEY_NODES_SCHEMA = T.StructType(
    [
        T.StructField("key_id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("feature", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("guide_name", T.StringType()),
    ]
)

WEIGHT_SETS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "specimens": SPECIMENS_SCHEMA,
    "verdicts": VERDICTS_SCHEMA,
    "key_nodes": KEY_NODES_SCHEMA,
    "weight_sets": WEIGHT_SETS_SCHEMA,
}

# Columns of the labelled table: one row per judged specimen.
LABELLED_COLUMNS: list[str] = ["specimen_id", *TRAITS, *MEASUREMENTS, "poisonous", "label"]
