"""Expected-result SQL shared by the jobs' own checks.

Each job that SQL can state has a constant beside its code; these are the
common building blocks (standard SQL over views named after the tables, as
run by DuckDB).
"""

from __future__ import annotations

from tabclass.schema import FILL_TOKEN, MEASUREMENTS, TRAITS

# One row per specimen, traits as stored.
DISTINCT_SPECIMENS_SQL = (
    "SELECT specimen_id, any_value(site_code) AS site_code, "
    + ", ".join(f"any_value({c}) AS {c}" for c in [*TRAITS, *MEASUREMENTS])
    + " FROM specimens GROUP BY specimen_id"
)

# One row per specimen, null traits replaced by the fill token.
FILLED_SPECIMENS_SQL = (
    "SELECT specimen_id, site_code, "
    + ", ".join(f"coalesce({t}, '{FILL_TOKEN}') AS {t}" for t in TRAITS)
    + ", "
    + ", ".join(MEASUREMENTS)
    + f" FROM ({DISTINCT_SPECIMENS_SQL}) d"
)

# The labelled table: specimens with a non-null verdict, traits filled.
LABELLED_SQL = (
    "SELECT s.specimen_id, "
    + ", ".join(f"s.{c}" for c in [*TRAITS, *MEASUREMENTS])
    + ", v.poisonous, CAST(v.poisonous = 'p' AS INTEGER) AS label "
    + f"FROM ({FILLED_SPECIMENS_SQL}) s JOIN ("
    + "SELECT specimen_id, any_value(poisonous) AS poisonous FROM verdicts "
    + "WHERE poisonous IS NOT NULL GROUP BY specimen_id) v USING (specimen_id)"
)

# Trait cells of a table ``src`` as (position, feature, value) rows.
def long_traits_sql(src: str, keep: str = "") -> str:
    keep_cols = f"{keep}, " if keep else ""
    parts = [
        f"SELECT {keep_cols}{i} AS position, '{t}' AS feature, {t} AS value FROM {src}"
        for i, t in enumerate(TRAITS, start=1)
    ]
    return " UNION ALL ".join(parts)


# The 70/15/15 split: quotas by largest remainder, ranks by seeded md5.
SPLIT_SQL = f"""
WITH lab AS ({LABELLED_SQL}),
cls AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
tot AS (SELECT sum(n_c) AS n, (sum(n_c) * 15 + 99) // 100 AS k FROM cls),
tq AS (
  SELECT label, n_c, (n_c * k) // n AS base,
         row_number() OVER (ORDER BY (n_c * k) % n DESC, label) AS rr,
         k - sum((n_c * k) // n) OVER () AS left_over
  FROM cls, tot),
tq2 AS (SELECT label, n_c, base + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS q_test FROM tq),
rest AS (SELECT label, n_c - q_test AS m_c, q_test FROM tq2),
rtot AS (SELECT sum(m_c) AS m, (sum(m_c) * 15 + 84) // 85 AS v FROM rest),
vq AS (
  SELECT label, q_test, (m_c * v) // m AS base,
         row_number() OVER (ORDER BY (m_c * v) % m DESC, label) AS rr,
         v - sum((m_c * v) // m) OVER () AS left_over
  FROM rest, rtot),
quota AS (SELECT label, q_test, base + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS q_val FROM vq),
ranked AS (
  SELECT lab.*, row_number() OVER (
      PARTITION BY label ORDER BY md5('42:' || CAST(specimen_id AS VARCHAR)), specimen_id) AS rk
  FROM lab)
SELECT ranked.*, CASE WHEN rk <= q_test THEN 'test'
                      WHEN rk <= q_test + q_val THEN 'val' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
"""
