"""DuckDB reference query for the snap tolerance job, the only learning job with an exact result."""

from curbsight.plans.reports_sql import UNMATCHED_ADDRESS_DISTANCES

SNAP_OUTCOMES = f"""
WITH gaps AS MATERIALIZED ({UNMATCHED_ADDRESS_DISTANCES}),
halves AS (SELECT t, var_pop(ln(1 + gap)) * count(gap) AS deviation
           FROM gaps, range(1, 100) r(t) WHERE gap IS NOT NULL GROUP BY t, gap <= t),
best AS (SELECT t FROM halves GROUP BY t HAVING count(*) = 2 ORDER BY round(sum(deviation), 7), t LIMIT 1)
SELECT gid, tolerance_ft, IF(gap <= tolerance_ft, 'misplaced', 'demolished') AS verdict
FROM gaps, (SELECT coalesce(min(t), 0)::INT AS tolerance_ft FROM best)"""
