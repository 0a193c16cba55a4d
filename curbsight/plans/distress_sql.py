"""DuckDB reference queries for the distress reports."""

from curbsight.plans import geometry_sql as sql

_SCORE_AVERAGES = ", ".join(
    f"avg({name}) AS {name}"
    for name in ("patch_distress", "veg_distress", "board_prob", "tarp_prob")
)

NEIGHBORHOOD_DISTRESS = f"""
WITH homes AS (
    SELECT hood_gid, addr_gid, bool_or(distress_class IN ('major', 'severe')) AS distressed, {_SCORE_AVERAGES}
    FROM screenshots JOIN {sql.ADDRESS_NEIGHBORHOODS} USING (addr_gid) GROUP BY ALL)
SELECT gid AS hood_gid, count(addr_gid) AS address_count, count(*) FILTER (distressed) AS distressed_count, {_SCORE_AVERAGES}
FROM neighborhoods LEFT JOIN homes ON hood_gid = gid GROUP BY gid"""

DISTRESS_CHANGE = r"""
WITH monthly AS (
    SELECT addr_gid, regexp_replace(capture_date, '^(\d\d)/(\d{4})$', '\2-\1')[:7] AS month,
           avg(patch_distress) AS score
    FROM screenshots JOIN pano_metadata USING (pano_id)
    WHERE addr_gid IS NOT NULL AND patch_distress IS NOT NULL AND month[6:] BETWEEN '01' AND '12'
      AND regexp_full_match(capture_date, '\d{4}-\d\d(-\d\d)?|\d\d/\d{4}') GROUP BY ALL)
SELECT addr_gid, count(*) AS months, min(month) AS first_month, max(month) AS last_month,
       arg_min(score, month) AS first_score, arg_max(score, month) AS last_score
FROM monthly GROUP BY addr_gid HAVING months > 1"""

DISTRESS_CLUSTERS = f"""
WITH homes AS MATERIALIZED (
    FROM {sql.with_projected_xy("addresses")}
    WHERE gid IN (SELECT addr_gid FROM screenshots WHERE board_prob >= 0.5 OR tarp_prob >= 0.5)),
near AS MATERIALIZED (SELECT a.gid AS a, b.gid AS b FROM homes a, homes b WHERE {sql.distance_feet("a", "b")} <= 150),
cores AS MATERIALIZED (SELECT a AS gid FROM near GROUP BY a HAVING count(*) > 3),
clusters AS (FROM {sql.connected_components("cores", "(FROM near WHERE a IN (FROM cores) AND b IN (FROM cores))")})
SELECT a AS addr_gid,
       CASE WHEN bool_or(gid = a) THEN 'core' WHEN count(gid) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(lowest) AS cluster_gid
FROM near LEFT JOIN clusters ON gid = b GROUP BY a"""
