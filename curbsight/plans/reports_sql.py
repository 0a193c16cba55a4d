"""DuckDB reference queries for the exact reports."""

from curbsight.plans import geometry_sql as sql
from curbsight.plans.addresses_sql import VALIDATED_RECORDS
from curbsight.plans.nearest_sql import NEAREST_VISIBLE_POINT

_UNMATCHED_ADDRESSES = f"(FROM addresses ANTI JOIN {sql.points_in_polygons('addresses', 'buildings')} USING (gid))"
_NEIGHBORHOOD_INTERSECTIONS = {
    "addresses": sql.points_in_polygons("addresses", "neighborhoods"),
    "streets": sql.segments_intersecting_polygons(
        sql.line_segments("streets"), "neighborhoods"
    ),
    "buildings": sql.intersecting_polygons("buildings", "neighborhoods"),
}


def _trigrams(text: str) -> str:
    words = f"regexp_extract_all({text}, '[A-Za-z0-9]+')"
    word_trigrams = (
        "[('  ' || lower(word) || ' ')[i:i + 2] FOR i IN range(1, len(word) + 2)]"
    )
    return f"list_distinct(flatten([{word_trigrams} FOR word IN {words}]))"


UNMATCHED_ADDRESS_DISTANCES = f"""
WITH strays AS MATERIALIZED (FROM {_UNMATCHED_ADDRESSES})
SELECT gid, min(gap) AS gap FROM strays LEFT JOIN {sql.wall_distances("strays", 100)} USING (gid) GROUP BY gid"""

LANDUSE_CLASSES = f"""
SELECT use_class, count(DISTINCT l.gid) AS polygon_count, count(DISTINCT t.gid) AS address_count
FROM landuse_raw l LEFT JOIN {sql.points_in_polygons("addresses", "landuse_raw")} t ON shape_gid = l.gid GROUP BY use_class"""

FEATURE_NEIGHBORHOODS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, f.gid, shape_gid AS hood_gid, hood_name
        FROM {layer} f LEFT JOIN {intersections} USING (gid) LEFT JOIN neighborhoods n ON n.gid = shape_gid"""
    for layer, intersections in _NEIGHBORHOOD_INTERSECTIONS.items()
)

CLEANING_FUNNEL = f"""
SELECT hood_gid, fate, count(*) AS records FROM (
    SELECT hood_gid,
           coalesce(refusal, IF(r.gid = max(r.gid) OVER (PARTITION BY refusal, x, y), 'kept', 'merged')) AS fate
    FROM ({VALIDATED_RECORDS}) r LEFT JOIN {sql.centroids("buildings")} c ON c.gid = building_gid) GROUP BY ALL"""

TOLERANCE_SWEEP = f"""
WITH gaps AS MATERIALIZED ({UNMATCHED_ADDRESS_DISTANCES}),
counted AS (
    SELECT feet::INT AS tolerance_ft,
           (SELECT count(*) FROM gaps WHERE feet = 0 OR gap IS NULL OR gap > feet) AS dropped
    FROM range(0, 101, 5) t(feet))
SELECT tolerance_ft, (SELECT count(*) FROM addresses) - dropped AS kept, dropped,
       lag(dropped) OVER (ORDER BY tolerance_ft) - dropped AS gained
FROM counted"""

PAIR_DISTANCE_SWEEP = f"""
SELECT feet::INT AS max_ft, count(dist) AS pair_count,
       count(DISTINCT addr_gid) AS address_count, count(DISTINCT req_gid) AS point_count
FROM range(50, 301, 25) t(feet)
LEFT JOIN (FROM {sql.with_hits(sql.STORED_SIGHTLINES)} WHERE hits <= 1) ON dist <= feet GROUP BY feet"""

UNPAIRED_REASONS = f"""
SELECT addr_gid,
       IF(req_gid IS NULL, IF(skipped = 0, 'no_point_in_range', 'all_views_blocked'), 'can_be_paired') AS reason,
       req_gid
FROM ({NEAREST_VISIBLE_POINT}) ANTI JOIN addr_req_point_join USING (addr_gid)"""

STREET_NAME_MATCHES = f"""
SELECT street_key, address_count, (SELECT count(*) FROM streets WHERE street_name = street_key) AS exact_streets,
       (SELECT count(*) FROM streets
        WHERE {sql.strip_directional_prefix("street_name")}
            = {sql.strip_directional_prefix(sql.strip_unit("street_key"))}) AS normalized_streets,
FROM (SELECT {sql.strip_house_number("address")} AS street_key, count(*) AS address_count FROM addresses GROUP BY ALL)"""

STREET_NAME_MATCH_STATUS = f"""
SELECT *, CASE WHEN exact_streets > 0 THEN 'exact'
               WHEN normalized_streets > 0 THEN 'fixable' ELSE 'unmatched' END AS verdict
FROM ({STREET_NAME_MATCHES})"""

STREET_NAME_SUGGESTIONS = f"""
WITH unmatched AS (SELECT {sql.strip_house_number("address")} AS street_key FROM addresses
                   EXCEPT SELECT street_name FROM streets),
scored AS (
    SELECT street_key, street_name, len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity
    FROM (SELECT street_key, {_trigrams("street_key")} AS a FROM unmatched),
         (SELECT DISTINCT street_name, {_trigrams("street_name")} AS b FROM streets) WHERE list_has_any(a, b))
SELECT street_key, street_name AS suggestion, similarity
FROM unmatched LEFT JOIN (FROM scored WHERE similarity >= 0.3) USING (street_key)
QUALIFY row_number() OVER (PARTITION BY street_key ORDER BY similarity DESC, street_name) = 1"""
