"""Reference SQL (DuckDB dialect) stating what some jobs return, used as tests.

The edit-feed reports are plain SQL over ``way_changes``; the oracles read
the same Parquet tables, registered as views under their table names.
"""

CHANGESET_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM way_changes)
SELECT changeset_id,
       min(user_id) AS user_id,
       count(DISTINCT change_id) AS n_changes,
       count(DISTINCT way_id) AS n_ways,
       count(*) FILTER (WHERE lower(action) = 'delete') AS n_deletes,
       min(changed_at) AS first_at,
       max(changed_at) AS last_at
FROM c GROUP BY changeset_id
"""

LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT change_id, way_id, version, changed_at, received_at FROM way_changes)
SELECT change_id, way_id, version,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS late_seconds
FROM c
WHERE epoch_us(received_at) - epoch_us(changed_at) > CAST(3600000000 AS BIGINT)
"""

VERSION_GAP_REPORT_SQL = """
WITH c AS (SELECT DISTINCT change_id, way_id, version FROM way_changes),
v AS (SELECT way_id, version, count(*) AS k FROM c GROUP BY way_id, version),
w AS (SELECT way_id, min(version) AS min_version, max(version) AS max_version,
             count(*) AS n_versions, count(*) FILTER (WHERE k >= 2) AS n_conflicts
      FROM v GROUP BY way_id)
SELECT * FROM w WHERE max_version - min_version + 1 > n_versions OR n_conflicts > 0
"""

DUPLICATE_WAY_UUIDS_SQL = """
WITH r AS (SELECT lower(way_uuid) AS way_uuid, way_id FROM ways WHERE way_uuid IS NOT NULL)
SELECT way_uuid, count(DISTINCT way_id) AS n_ways, count(*) AS n_rows
FROM r GROUP BY way_uuid HAVING count(DISTINCT way_id) >= 2
"""

SPLIT_RENDERABLE_SQL = """
WITH n AS (SELECT node_id, count(*) AS c, bool_or(lon IS NULL OR lat IS NULL) AS nc FROM topo_nodes GROUP BY node_id),
w AS (SELECT way_id, count(*) AS c FROM topo_ways GROUP BY way_id)
SELECT 'node' AS kind, node_id AS id,
       CASE WHEN c > 1 THEN 'duplicate_key' WHEN nc THEN 'null_coordinate' END AS reason FROM n
UNION ALL
SELECT 'way', way_id, CASE WHEN c > 1 THEN 'duplicate_key' END FROM w
"""

COMPUTE_BOUNDS_SQL = """
WITH n AS (SELECT node_id FROM topo_nodes GROUP BY node_id
           HAVING count(*) = 1 AND NOT bool_or(lon IS NULL OR lat IS NULL))
SELECT min(lat) AS minlat, min(lon) AS minlon, max(lat) AS maxlat, max(lon) AS maxlon
FROM topo_nodes JOIN n USING (node_id)
HAVING count(*) > 0
"""

_RENDERABLE = """
good_nodes AS (SELECT node_id FROM topo_nodes GROUP BY node_id
               HAVING count(*) = 1 AND NOT bool_or(lon IS NULL OR lat IS NULL)),
good_ways AS (SELECT way_id FROM topo_ways GROUP BY way_id HAVING count(*) = 1),
links AS (SELECT DISTINCT way_id, position, node_id FROM topo_way_nodes
          WHERE node_id IN (SELECT node_id FROM good_nodes) AND way_id IN (SELECT way_id FROM good_ways))
"""

RESOLVE_WAY_NODES_SQL = "WITH" + _RENDERABLE + "SELECT way_id, position, node_id FROM links"

COUNT_ELEMENTS_SQL = "WITH" + _RENDERABLE + """
SELECT 'node' AS kind, (SELECT count(*) FROM topo_nodes) AS n_rows, (SELECT count(*) FROM good_nodes) AS n_written
UNION ALL
SELECT 'way', (SELECT count(*) FROM topo_ways), (SELECT count(DISTINCT way_id) FROM links)
"""

SLICE_ELEMENTS_SQL = "WITH" + _RENDERABLE + """
SELECT way_id, CAST(count(*) AS INTEGER) AS n_refs FROM links GROUP BY way_id ORDER BY way_id LIMIT 5 OFFSET 10
"""

ORDER_ELEMENTS_SQL = "WITH" + _RENDERABLE + """,
elements AS (SELECT 'node' AS kind, node_id AS id, 0 AS k FROM good_nodes
             UNION ALL SELECT DISTINCT 'way', way_id, 1 FROM links)
SELECT kind, id, row_number() OVER (ORDER BY k, id) AS seq FROM elements
"""

WINNING_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM way_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY version DESC, changed_at DESC, change_id DESC) AS rn FROM c)
SELECT way_id, change_id, version, lower(action) AS action, changed_at,
       CAST(coalesce(len(geom), 0) AS INTEGER) AS n_vertices, tags
FROM r WHERE rn = 1
"""

ORACLES = {
    "resolve_way_nodes": RESOLVE_WAY_NODES_SQL,
    "count_elements": COUNT_ELEMENTS_SQL,
    "slice_elements": SLICE_ELEMENTS_SQL,
    "order_elements": ORDER_ELEMENTS_SQL,
    "stream_way_changes": WINNING_CHANGES_SQL,
    "changeset_summary": CHANGESET_SUMMARY_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "version_gap_report": VERSION_GAP_REPORT_SQL,
    "duplicate_way_uuids": DUPLICATE_WAY_UUIDS_SQL,
    "split_renderable": SPLIT_RENDERABLE_SQL,
    "compute_bounds": COMPUTE_BOUNDS_SQL,
}
