-- Components by transitive closure over all id pairs seen on one row.
WITH RECURSIVE src AS (
  SELECT ios_ifa, android_id, open_udid FROM tracking_events
  UNION ALL SELECT ios_ifa, android_id, open_udid FROM tracking_legacy
), norm AS (
  SELECT list_filter([upper(trim(ios_ifa, ' ')), upper(trim(android_id, ' ')), upper(trim(open_udid, ' '))],
                     lambda x: x IS NOT NULL AND x <> '' AND NOT regexp_full_match(x, '[0-]+')) AS ids
  FROM src
), edges AS (
  SELECT DISTINCT a AS src, b AS dst FROM (SELECT unnest(ids) AS a, ids FROM norm), unnest(ids) AS u(b)
), walk(id, reach) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT w.id, e.dst FROM walk w JOIN edges e ON e.src = w.reach
), graph AS (
  SELECT id, min(reach) AS component_id, count(DISTINCT reach) AS component_size FROM walk GROUP BY id
)
SELECT id, component_id, component_size FROM graph
