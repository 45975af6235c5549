-- Rules with one or two determining columns that at most 5% of the records break.
WITH r AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT source_file, line_no, name, addr1, addr2, city, state, zip, country, phone, category FROM merchant_records)
), c AS (
  SELECT id, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS col,
         unnest([name, addr1, addr2, city, state, zip, country, phone, category]) AS value FROM r
), names AS (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS col,
         unnest(['name', 'addr1', 'addr2', 'city', 'state', 'zip', 'country', 'phone', 'category']) AS name
), counted AS (
  SELECT x.col AS x, z.col AS z, y.col AS y, x.value AS xv, z.value AS zv, y.value AS yv, count(*) AS n
  FROM c x JOIN c z ON x.id = z.id AND x.col <= z.col JOIN c y ON y.id = x.id AND y.col NOT IN (x.col, z.col)
  GROUP BY ALL
), broken AS (
  SELECT x, z, y, CAST(sum(violations) AS BIGINT) AS n_violations
  FROM (SELECT x, z, y, sum(n) - max(n) AS violations FROM counted GROUP BY x, z, y, xv, zv) GROUP BY x, z, y
), few AS (
  SELECT * FROM broken WHERE n_violations <= 0.05 * (SELECT count(*) FROM r)
)
SELECT CASE WHEN x = z THEN a.name ELSE a.name || ',' || b.name END AS determinant, d.name AS dependent, n_violations,
       n_violations / (SELECT count(*) FROM r) AS error
FROM few JOIN names a ON a.col = x JOIN names b ON b.col = z JOIN names d ON d.col = y
WHERE x = z OR NOT EXISTS (SELECT 1 FROM few s WHERE s.x = s.z AND s.x IN (few.x, few.z) AND s.y = few.y)
