-- Per vendor: rows, rows the golden copy resolves, and the rate.
WITH r AS (
  SELECT split_part(source_file, '_', 1) AS vendor,
         upper(trim(coalesce(name, ''), ' ')) AS nm, upper(trim(coalesce(addr1, ''), ' ')) AS a,
         upper(trim(coalesce(city, ''), ' ')) AS c, upper(trim(coalesce(state, ''), ' ')) AS s,
         substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS z
  FROM merchant_records
), g AS (
  SELECT upper(trim(coalesce(bus_name, ''), ' ')) AS gb, upper(trim(coalesce(place_name, ''), ' ')) AS gp,
         upper(trim(coalesce(addr_line1, ''), ' ')) AS ga, upper(trim(coalesce(city, ''), ' ')) AS gc,
         upper(trim(coalesce(state, ''), ' ')) AS gs, upper(trim(coalesce(zip5, ''), ' ')) AS gz
  FROM golden_copy WHERE entity_id IS NOT NULL
), h AS (
  SELECT vendor, EXISTS (SELECT 1 FROM g WHERE r.a = g.ga AND r.c = g.gc AND r.s = g.gs AND r.z = g.gz
                         AND r.nm <> '' AND (r.nm = g.gb OR r.nm = g.gp)) AS hit
  FROM r
)
SELECT vendor, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE hit)::BIGINT AS n_hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM h GROUP BY vendor
