-- Each merchant row joined to resolved golden rows on address and either golden name.
WITH r AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, rec_id,
         upper(trim(coalesce(name, ''), ' ')) AS nm, upper(trim(coalesce(addr1, ''), ' ')) AS a,
         upper(trim(coalesce(city, ''), ' ')) AS c, upper(trim(coalesce(state, ''), ' ')) AS s,
         substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS z
  FROM merchant_records
), g AS (
  SELECT rank, entity_id, place_id, place_name, confidence,
         upper(trim(coalesce(bus_name, ''), ' ')) AS gb, upper(trim(coalesce(place_name, ''), ' ')) AS gp,
         upper(trim(coalesce(addr_line1, ''), ' ')) AS ga, upper(trim(coalesce(city, ''), ' ')) AS gc,
         upper(trim(coalesce(state, ''), ' ')) AS gs, upper(trim(coalesce(zip5, ''), ' ')) AS gz
  FROM golden_copy WHERE entity_id IS NOT NULL
)
SELECT r.surr_key, r.rec_id, r.nm AS bus_name, r.a AS addr_line1, r.c AS city, r.s AS state, r.z AS zip5,
       g.rank, g.entity_id, g.place_id, g.place_name, g.confidence
FROM r LEFT JOIN g ON r.a = g.ga AND r.c = g.gc AND r.s = g.gs AND r.z = g.gz AND r.nm <> '' AND (r.nm = g.gb OR r.nm = g.gp)
