-- Rows and emitted candidates per accepted tier (NULL: unmatched), with each tier's share.
WITH m AS (
  SELECT row_number() OVER () AS rid, source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, rec_id,
         upper(trim(coalesce(name, ''), ' ')) AS n, upper(trim(coalesce(addr1, ''), ' ')) AS st,
         upper(trim(coalesce(city, ''), ' ')) AS c, upper(trim(coalesce(state, ''), ' ')) AS s,
         substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS z, '' AS z4, upper(trim(coalesce(country, ''), ' ')) AS co
  FROM merchant_records
), p AS (
  SELECT entity_id, place_id, prominence, coalesce(list_contains(types, 'establishment'), false) AS est,
         upper(trim(coalesce(place_name, ''), ' ')) AS n, upper(trim(coalesce(addr_line1, ''), ' ')) AS st,
         upper(trim(coalesce(city, ''), ' ')) AS c, upper(trim(coalesce(state, ''), ' ')) AS s,
         upper(trim(coalesce(zip5, ''), ' ')) AS z, upper(trim(coalesce(zip4, ''), ' ')) AS z4,
         upper(trim(coalesce(country, ''), ' ')) AS co
  FROM place_directory
), tiers AS (
  SELECT * FROM (VALUES (1, 95), (2, 90), (3, 90), (4, 90), (5, 85), (6, 75), (7, 75), (8, 70), (9, 95), (10, 60)) t(tier, conf)
), keyed_p AS (
  SELECT t.tier, CASE t.tier
      WHEN 1 THEN [n, st, c, s, z, z4, co] WHEN 2 THEN [n, c, s, z, z4, co] WHEN 3 THEN [n, c, s, co]
      WHEN 4 THEN [n, s, z, z4, co] WHEN 5 THEN [n, st, c, s] WHEN 6 THEN [n, s, co] WHEN 7 THEN [n, st, s, co]
      WHEN 8 THEN [n, co] WHEN 9 THEN [n, st, c, s, z, z4, co] ELSE [n] END AS k, p.*
  FROM p, tiers t WHERE p.n <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tier, k ORDER BY prominence DESC NULLS LAST, place_id) AS rnk FROM keyed_p
), gate AS (
  SELECT tier, k FROM ranked WHERE rnk = 1 AND est
), keyed_m AS (
  SELECT t.tier, CASE t.tier
      WHEN 1 THEN [n, st, c, s, z, z4, co] WHEN 2 THEN [n, c, s, z, z4, co] WHEN 3 THEN [n, c, s, co]
      WHEN 4 THEN [n, s, z, z4, co] WHEN 5 THEN [n, st, c, s] WHEN 6 THEN [n, s, co] WHEN 7 THEN [n, st, s, co]
      WHEN 8 THEN [n, co] WHEN 9 THEN [n, st, c, s, z, z4, co] ELSE [n] END AS k, m.rid
  FROM m, tiers t WHERE m.n <> ''
), win AS (
  SELECT rid, arg_min(struct_pack(tier := km.tier, k := km.k), km.tier) AS w
  FROM keyed_m km JOIN gate g ON km.tier = g.tier AND km.k = g.k GROUP BY rid
), sizes AS (
  SELECT tier, k, count(*) AS n FROM ranked GROUP BY tier, k
)
SELECT CAST(win.w.tier AS INTEGER) AS tier, count(*)::BIGINT AS n_records, coalesce(sum(sizes.n), 0)::BIGINT AS n_candidates,
       count(*) / sum(count(*)) OVER () AS share
FROM m LEFT JOIN win ON m.rid = win.rid
LEFT JOIN sizes ON sizes.tier = win.w.tier AND sizes.k = win.w.k
GROUP BY 1
