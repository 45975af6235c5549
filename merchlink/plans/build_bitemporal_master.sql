-- Every version with the spans of known and valid time in which no later known version replaces it.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY updated_at NULLS FIRST, loaded_at, source_file, line_no) AS place
  FROM (SELECT DISTINCT * FROM merchant_records)
), known AS (
  SELECT a.rec_id, a.place, a.loaded_at AS k FROM v a
  UNION SELECT a.rec_id, a.place, b.loaded_at FROM v a JOIN v b ON a.rec_id = b.rec_id AND b.place > a.place AND b.loaded_at > a.loaded_at
), ends AS (
  SELECT k.rec_id, k.place, k.k, min(b.place) AS next_place
  FROM known k LEFT JOIN v b ON b.rec_id = k.rec_id AND b.place > k.place AND b.loaded_at <= k.k
  GROUP BY ALL
), spans AS (
  SELECT e.rec_id, e.place, e.next_place IS NOT NULL AS ended, n.updated_at AS valid_to, min(e.k) AS known_from
  FROM ends e LEFT JOIN v n ON n.rec_id = e.rec_id AND n.place = e.next_place
  GROUP BY ALL
), closed AS (
  SELECT *, lead(known_from) OVER (PARTITION BY rec_id, place ORDER BY known_from) AS known_to FROM spans
)
SELECT v.rec_id, source_file, line_no, known_from, known_to, updated_at AS valid_from, valid_to,
       name, addr1, addr2, city, state, zip, country, phone, category
FROM closed JOIN v USING (rec_id, place)
WHERE NOT (ended AND valid_to IS NOT DISTINCT FROM updated_at)
