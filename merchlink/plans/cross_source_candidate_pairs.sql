-- Sorted-neighbourhood pairs (name 6 + zip 5, window 5) linking a merchant row to a partner record.
WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS t FROM feed_lines
), b AS (
  SELECT source_file, line_no, regexp_extract_all('|' || t, '\|( *"[^"]*" *|[^|]*)', 1) AS raw FROM l
  WHERE trim(t, ' ') <> '' AND NOT starts_with(t, 'ID|') AND NOT starts_with(t, 'TRAILER|')
), u AS (
  SELECT source_file, line_no,
         list_transform(raw, lambda f: CASE WHEN length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                                          THEN substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2) ELSE f END) AS f0
  FROM b
), f AS (
  SELECT source_file, line_no, CASE WHEN len(f0) > 9 AND f0[-1] = '' THEN f0[1:len(f0) - 1] ELSE f0 END AS f FROM u
), partner AS (
  SELECT source_file, line_no,
         nullif(trim(f[1], ' '), '') AS id, nullif(trim(f[2], ' '), '') AS name, nullif(trim(f[3], ' '), '') AS addr1,
         nullif(trim(f[4], ' '), '') AS addr2, nullif(trim(f[5], ' '), '') AS city, nullif(trim(f[6], ' '), '') AS state,
         nullif(trim(f[7], ' '), '') AS zip, nullif(trim(f[8], ' '), '') AS country, nullif(trim(f[9], ' '), '') AS phone
  FROM f WHERE len(f) = 9
), recs AS (
  SELECT DISTINCT 'merchant' AS source, source_file, line_no, CAST(rec_id AS VARCHAR) AS src_id, name, zip FROM merchant_records
  UNION ALL
  SELECT 'partner', source_file, line_no, id, name, zip FROM partner
), p AS (
  SELECT *, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(zip, '')), 5, 'x') AS k FROM recs
), s AS (
  SELECT *, row_number() OVER (ORDER BY k, source, source_file, line_no) AS pos FROM p
), pairs AS (
  SELECT a.source AS ls, a.source_file AS lf, a.line_no AS ll, a.src_id AS li, b.source AS rs, b.source_file AS rf, b.line_no AS rl, b.src_id AS ri
  FROM s a JOIN s b ON b.pos - a.pos BETWEEN 1 AND 4
)
SELECT CASE WHEN ls = 'merchant' THEN lf ELSE rf END AS m_source_file,
       CASE WHEN ls = 'merchant' THEN ll ELSE rl END AS m_line_no,
       TRY_CAST(CASE WHEN ls = 'merchant' THEN li ELSE ri END AS BIGINT) AS m_rec_id,
       CASE WHEN ls = 'merchant' THEN rf ELSE lf END AS p_source_file,
       CASE WHEN ls = 'merchant' THEN rl ELSE ll END AS p_line_no,
       CASE WHEN ls = 'merchant' THEN ri ELSE li END AS p_id
FROM pairs WHERE ls <> rs
