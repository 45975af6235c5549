-- Nine-field partner records from the raw feed (header, trailer, blank and wrong-count lines left out).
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
)
SELECT * FROM partner
