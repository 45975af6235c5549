-- Name pairs of the single-pass neighbourhood scored by the single-character Dice coefficient.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
p AS (
  SELECT source_file, line_no, name,
         row_number() OVER (ORDER BY rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x'), source_file, line_no) AS pos
  FROM r
), pairs AS (
  SELECT a.source_file AS left_source_file, a.line_no AS left_line_no, b.source_file AS right_source_file, b.line_no AS right_line_no,
         a.name AS left_name, b.name AS right_name
  FROM p a JOIN p b ON b.pos - a.pos BETWEEN 1 AND 3
), t AS (
  SELECT *, trim(left_name, ' ') AS a, trim(right_name, ' ') AS b FROM pairs
)
SELECT left_source_file, left_line_no, right_source_file, right_line_no, a, b,
       2 * len(list_intersect(list_distinct(regexp_extract_all(a, '(?s).')), list_distinct(regexp_extract_all(b, '(?s).'))))
         / nullif(length(a) + length(b), 0) AS score
FROM t
