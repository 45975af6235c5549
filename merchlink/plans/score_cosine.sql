-- Name pairs of the single-pass neighbourhood scored by the cosine of character-count vectors.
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
), c AS (
  SELECT *, regexp_extract_all(a, '(?s).') AS ca, regexp_extract_all(b, '(?s).') AS cb FROM t
), v AS (
  SELECT *,
    list_sum(list_transform(list_distinct(ca), lambda x: len(list_filter(ca, lambda y: y = x)) * len(list_filter(cb, lambda y: y = x)))) AS dot,
    list_sum(list_transform(list_distinct(ca), lambda x: len(list_filter(ca, lambda y: y = x)) ** 2)) AS na,
    list_sum(list_transform(list_distinct(cb), lambda x: len(list_filter(cb, lambda y: y = x)) ** 2)) AS nb
  FROM c
)
SELECT left_source_file, left_line_no, right_source_file, right_line_no, a, b,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            WHEN length(a) = 0 AND length(b) = 0 THEN 1.0
            WHEN length(a) = 0 OR length(b) = 0 THEN 0.0
            ELSE dot / (sqrt(na) * sqrt(nb)) END AS score
FROM v
