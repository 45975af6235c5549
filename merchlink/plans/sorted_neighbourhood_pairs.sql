-- One pass (name 6 + city 3, window 4): each record paired with its three predecessors.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
p AS (
  SELECT source_file, line_no, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS k,
         row_number() OVER (ORDER BY rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x'), source_file, line_no) AS pos
  FROM r
)
SELECT a.source_file AS left_source_file, a.line_no AS left_line_no, b.source_file AS right_source_file, b.line_no AS right_line_no,
       a.k AS left_key, b.k AS right_key
FROM p a JOIN p b ON b.pos - a.pos BETWEEN 1 AND 3
