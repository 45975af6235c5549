-- Each name replaced by the last dictionary chain it contains as whole words.
WITH d AS (
  SELECT position, upper(trim(merchant, ' ')) AS entry FROM merchant_dictionary
  WHERE trim(merchant, ' ') <> ''
), r AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, name, upper(coalesce(name, '')) AS nu FROM merchant_records
), names AS (SELECT DISTINCT nu FROM r),
cand AS (SELECT nu, position, entry FROM names JOIN d ON contains(nu, entry)),
hits AS (
  SELECT nu, max(position) AS chain_position, arg_max(entry, position) AS chain
  FROM cand
  WHERE regexp_matches(nu, '(^|[^\pL\p{Nd}_])\Q' || entry || '\E($|[^\pL\p{Nd}_])')
  GROUP BY nu
)
SELECT surr_key, name,
       CASE WHEN chain IS NULL THEN trim(nu, ' ') ELSE trim(regexp_replace(chain, '[!-@~^{}]', '', 'g'), ' ') END AS canonical_name,
       chain_position
FROM r LEFT JOIN hits USING (nu)
