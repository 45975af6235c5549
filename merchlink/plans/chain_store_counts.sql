-- Rows and distinct addresses per canonical chain and state.
WITH d AS (
  SELECT position, upper(trim(merchant, ' ')) AS entry FROM merchant_dictionary
  WHERE trim(merchant, ' ') <> ''
), r AS (
  SELECT upper(coalesce(name, '')) AS nu, upper(trim(coalesce(state, ''), ' ')) AS state,
         upper(trim(coalesce(addr1, ''), ' ')) AS a, upper(trim(coalesce(city, ''), ' ')) AS c,
         substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS z
  FROM merchant_records
), names AS (SELECT DISTINCT nu FROM r),
cand AS (SELECT nu, position, entry FROM names JOIN d ON contains(nu, entry)),
hits AS (
  SELECT nu, arg_max(entry, position) AS chain FROM cand
  WHERE regexp_matches(nu, '(^|[^\pL\p{Nd}_])\Q' || entry || '\E($|[^\pL\p{Nd}_])')
  GROUP BY nu
)
SELECT chain, state, count(*)::BIGINT AS n_records, count(DISTINCT (a, c, z))::BIGINT AS n_addresses
FROM r JOIN hits USING (nu) GROUP BY chain, state
