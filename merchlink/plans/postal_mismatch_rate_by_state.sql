-- Per record state: rows, rows without a usable postal answer (none, error or empty firm), and the rate.
WITH a AS (
  SELECT upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(coalesce(zip, ''), ' ')) AS zip,
         NOT contains(response_xml, '<Error>') AND regexp_extract(response_xml, '<FirmName>(.*?)</FirmName>', 1) <> '' AS usable
  FROM (SELECT *, upper(trim(coalesce(name, ''), ' ')) AS k_name, upper(trim(coalesce(addr1, ''), ' ')) AS k_addr1,
               upper(trim(coalesce(addr2, ''), ' ')) AS k_addr2, upper(trim(coalesce(city, ''), ' ')) AS k_city,
               upper(trim(coalesce(state, ''), ' ')) AS k_state, upper(trim(coalesce(zip, ''), ' ')) AS k_zip FROM postal_responses) q
  QUALIFY row_number() OVER (PARTITION BY k_name, k_addr1, k_addr2, k_city, k_state, k_zip ORDER BY fetched_at DESC, resp_id DESC) = 1
), r AS (
  SELECT upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(coalesce(zip, ''), ' ')) AS zip
  FROM merchant_records
)
SELECT state, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE NOT coalesce(usable, false))::BIGINT AS n_miss,
       count(*) FILTER (WHERE NOT coalesce(usable, false)) / count(*) AS miss_rate
FROM r LEFT JOIN a USING (name, addr1, addr2, city, state, zip) GROUP BY state
