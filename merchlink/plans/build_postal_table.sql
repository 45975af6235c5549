-- The latest non-error answer per request key (ties: greatest resp_id).
WITH k AS (
  SELECT upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(coalesce(zip, ''), ' ')) AS zip,
         resp_id, response_xml
  FROM (SELECT *, upper(trim(coalesce(name, ''), ' ')) AS k_name, upper(trim(coalesce(addr1, ''), ' ')) AS k_addr1,
               upper(trim(coalesce(addr2, ''), ' ')) AS k_addr2, upper(trim(coalesce(city, ''), ' ')) AS k_city,
               upper(trim(coalesce(state, ''), ' ')) AS k_state, upper(trim(coalesce(zip, ''), ' ')) AS k_zip FROM postal_responses) q
  QUALIFY row_number() OVER (PARTITION BY k_name, k_addr1, k_addr2, k_city, k_state, k_zip ORDER BY fetched_at DESC, resp_id DESC) = 1
)
SELECT name, addr1, addr2, city, state, zip, resp_id,
  replace(replace(replace(replace(replace(regexp_extract(response_xml, '<FirmName>(.*?)</FirmName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_name, replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Address2>(.*?)</Address2>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_street, replace(replace(replace(replace(replace(regexp_extract(response_xml, '<City>(.*?)</City>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_city,
  replace(replace(replace(replace(replace(regexp_extract(response_xml, '<State>(.*?)</State>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_state, replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Zip5>(.*?)</Zip5>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_zip5, replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Zip4>(.*?)</Zip4>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS v_zip4
FROM k WHERE NOT contains(response_xml, '<Error>')
