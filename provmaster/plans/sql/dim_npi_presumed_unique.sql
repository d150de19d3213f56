-- Standardized registry rows, every row kept.
SELECT npi, entity_type,
    CASE entity_type WHEN '1' THEN 'Individual (Type 1)' WHEN '2' THEN 'Organization (Type 2)' ELSE 'Unknown' END AS type_label,
    org_name,
    trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS individual_name,
    is_sole_prop, is_subpart, parent_lbn, addr1, city, state, zip,
    substr(replace(trim(coalesce(zip, ''), ' '), '-', ''), 1, 5) AS zip5,
    coalesce(CASE WHEN switch_1 = 'Y' AND code_1 IS NOT NULL THEN code_1 END, CASE WHEN switch_2 = 'Y' AND code_2 IS NOT NULL THEN code_2 END, CASE WHEN switch_3 = 'Y' AND code_3 IS NOT NULL THEN code_3 END, CASE WHEN switch_4 = 'Y' AND code_4 IS NOT NULL THEN code_4 END, CASE WHEN switch_5 = 'Y' AND code_5 IS NOT NULL THEN code_5 END, CASE WHEN switch_6 = 'Y' AND code_6 IS NOT NULL THEN code_6 END, CASE WHEN switch_7 = 'Y' AND code_7 IS NOT NULL THEN code_7 END, CASE WHEN switch_8 = 'Y' AND code_8 IS NOT NULL THEN code_8 END, CASE WHEN switch_9 = 'Y' AND code_9 IS NOT NULL THEN code_9 END, CASE WHEN switch_10 = 'Y' AND code_10 IS NOT NULL THEN code_10 END, CASE WHEN switch_11 = 'Y' AND code_11 IS NOT NULL THEN code_11 END, CASE WHEN switch_12 = 'Y' AND code_12 IS NOT NULL THEN code_12 END, CASE WHEN switch_13 = 'Y' AND code_13 IS NOT NULL THEN code_13 END, CASE WHEN switch_14 = 'Y' AND code_14 IS NOT NULL THEN code_14 END, CASE WHEN switch_15 = 'Y' AND code_15 IS NOT NULL THEN code_15 END, code_1) AS primary_taxonomy,
    CASE WHEN upper(trim(coalesce(ein, ''), ' ')) IN ('', '<UNAVAIL>', 'UNAVAIL', 'NA', 'N/A')
         THEN 'suppressed_unavail' ELSE 'present_unexpected' END AS tin_status
  FROM npi_registry
