-- Registry rows failing each validity check.
WITH f AS (SELECT
    NOT coalesce(regexp_full_match(npi, '[0-9]{10}'), false) AS npi_format,
    coalesce(regexp_full_match(npi, '[0-9]{10}'), false) AND NOT CASE WHEN coalesce(regexp_full_match(npi, '[0-9]{10}'), false) THEN (list_sum(list_transform(range(1, 16), lambda i: CASE WHEN i % 2 = 0 THEN (CASE WHEN 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) > 9 THEN 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) - 9 ELSE 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) END) ELSE (ascii(substr('80840' || npi, 16 - i, 1)) - 48) END)) % 10 = 0) ELSE true END AS npi_check_digit,
    entity_type IS NOT NULL AND entity_type NOT IN ('', '1', '2') AS entity_type_other,
    NOT coalesce(regexp_full_match(substr(replace(trim(coalesce(zip, ''), ' '), '-', ''), 1, 5), '[0-9]{5}'), false) AS zip_unusable,
    (code_1 IS NOT NULL OR code_2 IS NOT NULL OR code_3 IS NOT NULL OR code_4 IS NOT NULL OR code_5 IS NOT NULL OR code_6 IS NOT NULL OR code_7 IS NOT NULL OR code_8 IS NOT NULL OR code_9 IS NOT NULL OR code_10 IS NOT NULL OR code_11 IS NOT NULL OR code_12 IS NOT NULL OR code_13 IS NOT NULL OR code_14 IS NOT NULL OR code_15 IS NOT NULL) AND (CASE WHEN switch_1 = 'Y' AND code_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_2 = 'Y' AND code_2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_3 = 'Y' AND code_3 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_4 = 'Y' AND code_4 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_5 = 'Y' AND code_5 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_6 = 'Y' AND code_6 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_7 = 'Y' AND code_7 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_8 = 'Y' AND code_8 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_9 = 'Y' AND code_9 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_10 = 'Y' AND code_10 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_11 = 'Y' AND code_11 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_12 = 'Y' AND code_12 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_13 = 'Y' AND code_13 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_14 = 'Y' AND code_14 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_15 = 'Y' AND code_15 IS NOT NULL THEN 1 ELSE 0 END) = 0 AS no_primary,
    (CASE WHEN switch_1 = 'Y' AND code_1 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_2 = 'Y' AND code_2 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_3 = 'Y' AND code_3 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_4 = 'Y' AND code_4 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_5 = 'Y' AND code_5 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_6 = 'Y' AND code_6 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_7 = 'Y' AND code_7 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_8 = 'Y' AND code_8 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_9 = 'Y' AND code_9 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_10 = 'Y' AND code_10 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_11 = 'Y' AND code_11 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_12 = 'Y' AND code_12 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_13 = 'Y' AND code_13 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_14 = 'Y' AND code_14 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN switch_15 = 'Y' AND code_15 IS NOT NULL THEN 1 ELSE 0 END) >= 2 AS many_primary,
    ((switch_1 IS NOT NULL AND code_1 IS NULL) OR (switch_2 IS NOT NULL AND code_2 IS NULL) OR (switch_3 IS NOT NULL AND code_3 IS NULL) OR (switch_4 IS NOT NULL AND code_4 IS NULL) OR (switch_5 IS NOT NULL AND code_5 IS NULL) OR (switch_6 IS NOT NULL AND code_6 IS NULL) OR (switch_7 IS NOT NULL AND code_7 IS NULL) OR (switch_8 IS NOT NULL AND code_8 IS NULL) OR (switch_9 IS NOT NULL AND code_9 IS NULL) OR (switch_10 IS NOT NULL AND code_10 IS NULL) OR (switch_11 IS NOT NULL AND code_11 IS NULL) OR (switch_12 IS NOT NULL AND code_12 IS NULL) OR (switch_13 IS NOT NULL AND code_13 IS NULL) OR (switch_14 IS NOT NULL AND code_14 IS NULL) OR (switch_15 IS NOT NULL AND code_15 IS NULL)) AS switch_without_code,
    upper(trim(coalesce(ein, ''), ' ')) NOT IN ('', '<UNAVAIL>', 'UNAVAIL', 'NA', 'N/A') AS tin_present,
    (entity_type = '1' AND last_name IS NULL) OR (entity_type = '2' AND org_name IS NULL) AS name_missing
  FROM npi_registry)
SELECT * FROM (UNPIVOT (SELECT count_if(npi_format) AS npi_format, count_if(npi_check_digit) AS npi_check_digit,
  count_if(entity_type_other) AS entity_type_other, count_if(zip_unusable) AS zip_unusable,
  count_if(no_primary) AS no_primary, count_if(many_primary) AS many_primary,
  count_if(switch_without_code) AS switch_without_code, count_if(tin_present) AS tin_present,
  count_if(coalesce(name_missing, false)) AS name_missing FROM f)
  ON COLUMNS(*) INTO NAME "check" VALUE failing_rows)
