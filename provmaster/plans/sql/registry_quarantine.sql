-- Quarantined registry rows with the first failing reason.
SELECT npi, source_file, reason FROM (SELECT npi, source_file,
  CASE WHEN NOT coalesce(regexp_full_match(npi, '[0-9]{10}'), false) THEN 'npi_format'
       WHEN NOT (list_sum(list_transform(range(1, 16), lambda i: CASE WHEN i % 2 = 0 THEN (CASE WHEN 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) > 9 THEN 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) - 9 ELSE 2 * (ascii(substr('80840' || npi, 16 - i, 1)) - 48) END) ELSE (ascii(substr('80840' || npi, 16 - i, 1)) - 48) END)) % 10 = 0) THEN 'npi_check_digit'
       WHEN entity_type IS NOT NULL AND entity_type NOT IN ('', '1', '2') THEN 'entity_type_other' END AS reason
  FROM npi_registry) WHERE reason IS NOT NULL
