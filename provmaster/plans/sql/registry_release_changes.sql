-- Each npi touched by weekly files: new, changed or unchanged.
WITH full_file AS (SELECT min(source_file) AS name FROM npi_registry),
  wk AS (SELECT * FROM npi_registry WHERE source_file <> (SELECT name FROM full_file)),
  fl AS (SELECT * FROM npi_registry WHERE source_file = (SELECT name FROM full_file)),
  l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY
        try_strptime(last_update, '%m/%d/%Y') DESC NULLS LAST,
        source_file DESC NULLS LAST,
        md5(concat_ws(chr(31), coalesce(addr1, chr(1)), coalesce(city, chr(1)), coalesce(code_1, chr(1)),
          coalesce(code_10, chr(1)), coalesce(code_11, chr(1)), coalesce(code_12, chr(1)),
          coalesce(code_13, chr(1)), coalesce(code_14, chr(1)), coalesce(code_15, chr(1)), coalesce(code_2,
          chr(1)), coalesce(code_3, chr(1)), coalesce(code_4, chr(1)), coalesce(code_5, chr(1)),
          coalesce(code_6, chr(1)), coalesce(code_7, chr(1)), coalesce(code_8, chr(1)), coalesce(code_9,
          chr(1)), coalesce(deactivation_date, chr(1)), coalesce(ein, chr(1)), coalesce(entity_type,
          chr(1)), coalesce(enumeration_date, chr(1)), coalesce(first_name, chr(1)), coalesce(is_sole_prop,
          chr(1)), coalesce(is_subpart, chr(1)), coalesce(last_name, chr(1)), coalesce(last_update,
          chr(1)), coalesce(npi, chr(1)), coalesce(org_name, chr(1)), coalesce(parent_lbn, chr(1)),
          coalesce(replacement_npi, chr(1)), coalesce(source_file, chr(1)), coalesce(state, chr(1)),
          coalesce(switch_1, chr(1)), coalesce(switch_10, chr(1)), coalesce(switch_11, chr(1)),
          coalesce(switch_12, chr(1)), coalesce(switch_13, chr(1)), coalesce(switch_14, chr(1)),
          coalesce(switch_15, chr(1)), coalesce(switch_2, chr(1)), coalesce(switch_3, chr(1)),
          coalesce(switch_4, chr(1)), coalesce(switch_5, chr(1)), coalesce(switch_6, chr(1)),
          coalesce(switch_7, chr(1)), coalesce(switch_8, chr(1)), coalesce(switch_9, chr(1)), coalesce(zip,
          chr(1)))) DESC) AS rn FROM wk) WHERE rn = 1),
  cnt AS (SELECT npi, count(*) AS weekly_rows FROM wk GROUP BY npi)
SELECT l.npi,
  CASE WHEN NOT EXISTS (SELECT 1 FROM fl f WHERE f.npi = l.npi) THEN 'new'
       WHEN EXISTS (SELECT 1 FROM fl f WHERE f.npi = l.npi AND f.npi IS NOT DISTINCT FROM l.npi AND f.entity_type IS NOT DISTINCT FROM l.entity_type AND f.replacement_npi IS NOT DISTINCT FROM l.replacement_npi AND f.ein IS NOT DISTINCT FROM l.ein AND f.org_name IS NOT DISTINCT FROM l.org_name AND f.last_name IS NOT DISTINCT FROM l.last_name AND f.first_name IS NOT DISTINCT FROM l.first_name AND f.addr1 IS NOT DISTINCT FROM l.addr1 AND f.city IS NOT DISTINCT FROM l.city AND f.state IS NOT DISTINCT FROM l.state AND f.zip IS NOT DISTINCT FROM l.zip AND f.enumeration_date IS NOT DISTINCT FROM l.enumeration_date AND f.deactivation_date IS NOT DISTINCT FROM l.deactivation_date AND f.is_sole_prop IS NOT DISTINCT FROM l.is_sole_prop AND f.is_subpart IS NOT DISTINCT FROM l.is_subpart AND f.parent_lbn IS NOT DISTINCT FROM l.parent_lbn AND f.code_1 IS NOT DISTINCT FROM l.code_1 AND f.switch_1 IS NOT DISTINCT FROM l.switch_1 AND f.code_2 IS NOT DISTINCT FROM l.code_2 AND f.switch_2 IS NOT DISTINCT FROM l.switch_2 AND f.code_3 IS NOT DISTINCT FROM l.code_3 AND f.switch_3 IS NOT DISTINCT FROM l.switch_3 AND f.code_4 IS NOT DISTINCT FROM l.code_4 AND f.switch_4 IS NOT DISTINCT FROM l.switch_4 AND f.code_5 IS NOT DISTINCT FROM l.code_5 AND f.switch_5 IS NOT DISTINCT FROM l.switch_5 AND f.code_6 IS NOT DISTINCT FROM l.code_6 AND f.switch_6 IS NOT DISTINCT FROM l.switch_6 AND f.code_7 IS NOT DISTINCT FROM l.code_7 AND f.switch_7 IS NOT DISTINCT FROM l.switch_7 AND f.code_8 IS NOT DISTINCT FROM l.code_8 AND f.switch_8 IS NOT DISTINCT FROM l.switch_8 AND f.code_9 IS NOT DISTINCT FROM l.code_9 AND f.switch_9 IS NOT DISTINCT FROM l.switch_9 AND f.code_10 IS NOT DISTINCT FROM l.code_10 AND f.switch_10 IS NOT DISTINCT FROM l.switch_10 AND f.code_11 IS NOT DISTINCT FROM l.code_11 AND f.switch_11 IS NOT DISTINCT FROM l.switch_11 AND f.code_12 IS NOT DISTINCT FROM l.code_12 AND f.switch_12 IS NOT DISTINCT FROM l.switch_12 AND f.code_13 IS NOT DISTINCT FROM l.code_13 AND f.switch_13 IS NOT DISTINCT FROM l.switch_13 AND f.code_14 IS NOT DISTINCT FROM l.code_14 AND f.switch_14 IS NOT DISTINCT FROM l.switch_14 AND f.code_15 IS NOT DISTINCT FROM l.code_15 AND f.switch_15 IS NOT DISTINCT FROM l.switch_15) THEN 'unchanged'
       ELSE 'changed' END AS status,
  cnt.weekly_rows
FROM l JOIN cnt USING (npi)
