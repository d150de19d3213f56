-- Tables that several statements build on, as named queries over the source tables.
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY npi ORDER BY
        try_strptime(last_update, '%m/%d/%Y') DESC NULLS LAST, source_file DESC NULLS LAST,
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
          chr(1)))) DESC) AS rn
      FROM npi_registry) WHERE rn = 1),
dim_npi AS (
  SELECT npi, entity_type,
    CASE entity_type WHEN '1' THEN 'Individual (Type 1)' WHEN '2' THEN 'Organization (Type 2)' ELSE 'Unknown' END AS type_label,
    org_name,
    trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS individual_name,
    is_sole_prop, is_subpart, parent_lbn, addr1, city, state, zip,
    substr(replace(trim(coalesce(zip, ''), ' '), '-', ''), 1, 5) AS zip5,
    coalesce(CASE WHEN switch_1 = 'Y' AND code_1 IS NOT NULL THEN code_1 END, CASE WHEN switch_2 = 'Y' AND code_2 IS NOT NULL THEN code_2 END, CASE WHEN switch_3 = 'Y' AND code_3 IS NOT NULL THEN code_3 END, CASE WHEN switch_4 = 'Y' AND code_4 IS NOT NULL THEN code_4 END, CASE WHEN switch_5 = 'Y' AND code_5 IS NOT NULL THEN code_5 END, CASE WHEN switch_6 = 'Y' AND code_6 IS NOT NULL THEN code_6 END, CASE WHEN switch_7 = 'Y' AND code_7 IS NOT NULL THEN code_7 END, CASE WHEN switch_8 = 'Y' AND code_8 IS NOT NULL THEN code_8 END, CASE WHEN switch_9 = 'Y' AND code_9 IS NOT NULL THEN code_9 END, CASE WHEN switch_10 = 'Y' AND code_10 IS NOT NULL THEN code_10 END, CASE WHEN switch_11 = 'Y' AND code_11 IS NOT NULL THEN code_11 END, CASE WHEN switch_12 = 'Y' AND code_12 IS NOT NULL THEN code_12 END, CASE WHEN switch_13 = 'Y' AND code_13 IS NOT NULL THEN code_13 END, CASE WHEN switch_14 = 'Y' AND code_14 IS NOT NULL THEN code_14 END, CASE WHEN switch_15 = 'Y' AND code_15 IS NOT NULL THEN code_15 END, code_1) AS primary_taxonomy,
    CASE WHEN upper(trim(coalesce(ein, ''), ' ')) IN ('', '<UNAVAIL>', 'UNAVAIL', 'NA', 'N/A')
         THEN 'suppressed_unavail' ELSE 'present_unexpected' END AS tin_status
  FROM current_rows),
bridge AS (
  SELECT npi, code_1 AS taxonomy_code, coalesce(switch_1 = 'Y', false) AS is_primary, 1 AS slot FROM npi_registry WHERE code_1 IS NOT NULL
  UNION ALL SELECT npi, code_2 AS taxonomy_code, coalesce(switch_2 = 'Y', false) AS is_primary, 2 AS slot FROM npi_registry WHERE code_2 IS NOT NULL
  UNION ALL SELECT npi, code_3 AS taxonomy_code, coalesce(switch_3 = 'Y', false) AS is_primary, 3 AS slot FROM npi_registry WHERE code_3 IS NOT NULL
  UNION ALL SELECT npi, code_4 AS taxonomy_code, coalesce(switch_4 = 'Y', false) AS is_primary, 4 AS slot FROM npi_registry WHERE code_4 IS NOT NULL
  UNION ALL SELECT npi, code_5 AS taxonomy_code, coalesce(switch_5 = 'Y', false) AS is_primary, 5 AS slot FROM npi_registry WHERE code_5 IS NOT NULL
  UNION ALL SELECT npi, code_6 AS taxonomy_code, coalesce(switch_6 = 'Y', false) AS is_primary, 6 AS slot FROM npi_registry WHERE code_6 IS NOT NULL
  UNION ALL SELECT npi, code_7 AS taxonomy_code, coalesce(switch_7 = 'Y', false) AS is_primary, 7 AS slot FROM npi_registry WHERE code_7 IS NOT NULL
  UNION ALL SELECT npi, code_8 AS taxonomy_code, coalesce(switch_8 = 'Y', false) AS is_primary, 8 AS slot FROM npi_registry WHERE code_8 IS NOT NULL
  UNION ALL SELECT npi, code_9 AS taxonomy_code, coalesce(switch_9 = 'Y', false) AS is_primary, 9 AS slot FROM npi_registry WHERE code_9 IS NOT NULL
  UNION ALL SELECT npi, code_10 AS taxonomy_code, coalesce(switch_10 = 'Y', false) AS is_primary, 10 AS slot FROM npi_registry WHERE code_10 IS NOT NULL
  UNION ALL SELECT npi, code_11 AS taxonomy_code, coalesce(switch_11 = 'Y', false) AS is_primary, 11 AS slot FROM npi_registry WHERE code_11 IS NOT NULL
  UNION ALL SELECT npi, code_12 AS taxonomy_code, coalesce(switch_12 = 'Y', false) AS is_primary, 12 AS slot FROM npi_registry WHERE code_12 IS NOT NULL
  UNION ALL SELECT npi, code_13 AS taxonomy_code, coalesce(switch_13 = 'Y', false) AS is_primary, 13 AS slot FROM npi_registry WHERE code_13 IS NOT NULL
  UNION ALL SELECT npi, code_14 AS taxonomy_code, coalesce(switch_14 = 'Y', false) AS is_primary, 14 AS slot FROM npi_registry WHERE code_14 IS NOT NULL
  UNION ALL SELECT npi, code_15 AS taxonomy_code, coalesce(switch_15 = 'Y', false) AS is_primary, 15 AS slot FROM npi_registry WHERE code_15 IS NOT NULL),
enr AS (
  SELECT NPI AS npi, ENRLMT_ID AS enrollment_id, FIRST_NAME AS first_name, LAST_NAME AS last_name, ORG_NAME AS org_name FROM enrollments),
rel AS (
  SELECT DISTINCT i.npi AS ind_npi,
      trim(coalesce(i.first_name, '') || ' ' || coalesce(i.last_name, ''), ' ') AS ind_name,
      r.REASGN_BNFT_ENRLMT_ID AS reasgn_enrollment_id, b.npi AS bill_npi, b.org_name AS bill_org_name,
      r.RCV_BNFT_ENRLMT_ID AS rcv_enrollment_id
    FROM reassignments r
    LEFT JOIN enr i ON r.REASGN_BNFT_ENRLMT_ID = i.enrollment_id
    LEFT JOIN enr b ON r.RCV_BNFT_ENRLMT_ID = b.enrollment_id),
fac AS (
  SELECT PRVDR_NUM AS ccn, FAC_NAME AS name, ST_ADR AS addr, CITY_NAME AS city, STATE_CD AS state, ZIP_CD AS zip, PRVDR_CTGRY_CD AS category FROM facilities),
dim_ccn AS (
  SELECT ccn, name, addr, city, state, zip, substr(replace(trim(coalesce(zip, ''), ' '), '-', ''), 1, 5) AS zip5, category FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY name ASC NULLS LAST, addr ASC NULLS FIRST, city ASC NULLS FIRST,
        state ASC NULLS FIRST, zip ASC NULLS FIRST, category ASC NULLS FIRST) AS rn FROM fac) WHERE rn = 1),
f AS (
  SELECT ccn, name AS facility_name, zip5, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS f_norm, array_to_string(list_sort(list_filter(string_split(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t))), ' ') AS a FROM dim_ccn),
o AS (
  SELECT npi, org_name, zip5, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS o_norm, array_to_string(list_sort(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t))), ' ') AS b FROM dim_npi WHERE entity_type = '2'),
pairs AS (
  SELECT f.ccn, f.facility_name, f.zip5, f.f_norm, o.npi, o.org_name, o.o_norm, f.a, o.b,
      CASE WHEN length(f.a) + length(o.b) = 0 THEN 0.0 ELSE
        CAST(200 * (length(regexp_replace(f.a, '(.)', repeat('#', length(o.b)) || '\1', 'g') || repeat('#', length(o.b)))
          - levenshtein(regexp_replace(f.a, '(.)', repeat('#', length(o.b)) || '\1', 'g') || repeat('#', length(o.b)), o.b)) AS DOUBLE)
        / CAST(length(f.a) + length(o.b) AS DOUBLE) END AS match_score
    FROM f JOIN o ON f.zip5 = o.zip5 WHERE f.f_norm <> ''),
best AS (
  SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi ASC) AS rn FROM pairs) WHERE rn = 1),
bridge_ccn AS (
  SELECT ccn, facility_name, npi, match_score, 'name+zip5_fuzzy' AS match_method FROM best WHERE match_score >= 88),
tax AS (
  SELECT npi, string_agg(taxonomy_code || CASE WHEN is_primary THEN '*' ELSE '' END, '; '
             ORDER BY slot, taxonomy_code || CASE WHEN is_primary THEN '*' ELSE '' END) AS all_taxonomies,
           count(DISTINCT taxonomy_code) AS taxonomy_count
    FROM bridge GROUP BY npi),
outb AS (
  SELECT ind_npi AS npi,
      coalesce(array_to_string(list_sort(list_distinct(list(bill_npi) FILTER (WHERE bill_npi <> ''))), '; '), '') AS reassigns_to_billing_npis,
      coalesce(array_to_string(list_sort(list_distinct(list(bill_org_name) FILTER (WHERE bill_org_name <> ''))), '; '), '') AS reassigns_to_billing_orgs,
      count(DISTINCT bill_npi) FILTER (WHERE bill_npi <> '') AS reassignment_out_count
    FROM rel WHERE ind_npi IS NOT NULL AND bill_npi IS NOT NULL AND bill_npi <> '' GROUP BY ind_npi),
inb AS (
  SELECT bill_npi AS npi,
      array_to_string(list_sort(list_distinct(list(ind_npi))), '; ') AS receives_reassignment_from_npis,
      count(DISTINCT ind_npi) AS reassignment_in_count
    FROM rel WHERE ind_npi IS NOT NULL AND ind_npi <> '' AND bill_npi IS NOT NULL GROUP BY bill_npi),
links AS (
  SELECT npi, string_agg(ccn, '; ' ORDER BY ccn) AS linked_ccns,
      string_agg(coalesce(facility_name, ''), '; ' ORDER BY ccn) AS linked_ccn_names,
      string_agg(CAST(match_score AS VARCHAR), '; ' ORDER BY ccn) AS ccn_match_scores
    FROM bridge_ccn GROUP BY npi),
master AS (
  SELECT d.*, coalesce(t.all_taxonomies, '') AS all_taxonomies, CAST(coalesce(t.taxonomy_count, 0) AS BIGINT) AS taxonomy_count,
      coalesce(ob.reassigns_to_billing_npis, '') AS reassigns_to_billing_npis,
      coalesce(ob.reassigns_to_billing_orgs, '') AS reassigns_to_billing_orgs,
      CAST(coalesce(ob.reassignment_out_count, 0) AS BIGINT) AS reassignment_out_count,
      coalesce(ib.receives_reassignment_from_npis, '') AS receives_reassignment_from_npis,
      CAST(coalesce(ib.reassignment_in_count, 0) AS BIGINT) AS reassignment_in_count,
      coalesce(l.linked_ccns, '') AS linked_ccns, coalesce(l.linked_ccn_names, '') AS linked_ccn_names,
      coalesce(l.ccn_match_scores, '') AS ccn_match_scores
    FROM dim_npi d LEFT JOIN tax t USING (npi) LEFT JOIN outb ob USING (npi)
      LEFT JOIN inb ib USING (npi) LEFT JOIN links l USING (npi))
