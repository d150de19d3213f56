-- Per organization, aligned lists of linked facilities.
WITH {shared}
SELECT npi, string_agg(ccn, '; ' ORDER BY ccn) AS linked_ccns,
  string_agg(coalesce(facility_name, ''), '; ' ORDER BY ccn) AS linked_ccn_names,
  string_agg(CAST(match_score AS VARCHAR), '; ' ORDER BY ccn) AS ccn_match_scores, count(*) AS link_count
FROM bridge_ccn GROUP BY npi
