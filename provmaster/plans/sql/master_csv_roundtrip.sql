-- The master as text read back from CSV, empty fields as NULL.
WITH {shared}
SELECT nullif(CAST(npi AS VARCHAR), '') AS npi, nullif(CAST(entity_type AS VARCHAR), '') AS entity_type, nullif(CAST(type_label AS VARCHAR), '') AS type_label, nullif(CAST(org_name AS VARCHAR), '') AS org_name, nullif(CAST(individual_name AS VARCHAR), '') AS individual_name, nullif(CAST(is_sole_prop AS VARCHAR), '') AS is_sole_prop, nullif(CAST(is_subpart AS VARCHAR), '') AS is_subpart, nullif(CAST(parent_lbn AS VARCHAR), '') AS parent_lbn, nullif(CAST(addr1 AS VARCHAR), '') AS addr1, nullif(CAST(city AS VARCHAR), '') AS city, nullif(CAST(state AS VARCHAR), '') AS state, nullif(CAST(zip AS VARCHAR), '') AS zip, nullif(CAST(zip5 AS VARCHAR), '') AS zip5, nullif(CAST(primary_taxonomy AS VARCHAR), '') AS primary_taxonomy, nullif(CAST(tin_status AS VARCHAR), '') AS tin_status, nullif(CAST(all_taxonomies AS VARCHAR), '') AS all_taxonomies, nullif(CAST(taxonomy_count AS VARCHAR), '') AS taxonomy_count, nullif(CAST(reassigns_to_billing_npis AS VARCHAR), '') AS reassigns_to_billing_npis, nullif(CAST(reassigns_to_billing_orgs AS VARCHAR), '') AS reassigns_to_billing_orgs, nullif(CAST(reassignment_out_count AS VARCHAR), '') AS reassignment_out_count, nullif(CAST(receives_reassignment_from_npis AS VARCHAR), '') AS receives_reassignment_from_npis, nullif(CAST(reassignment_in_count AS VARCHAR), '') AS reassignment_in_count, nullif(CAST(linked_ccns AS VARCHAR), '') AS linked_ccns, nullif(CAST(linked_ccn_names AS VARCHAR), '') AS linked_ccn_names, nullif(CAST(ccn_match_scores AS VARCHAR), '') AS ccn_match_scores FROM master
