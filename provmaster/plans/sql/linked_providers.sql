-- Providers linked to a facility.
WITH {shared}
SELECT npi, org_name, linked_ccns, ccn_match_scores FROM master WHERE linked_ccns <> ''
