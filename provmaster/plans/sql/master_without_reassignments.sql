-- Master reassignment columns with no reassignment source.
WITH {shared}
SELECT npi, '' AS reassigns_to_billing_npis, '' AS reassigns_to_billing_orgs, CAST(0 AS BIGINT) AS reassignment_out_count,
  '' AS receives_reassignment_from_npis, CAST(0 AS BIGINT) AS reassignment_in_count FROM dim_npi
