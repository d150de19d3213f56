-- Raw edges looked up in both roles, repeats kept.
SELECT r.REASGN_BNFT_ENRLMT_ID AS reasgn_enrollment_id, r.RCV_BNFT_ENRLMT_ID AS rcv_enrollment_id,
  i.NPI AS ind_npi, i.FIRST_NAME AS ind_first_name, i.LAST_NAME AS ind_last_name, b.NPI AS bill_npi, b.ORG_NAME AS bill_org_name
FROM reassignments r
LEFT JOIN enrollments i ON r.REASGN_BNFT_ENRLMT_ID = i.ENRLMT_ID
LEFT JOIN enrollments b ON r.RCV_BNFT_ENRLMT_ID = b.ENRLMT_ID
