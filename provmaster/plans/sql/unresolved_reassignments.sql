-- Distinct edges with an unresolved end.
WITH ids AS (SELECT DISTINCT ENRLMT_ID AS id FROM enrollments WHERE ENRLMT_ID IS NOT NULL AND ENRLMT_ID <> ''),
  e AS (SELECT DISTINCT REASGN_BNFT_ENRLMT_ID AS reasgn_enrollment_id, RCV_BNFT_ENRLMT_ID AS rcv_enrollment_id FROM reassignments),
  f AS (SELECT e.*, reasgn_enrollment_id IN (SELECT id FROM ids) IS TRUE AS ind_resolved,
               rcv_enrollment_id IN (SELECT id FROM ids) IS TRUE AS bill_resolved FROM e)
SELECT * FROM f WHERE NOT ind_resolved OR NOT bill_resolved
