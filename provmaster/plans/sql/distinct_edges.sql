-- Distinct raw reassignment rows with their multiplicity.
SELECT REASGN_BNFT_ENRLMT_ID AS reasgn_enrollment_id, RCV_BNFT_ENRLMT_ID AS rcv_enrollment_id, count(*) AS rows
FROM reassignments GROUP BY ALL
