-- Enrollments whose npi is not in the registry.
SELECT NPI AS npi, ENRLMT_ID AS enrollment_id, count(*) AS rows FROM enrollments
WHERE NPI NOT IN (SELECT npi FROM npi_registry) GROUP BY ALL
