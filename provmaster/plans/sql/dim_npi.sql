-- One standardized row per npi: the most recently updated registry row.
WITH {shared}
SELECT * FROM dim_npi
