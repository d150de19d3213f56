-- The 25-column provider master.
WITH {shared}
SELECT * FROM master
