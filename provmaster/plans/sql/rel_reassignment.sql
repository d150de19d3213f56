-- Reassignment edges resolved in both roles, distinct rows.
WITH {shared}
SELECT * FROM rel
