-- The taxonomy bridge sorted by npi and slot.
WITH {shared}
SELECT * FROM bridge ORDER BY npi, slot
