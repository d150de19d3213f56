-- One row per filled taxonomy slot of every registry row.
WITH {shared}
SELECT * FROM bridge
