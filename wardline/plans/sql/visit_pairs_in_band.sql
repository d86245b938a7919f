-- Ordered pairs of one patient's dispensing visits 20 to 100 days apart.
WITH v AS (
    SELECT DISTINCT hn, vn, vstdate FROM opitemrece
    WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
)
SELECT a.hn, a.vn, a.vstdate AS visit_date, b.vn AS prev_vn, b.vstdate AS prev_date,
       CAST(a.vstdate - b.vstdate AS INTEGER) AS gap_days
FROM v a JOIN v b ON a.hn = b.hn AND a.vstdate - b.vstdate BETWEEN 20 AND 100
