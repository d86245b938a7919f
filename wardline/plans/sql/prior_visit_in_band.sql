-- Each dispensing visit's latest same-patient dispensing visit 20 to 100 days earlier.
WITH v AS (
    SELECT DISTINCT hn, vn, vstdate FROM opitemrece
    WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
),
pairs AS (
    SELECT a.hn, a.vn, a.vstdate AS visit_date, b.vn AS prev_vn, b.vstdate AS prev_date,
           CAST(a.vstdate - b.vstdate AS INTEGER) AS gap_days,
           row_number() OVER (PARTITION BY a.hn, a.vn, a.vstdate ORDER BY b.vstdate DESC, b.vn DESC) AS rn
    FROM v a JOIN v b ON a.hn = b.hn AND a.vstdate - b.vstdate BETWEEN 20 AND 100
)
SELECT hn, vn, visit_date, prev_vn, prev_date, gap_days FROM pairs WHERE rn = 1
