-- Visits without a date or dated after report day 2026-05-02.
SELECT vn, hn, vstdate, hcode, CASE WHEN vstdate IS NULL THEN 'no_date' ELSE 'future' END AS problem
FROM ovst
WHERE vstdate IS NULL OR vstdate > DATE '2026-05-02'
