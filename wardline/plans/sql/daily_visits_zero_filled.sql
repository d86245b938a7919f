-- Visits and distinct patients per day from 2026-03-23 to 2026-05-02, empty days as 0.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-23', DATE '2026-05-03', INTERVAL 1 DAY) r(d)
)
SELECT days.day, CAST(count(o.vn) AS BIGINT) AS visits, CAST(count(DISTINCT o.hn) AS BIGINT) AS patients
FROM days LEFT JOIN ovst o ON o.vstdate = days.day
GROUP BY days.day
