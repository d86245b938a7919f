-- Visit numbers whose registered drug lines fall on two or more days.
SELECT hn, vn, CAST(count(DISTINCT vstdate) AS BIGINT) AS days, min(vstdate) AS first_day, max(vstdate) AS last_day
FROM opitemrece
WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
GROUP BY hn, vn
HAVING count(DISTINCT vstdate) >= 2
