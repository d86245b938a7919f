-- Distinct patients and visits receiving registered drugs per day.
SELECT vstdate AS day, CAST(count(DISTINCT hn) AS BIGINT) AS patients,
       CAST(count(DISTINCT (hn, vn)) AS BIGINT) AS visits
FROM opitemrece
WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
GROUP BY vstdate
