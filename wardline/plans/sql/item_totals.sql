-- Total quantity per patient, visit, day and registered drug.
SELECT hn, vn, vstdate, icode, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(count(*) AS BIGINT) AS n_lines
FROM opitemrece
WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
GROUP BY hn, vn, vstdate, icode
