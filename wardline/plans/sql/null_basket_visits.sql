-- Dispensing visits whose registered drug lines all have a NULL quantity.
SELECT hn, vn, vstdate, CAST(count(*) AS BIGINT) AS n_lines
FROM opitemrece
WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
GROUP BY hn, vn, vstdate
HAVING count(qty) = 0
