-- Item lines equal in every column, entered two or more times.
SELECT hn, vn, vstdate, icode, qty, unitprice, last_modified, CAST(count(*) AS BIGINT) AS copies
FROM opitemrece
GROUP BY ALL
HAVING count(*) >= 2
