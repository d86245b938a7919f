-- Item lines whose visit number is not in the visit table.
SELECT hn, vn, vstdate, icode, qty, unitprice, last_modified
FROM opitemrece o
WHERE NOT EXISTS (SELECT 1 FROM ovst v WHERE v.vn = o.vn)
