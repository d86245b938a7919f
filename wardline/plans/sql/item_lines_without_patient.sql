-- Item lines with no patient number.
SELECT hn, vn, vstdate, icode, qty, unitprice, last_modified FROM opitemrece WHERE hn IS NULL
