-- Dispensing visits whose visit number has no non-NULL diagnosis code.
SELECT DISTINCT hn, vn, vstdate
FROM opitemrece o
WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
  AND NOT EXISTS (SELECT 1 FROM ovstdiag d WHERE d.vn = o.vn AND d.icd10 IS NOT NULL)
