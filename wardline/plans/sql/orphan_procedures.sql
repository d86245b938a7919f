-- Procedure rows whose visit number is not in the visit table.
SELECT doctor_operation_id, vn, icd9, doctor, begin_datetime
FROM doctor_operation p
WHERE NOT EXISTS (SELECT 1 FROM ovst v WHERE v.vn = p.vn)
