WITH dx AS (SELECT vn, list_sort(list(DISTINCT icd10)) AS dx_codes FROM ovstdiag WHERE icd10 IS NOT NULL GROUP BY vn)
SELECT v.vn, v.hn, v.vstdate AS visit_date,
       coalesce(nullif(v.hcode, ''), (SELECT min(hospitalcode) FROM opdconfig)) AS hoscode, t.export_code, dx.dx_codes,
       coalesce(len(list_filter(dx.dx_codes, lambda c: regexp_matches(c, '^(I1[0-5]|E1[0-4])[0-9]{0,2}$'))) > 0, false) AS in_cohort,
       (SELECT count(*) FROM doctor_operation p WHERE p.vn = v.vn) AS procedures,
       (SELECT count(DISTINCT i.icode) FROM opitemrece i WHERE i.vn = v.vn AND i.icode IN (SELECT icode FROM drugitems)) AS drugs,
       (SELECT coalesce(sum(coalesce(i.qty * i.unitprice, 0)), 0) FROM opitemrece i WHERE i.vn = v.vn) AS charge
FROM ovst v LEFT JOIN ovstist t USING (ovstist) LEFT JOIN dx ON dx.vn = v.vn
