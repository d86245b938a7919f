WITH visits AS (
  SELECT DISTINCT hn, vn, vstdate FROM opitemrece
  WHERE hn IS NOT NULL AND vstdate <= DATE '2026-05-02' AND icode IN (SELECT icode FROM drugitems)),
latest AS (SELECT *, row_number() OVER (PARTITION BY hn ORDER BY vstdate DESC, vn DESC) AS k FROM visits)
SELECT l.hn, l.vn AS last_vn, l.vstdate AS last_date, DATE '2026-05-02' - l.vstdate AS days_since,
       CASE WHEN v.vn IS NOT NULL THEN coalesce(nullif(v.hcode, ''), (SELECT min(hospitalcode) FROM opdconfig)) END AS hoscode
FROM latest l LEFT JOIN ovst v ON v.vn = l.vn
WHERE k = 1 AND l.vstdate < DATE '2026-05-02' - 100 AND l.hn IN (
  SELECT hn FROM visits JOIN ovstdiag USING (vn) WHERE regexp_matches(icd10, '^(I1[0-5]|E1[0-4])[0-9]{0,2}$'))
