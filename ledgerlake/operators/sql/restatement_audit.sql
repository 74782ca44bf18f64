-- Facts whose amendment changed the original value.
WITH f AS (SELECT cik_code, taxonomy, concept, upper(unit) AS unit, start_date, end_date, val, accn, filed,
                  CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS fd, upper(form) LIKE '%/A' AS amended
           FROM filing_facts WHERE upper(form) IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A')),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cik_code, taxonomy, concept, unit, start_date, end_date
        ORDER BY fd NULLS FIRST, accn NULLS FIRST) rn FROM f WHERE NOT amended) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cik_code, taxonomy, concept, unit, start_date, end_date
        ORDER BY fd DESC NULLS LAST, accn DESC NULLS LAST) rn FROM f WHERE amended) WHERE rn = 1)
SELECT o.cik_code, o.taxonomy, o.concept, o.unit, o.start_date, o.end_date, o.val AS original_value, a.val AS amended_value,
       o.filed AS original_filed, a.filed AS amended_filed, CASE WHEN o.val <> 0 THEN (sign(((a.val) - (o.val)) / abs(o.val) * 100) * floor(abs(((a.val) - (o.val)) / abs(o.val) * 100) * 10000 + 0.5) / 10000) END AS change_pct
FROM o JOIN a ON o.cik_code = a.cik_code AND o.taxonomy = a.taxonomy AND o.concept = a.concept AND o.unit = a.unit
  AND o.start_date IS NOT DISTINCT FROM a.start_date AND o.end_date IS NOT DISTINCT FROM a.end_date
WHERE o.val <> a.val
