-- One chosen fact per filer, concept, unit and period, whatever the arrival order.
SELECT cik_code, taxonomy, concept, unit, start_date, end_date, val, accn, fy, fp, form, filed FROM (
  SELECT *, row_number() OVER (PARTITION BY cik_code, taxonomy, concept, unit, start_date, end_date
    ORDER BY (upper(trim(form)) LIKE '%/A') DESC, filed NULLS LAST, accn NULLS LAST, (fy IS NULL), val) AS rn
  FROM (SELECT cik_code, taxonomy, concept, upper(unit) AS unit, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_date, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS end_date,
               val, accn, fy, fp, form, CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS filed
        FROM filing_facts WHERE upper(trim(form)) IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A')))
WHERE rn = 1
