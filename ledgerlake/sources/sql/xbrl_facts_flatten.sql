-- Typed filing facts: DATE columns from yyyy-MM-dd text, upper-cased unit, every row kept.
SELECT cik_code, taxonomy, concept, upper(unit) AS unit, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_date, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS end_date,
       val, accn, fy, fp, form, CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS filed
FROM filing_facts
