-- Validity intervals of each fact's values, from report-form rows with a valid filing date.
WITH filed AS (
  SELECT cik_code, taxonomy, concept, upper(unit) AS unit, start_date, end_date,
         try_strptime(filed, '%Y-%m-%d')::DATE AS day,
         arg_max(val, (upper(form) LIKE '%/A', accn, val)) AS val,
         arg_max(accn, (upper(form) LIKE '%/A', accn, val)) AS accn
  FROM filing_facts
  WHERE upper(form) IN ('10-K', '10-Q', '20-F', '40-F', '10-K/A', '10-Q/A', '20-F/A', '40-F/A')
    AND isfinite(val) AND try_strptime(filed, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
),
starts AS (
  SELECT * FROM filed
  WINDOW fact AS (PARTITION BY cik_code, taxonomy, concept, unit, start_date, end_date ORDER BY day)
  QUALIFY lag(val) OVER fact IS DISTINCT FROM val
)
SELECT cik_code, taxonomy, concept, unit, start_date, end_date, day AS valid_from,
       (lead(day) OVER (PARTITION BY cik_code, taxonomy, concept, unit, start_date, end_date ORDER BY day) - 1)::DATE AS valid_to,
       val, accn
FROM starts
