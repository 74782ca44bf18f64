-- Discrete quarterly revenue per filer and its change against the previous available year.
WITH f AS (
  SELECT ff.cik_code, ff.fy, ff.fp, ff.form, ff.val, CASE WHEN regexp_full_match(ff.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.start_date, '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(ff.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.end_date, '%Y-%m-%d')::DATE END AS ed, CASE WHEN regexp_full_match(ff.filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.filed, '%Y-%m-%d')::DATE END AS fd
  FROM filing_facts ff JOIN (SELECT DISTINCT taxonomy, concept FROM concept_map WHERE item = 'Revenue') cm USING (taxonomy, concept)
  WHERE upper(ff.form) IN ('10-K','10-Q','10-K/A','10-Q/A') AND upper(ff.unit) = 'USD'
    AND ff.fy IS NOT NULL AND ff.fp IS NOT NULL AND ff.start_date IS NOT NULL),
c AS (SELECT *, CASE WHEN ed - sd <= 100 THEN 'q' ELSE 'ytd' END AS cls FROM f WHERE sd IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cik_code, fy, fp, cls
        ORDER BY (upper(form) LIKE '%/A') DESC, fd NULLS LAST, ed DESC NULLS LAST, val DESC) rn FROM c) WHERE rn = 1),
y AS (SELECT cik_code, fy,
        max(val) FILTER (WHERE fp = 'Q1' AND cls = 'q') AS q1,
        max(val) FILTER (WHERE fp = 'Q2' AND cls = 'q') AS q2q, max(val) FILTER (WHERE fp = 'Q2' AND cls = 'ytd') AS y2,
        max(val) FILTER (WHERE fp = 'Q3' AND cls = 'q') AS q3q, max(val) FILTER (WHERE fp = 'Q3' AND cls = 'ytd') AS y3,
        max(val) FILTER (WHERE fp = 'FY' AND cls = 'ytd') AS fyv
      FROM b GROUP BY cik_code, fy),
z AS (SELECT cik_code, fy, q1, coalesce(q2q, y2 - q1) AS q2, coalesce(q3q, y3 - y2) AS q3, fyv FROM y),
r AS (SELECT cik_code, fy AS fiscal_year, 'Q1' AS fiscal_quarter, q1 AS value FROM z
      UNION ALL SELECT cik_code, fy, 'Q2', q2 FROM z
      UNION ALL SELECT cik_code, fy, 'Q3', q3 FROM z
      UNION ALL SELECT cik_code, fy, 'Q4', fyv - q1 - q2 - q3 FROM z),
v AS (SELECT *, lag(value) OVER (PARTITION BY cik_code, fiscal_quarter ORDER BY fiscal_year) AS p FROM r WHERE value IS NOT NULL)
SELECT cik_code, fiscal_year, fiscal_quarter, value, p AS previous_year_value, CASE WHEN p <> 0 THEN (sign(((value) - (p)) / abs(p) * 100) * floor(abs(((value) - (p)) / abs(p) * 100) * 10000 + 0.5) / 10000) END AS yoy_percent_change FROM v
