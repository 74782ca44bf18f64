-- Quarters plus derived fourth quarters.
WITH q AS (WITH p AS (
  SELECT *, NOT coalesce(start_date IS NOT NULL AND (end_date - start_date) <= 100, false) AS is_cumulative
  FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cik_code, item, header
    ORDER BY filed NULLS LAST, end_date DESC NULLS LAST, concept, unit, accn, val) AS rn
  FROM (SELECT *, fp || '_' || CAST(fy AS VARCHAR) AS header FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cik_code, item, end_date
    ORDER BY (upper(form) LIKE '%/A') DESC, filed NULLS LAST, start_date NULLS LAST, concept, unit, accn, (fy IS NULL), val) AS rn
  FROM (SELECT ff.cik_code, cm.item, cm.statement_type, cm.sort_order_item, cm.additive, ff.taxonomy, ff.concept,
         upper(ff.unit) AS unit, CASE WHEN regexp_full_match(ff.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.start_date, '%Y-%m-%d')::DATE END AS start_date, CASE WHEN regexp_full_match(ff.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.end_date, '%Y-%m-%d')::DATE END AS end_date, ff.val, ff.accn,
         ff.fy, ff.fp, ff.form, CASE WHEN regexp_full_match(ff.filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.filed, '%Y-%m-%d')::DATE END AS filed
  FROM filing_facts ff
  JOIN (SELECT DISTINCT ON (taxonomy, concept) taxonomy, concept, statement_type, item, sort_order_item, additive FROM concept_map) cm
    USING (taxonomy, concept)
  WHERE upper(ff.form) IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A')))
  WHERE rn = 1) WHERE fy IS NOT NULL AND fp IS NOT NULL))
  WHERE rn = 1)
  WHERE NOT (statement_type IN ('Income Statement','Cash Flow Statement','Comprehensive Income') AND val IS NULL)),
y AS (
  SELECT *,
    max(CASE WHEN fp = 'Q1' THEN val END) OVER w AS q1,
    max(CASE WHEN fp = 'Q2' THEN val END) OVER w AS q2,
    bool_or(CASE WHEN fp = 'Q2' THEN is_cumulative END) OVER w AS q2c
  FROM p WINDOW w AS (PARTITION BY cik_code, item, fy))
SELECT cik_code, item, header, statement_type, unit, fy, fp, end_date, is_cumulative,
  CASE WHEN statement_type IN ('Income Statement','Cash Flow Statement','Comprehensive Income') AND coalesce(additive, true) AND fp = 'Q2' AND is_cumulative AND q1 IS NOT NULL THEN val - q1
       WHEN statement_type IN ('Income Statement','Cash Flow Statement','Comprehensive Income') AND coalesce(additive, true) AND fp = 'Q3' AND is_cumulative AND q2 IS NOT NULL AND q2c THEN val - q2
       WHEN statement_type IN ('Income Statement','Cash Flow Statement','Comprehensive Income') AND coalesce(additive, true) AND fp = 'Q3' AND is_cumulative AND q2 IS NOT NULL AND NOT q2c AND q1 IS NOT NULL THEN val - q1 - q2
       ELSE val END AS value,
  additive
FROM y),
w AS (
  SELECT *,
    max(CASE WHEN fp = 'Q1' THEN value END) OVER x AS v1,
    max(CASE WHEN fp = 'Q2' THEN value END) OVER x AS v2,
    max(CASE WHEN fp = 'Q3' THEN value END) OVER x AS v3,
    max(CASE WHEN fp = 'Q4' THEN 1 END) OVER x AS h4
  FROM q WINDOW x AS (PARTITION BY cik_code, item, fy))
SELECT cik_code, item, header, statement_type, unit, fy, fp, end_date, value, CAST(NULL AS VARCHAR) AS derived_tag FROM w
UNION ALL
SELECT cik_code, item, 'Q4_' || CAST(fy AS VARCHAR), statement_type, unit, fy, 'Q4', end_date, value - v1 - v2 - v3, 'Derived-Q4' FROM w
WHERE fp = 'FY' AND statement_type IN ('Income Statement','Cash Flow Statement','Comprehensive Income') AND coalesce(additive, true) AND v1 IS NOT NULL AND v2 IS NOT NULL
  AND v3 IS NOT NULL AND value IS NOT NULL AND h4 IS NULL
