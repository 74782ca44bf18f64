-- One fact per filer, item and period end.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cik_code, item, end_date
    ORDER BY (upper(form) LIKE '%/A') DESC, filed NULLS LAST, start_date NULLS LAST, concept, unit, accn, (fy IS NULL), val) AS rn
  FROM (SELECT ff.cik_code, cm.item, cm.statement_type, cm.sort_order_item, cm.additive, ff.taxonomy, ff.concept,
         upper(ff.unit) AS unit, CASE WHEN regexp_full_match(ff.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.start_date, '%Y-%m-%d')::DATE END AS start_date, CASE WHEN regexp_full_match(ff.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.end_date, '%Y-%m-%d')::DATE END AS end_date, ff.val, ff.accn,
         ff.fy, ff.fp, ff.form, CASE WHEN regexp_full_match(ff.filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ff.filed, '%Y-%m-%d')::DATE END AS filed
  FROM filing_facts ff
  JOIN (SELECT DISTINCT ON (taxonomy, concept) taxonomy, concept, statement_type, item, sort_order_item, additive FROM concept_map) cm
    USING (taxonomy, concept)
  WHERE upper(ff.form) IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A')))
  WHERE rn = 1
