-- Every fact with the first rule it fails.
SELECT cik_code, taxonomy, concept, unit, end_date, accn, fy, fp, form, reason IS NULL AS accepted, reason FROM (
  SELECT f.*, CASE
    WHEN upper(form) NOT IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A') OR form IS NULL THEN 'bad form'
    WHEN CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END IS NULL OR CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(filed, '%Y-%m-%d')::DATE END IS NULL
      OR (start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END IS NULL OR CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END > CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END)) THEN 'bad date'
    WHEN fy IS NULL OR fp IS NULL THEN 'no period'
    WHEN NOT EXISTS (SELECT 1 FROM concept_map c WHERE c.taxonomy = f.taxonomy AND c.concept = f.concept) THEN 'unmapped'
    WHEN val IS NULL OR isnan(val) OR isinf(val) THEN 'bad value'
  END AS reason
  FROM filing_facts f)
