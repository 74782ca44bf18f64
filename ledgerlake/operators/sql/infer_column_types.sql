-- Numeric, date or text per metric code.
SELECT metric_code,
  CASE WHEN n = 0 THEN 'text' WHEN not_numeric = 0 THEN 'numeric' WHEN not_date = 0 THEN 'date' ELSE 'text' END AS inferred_type,
  n AS non_null_values
FROM (SELECT metric_code,
        count(*) FILTER (WHERE value_number IS NOT NULL OR value_text IS NOT NULL) AS n,
        count(*) FILTER (WHERE (value_number IS NOT NULL OR value_text IS NOT NULL) AND NOT (value_number IS NOT NULL
          OR (CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(value_text) AS DOUBLE)) THEN TRY_CAST(trim(value_text) AS DOUBLE) END) IS NOT NULL OR lower(trim(value_text)) = 'nan')) AS not_numeric,
        count(*) FILTER (WHERE (value_number IS NOT NULL OR value_text IS NOT NULL) AND NOT coalesce(value_number IS NULL
          AND regexp_full_match(trim(value_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(value_text), '%Y-%m-%d') IS NOT NULL, false)) AS not_date
      FROM (SELECT symbol, metric_code, batch, value_number, value_text FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, metric_code ORDER BY batch, value_number NULLS FIRST, value_text NULLS FIRST) AS rn
  FROM (SELECT * FROM (SELECT symbol, batch, fetched_at, kv.key AS metric_code,
    CASE WHEN json_type(kv.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value_number,
    CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$')
         WHEN json_type(kv.value) IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN CAST(kv.value AS VARCHAR) END AS value_text
  FROM (SELECT lower(trim(symbol)) AS symbol, batch, fetched_at,
               unnest(map_entries(CAST(payload::JSON AS MAP(VARCHAR, JSON)))) AS kv
        FROM (SELECT * FROM screener_batches) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol, batch))) WHERE rn = 1) GROUP BY metric_code)
