-- Screener values as finite numbers or NULL.
SELECT symbol, batch, fetched_at, metric_code, coalesce(CASE WHEN isfinite(value_number) THEN value_number END, (CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(value_text) AS DOUBLE)) THEN TRY_CAST(trim(value_text) AS DOUBLE) END)) AS number FROM (SELECT symbol, batch, fetched_at, kv.key AS metric_code,
    CASE WHEN json_type(kv.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value_number,
    CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$')
         WHEN json_type(kv.value) IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN CAST(kv.value AS VARCHAR) END AS value_text
  FROM (SELECT lower(trim(symbol)) AS symbol, batch, fetched_at,
               unnest(map_entries(CAST(payload::JSON AS MAP(VARCHAR, JSON)))) AS kv
        FROM (SELECT * FROM screener_batches) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'))
