-- One value per company and metric code, lowest batch first.
SELECT symbol, metric_code, batch, value_number, value_text FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, metric_code ORDER BY batch, value_number NULLS FIRST, value_text NULLS FIRST) AS rn
  FROM (SELECT * FROM (SELECT symbol, batch, fetched_at, kv.key AS metric_code,
    CASE WHEN json_type(kv.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value_number,
    CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$')
         WHEN json_type(kv.value) IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN CAST(kv.value AS VARCHAR) END AS value_text
  FROM (SELECT lower(trim(symbol)) AS symbol, batch, fetched_at,
               unnest(map_entries(CAST(payload::JSON AS MAP(VARCHAR, JSON)))) AS kv
        FROM (SELECT * FROM screener_batches) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol, batch))) WHERE rn = 1
