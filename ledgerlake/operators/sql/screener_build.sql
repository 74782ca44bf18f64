-- Long numeric screener metrics per company with descriptive fields, latest fetch per batch.
WITH d AS (SELECT symbol, batch, fetched_at, kv.key AS metric_code,
    CASE WHEN json_type(kv.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value_number,
    CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$')
         WHEN json_type(kv.value) IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN CAST(kv.value AS VARCHAR) END AS value_text
  FROM (SELECT lower(trim(symbol)) AS symbol, batch, fetched_at,
               unnest(map_entries(CAST(payload::JSON AS MAP(VARCHAR, JSON)))) AS kv
        FROM (SELECT * FROM screener_batches QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY lower(trim(symbol)), batch)) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')),
desc_ AS (SELECT symbol,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'sector') AS sector,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'industry') AS industry,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'marketCapGroup') AS market_cap_group,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'country') AS country,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'exchange') AS exchange,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'analystRating') AS analyst_rating,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'ma50vs200') AS ma50_vs_200d,
    max(CASE WHEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) <> '' AND lower(trim(coalesce(value_text, CAST(value_number AS VARCHAR)))) <> 'nan' THEN trim(coalesce(value_text, CAST(value_number AS VARCHAR))) END) FILTER (WHERE metric_code = 'tags') AS tags
  FROM d WHERE batch = 0 GROUP BY symbol),
m AS (SELECT symbol, metric_code, arg_min(num, batch) AS metric_value FROM (
        SELECT symbol, metric_code, batch, coalesce(CASE WHEN isfinite(value_number) THEN value_number END, (CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(value_text) AS DOUBLE)) THEN TRY_CAST(trim(value_text) AS DOUBLE) END)) AS num FROM d WHERE batch BETWEEN 1 AND 6)
      WHERE num IS NOT NULL GROUP BY symbol, metric_code)
SELECT m.symbol, sector, industry, market_cap_group, country, exchange, analyst_rating, ma50_vs_200d, tags,
       m.metric_code AS screener_metric, m.metric_value
FROM m LEFT JOIN desc_ USING (symbol)
