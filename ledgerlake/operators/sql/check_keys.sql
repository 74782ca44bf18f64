-- NULL or repeated (symbol, date) keys among decoded bars.
SELECT symbol, date, count(*) AS row_count,
       CASE WHEN symbol IS NULL OR date IS NULL THEN 'null key' ELSE 'repeated key' END AS reason
FROM (SELECT symbol, CAST(to_timestamp(floor(t / 1000)) AT TIME ZONE 'UTC' AS DATE) AS date,
      CASE WHEN lower(CAST(o AS VARCHAR)) = 'nan' THEN NULL ELSE o END AS open, CASE WHEN lower(CAST(h AS VARCHAR)) = 'nan' THEN NULL ELSE h END AS high,
      CASE WHEN lower(CAST(l AS VARCHAR)) = 'nan' THEN NULL ELSE l END AS low, CASE WHEN lower(CAST(c AS VARCHAR)) = 'nan' THEN NULL ELSE c END AS close,
      CASE WHEN lower(CAST(v AS VARCHAR)) = 'nan' THEN NULL ELSE v END AS volume, landed_at FROM price_bars) GROUP BY symbol, date HAVING symbol IS NULL OR date IS NULL OR count(*) > 1
