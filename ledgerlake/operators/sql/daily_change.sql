-- Percent change of close from the previous bar.
SELECT symbol, date, close, pc AS previous_close,
       CASE WHEN pc <> 0 THEN (round_even(((close - pc) / pc * 100) * 1000, 0) / 1000) END AS change
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM (SELECT symbol, date, open, high, low, close, volume, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, close DESC NULLS LAST) rn FROM (
    SELECT upper(trim(symbol)) AS symbol, CAST(to_timestamp(floor(t / 1000)) AT TIME ZONE 'UTC' AS DATE) AS date,
      CASE WHEN lower(CAST(o AS VARCHAR)) = 'nan' THEN NULL ELSE o END AS open, CASE WHEN lower(CAST(h AS VARCHAR)) = 'nan' THEN NULL ELSE h END AS high,
      CASE WHEN lower(CAST(l AS VARCHAR)) = 'nan' THEN NULL ELSE l END AS low, CASE WHEN lower(CAST(c AS VARCHAR)) = 'nan' THEN NULL ELSE c END AS close,
      CASE WHEN lower(CAST(v AS VARCHAR)) = 'nan' THEN NULL ELSE v END AS volume, landed_at
    FROM price_bars)) WHERE rn = 1))
