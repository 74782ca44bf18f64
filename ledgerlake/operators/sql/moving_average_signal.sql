-- 50- and 200-day moving averages of close and their signal.
SELECT symbol, date, ma50, ma200,
       CASE WHEN ma50 > ma200 THEN 'Above' WHEN ma50 < ma200 THEN 'Below' END AS signal FROM (
  SELECT symbol, date,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
         THEN CAST(avg(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS ma50,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
         THEN CAST(avg(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS ma200
  FROM (SELECT symbol, date, open, high, low, close, volume, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, close DESC NULLS LAST) rn FROM (
    SELECT upper(trim(symbol)) AS symbol, CAST(to_timestamp(floor(t / 1000)) AT TIME ZONE 'UTC' AS DATE) AS date,
      CASE WHEN lower(CAST(o AS VARCHAR)) = 'nan' THEN NULL ELSE o END AS open, CASE WHEN lower(CAST(h AS VARCHAR)) = 'nan' THEN NULL ELSE h END AS high,
      CASE WHEN lower(CAST(l AS VARCHAR)) = 'nan' THEN NULL ELSE l END AS low, CASE WHEN lower(CAST(c AS VARCHAR)) = 'nan' THEN NULL ELSE c END AS close,
      CASE WHEN lower(CAST(v AS VARCHAR)) = 'nan' THEN NULL ELSE v END AS volume, landed_at
    FROM price_bars)) WHERE rn = 1))
