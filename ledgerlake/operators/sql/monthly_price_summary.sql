-- Monthly price summary per company.
WITH p AS (WITH b AS (SELECT symbol, date, open, high, low, close, volume, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, close DESC NULLS LAST) rn FROM (
    SELECT upper(trim(symbol)) AS symbol, CAST(to_timestamp(floor(t / 1000)) AT TIME ZONE 'UTC' AS DATE) AS date,
      CASE WHEN lower(CAST(o AS VARCHAR)) = 'nan' THEN NULL ELSE o END AS open, CASE WHEN lower(CAST(h AS VARCHAR)) = 'nan' THEN NULL ELSE h END AS high,
      CASE WHEN lower(CAST(l AS VARCHAR)) = 'nan' THEN NULL ELSE l END AS low, CASE WHEN lower(CAST(c AS VARCHAR)) = 'nan' THEN NULL ELSE c END AS close,
      CASE WHEN lower(CAST(v AS VARCHAR)) = 'nan' THEN NULL ELSE v END AS volume, landed_at
    FROM price_bars)) WHERE rn = 1),
r AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM b),
v AS (SELECT *, CASE WHEN pc <> 0 AND close / pc > 0 THEN ln(close / pc) END AS lr FROM r),
w AS (SELECT *, count(lr) OVER x AS n, stddev_samp(lr) OVER x AS sd FROM v
      WINDOW x AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
SELECT w.symbol, w.date, w.open, w.high, w.low, w.close, w.volume,
       c.company_name, c.sector, c.industry, c.market_cap_group, c.country, c.analyst_rating, c.ma50_vs_200d,
       w.close AS adjusted_close,
       CASE WHEN w.pc <> 0 THEN (round_even(((w.close - w.pc) / w.pc * 100) * 1000, 0) / 1000) END AS change,
       round_even(w.close * w.volume / 10, 0) * 10 AS dollar_volume,
       CASE WHEN w.n = 252 THEN (round_even((w.sd * sqrt(252)) * 10000, 0) / 10000) END AS volatility_past_year
FROM w LEFT JOIN companies c ON c.symbol = w.symbol)
SELECT m.symbol, c.company_name, c.sector, c.industry, c.market_cap_group, c.country, m.month_start_date,
       m.average_adjusted_close, m.average_volume, m.average_dollar_volume, m.monthly_high_low_range_volatility
FROM (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start_date,
             avg(adjusted_close) AS average_adjusted_close, avg(volume) AS average_volume,
             avg(dollar_volume) AS average_dollar_volume, max(high) - min(low) AS monthly_high_low_range_volatility
      FROM p GROUP BY ALL) m
LEFT JOIN companies c ON c.symbol = m.symbol
