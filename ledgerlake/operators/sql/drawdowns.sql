-- Falls of more than 20 % from the highest close so far: each peak meets its first later close at or above it.
WITH bars AS (
  SELECT upper(trim(symbol)) AS symbol, make_date((t // 86400000)::INT) AS date, arg_max(c, (landed_at, o, h, l, c)) AS close
  FROM price_bars GROUP BY ALL HAVING close > 0
),
peaks AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS highest,
         lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close
  FROM bars QUALIFY close = highest AND next_close < close
),
recovered AS (
  SELECT p.symbol, p.date AS peak_date, p.close AS peak_close, min(b.date) AS recovery_date
  FROM peaks p LEFT JOIN bars b ON b.symbol = p.symbol AND b.date > p.date AND b.close >= p.close GROUP BY ALL
)
SELECT r.symbol, peak_date, peak_close, arg_min(b.date, (b.close, b.date)) AS trough_date, min(b.close) AS trough_close, recovery_date,
       (1 - min(b.close) / peak_close) * 100 AS fall_pct
FROM recovered r JOIN bars b ON b.symbol = r.symbol AND b.date > peak_date AND b.date < coalesce(recovery_date, DATE '9999-12-31')
GROUP BY r.symbol, peak_date, peak_close, recovery_date HAVING fall_pct > 20
