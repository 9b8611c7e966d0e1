-- The last fetched bar of each symbol and date.
SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
