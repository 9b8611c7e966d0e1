-- uses: current_bars
WITH judged AS (
    SELECT *, volume IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
              OR isnan(open_price) OR isnan(high_price) OR isnan(low_price) OR isnan(close_price) AS incomplete
    FROM current_bars
    JOIN (SELECT symbol, bar_date, count(DISTINCT fetched_at) AS fetches FROM price_bars GROUP BY ALL)
        USING (symbol, bar_date)
), symbols AS (
    SELECT symbol, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
           count(*) FILTER (fetches > 1) AS refetched_bars, count(*) FILTER (incomplete) AS incomplete_bars,
           count(*) FILTER (NOT incomplete AND (least(open_price, high_price, low_price, close_price) <= 0 OR volume < 0
                                                OR open_price NOT BETWEEN low_price AND high_price
                                                OR close_price NOT BETWEEN low_price AND high_price)) AS impossible_bars
    FROM judged GROUP BY symbol
)
SELECT symbol, bars, first_date, last_date, refetched_bars,
       (SELECT count(DISTINCT bar_date) FROM price_bars WHERE bar_date BETWEEN first_date AND last_date) - bars
           AS missing_days,
       incomplete_bars, impossible_bars
FROM symbols
