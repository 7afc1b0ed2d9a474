SELECT d.site_id, d.ticker, panel_date, price,
    CAST(panel_date - quote_date AS INTEGER) AS age_days,
    price / lag(price, 1) OVER so_far AS growth_1d,
    price / lag(price, 30) OVER so_far AS growth_30d,
    price / max(price) OVER so_far AS of_peak
FROM (
    SELECT site_id, ticker,
        CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE)
            AS panel_date
    FROM share_prices
    GROUP BY site_id, ticker
) AS d
ASOF JOIN share_prices AS p
    ON d.site_id = p.site_id AND d.ticker = p.ticker AND panel_date >= quote_date
WINDOW so_far AS (PARTITION BY d.site_id, d.ticker ORDER BY panel_date)
