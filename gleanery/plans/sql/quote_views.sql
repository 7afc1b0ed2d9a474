WITH RECURSIVE standing_quotes AS (
    SELECT * FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
            CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
            CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
            CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
            CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
        )
        FROM equity_quotes
    )
    QUALIFY row_number() OVER (
        PARTITION BY site_id, ticker, quote_date
        ORDER BY received_at DESC, close_price DESC NULLS LAST, adj_close DESC NULLS LAST,
            open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
            volume DESC NULLS LAST
    ) = 1
),
share_prices AS (
    SELECT site_id, ticker, quote_date, adj_close AS price,
        price / lag(adj_close) OVER (PARTITION BY site_id, ticker ORDER BY quote_date) - 1 AS gain
    FROM standing_quotes
    WHERE adj_close > 0
),
share_pairs AS (
    SELECT site_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
        CASE
            WHEN min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) THEN corr(a.gain, b.gain)
        END AS correlation
    FROM share_prices AS a JOIN share_prices AS b USING (site_id, quote_date)
    WHERE a.ticker < b.ticker AND a.gain IS NOT NULL AND b.gain IS NOT NULL
    GROUP BY site_id, a.ticker, b.ticker
    HAVING count(*) >= 30
)
