SELECT *, CAST(row_number() OVER (
    PARTITION BY site_id, ticker ORDER BY round(correlation, 9) DESC, partner
) AS INTEGER) AS position
FROM (
    SELECT site_id, unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner,
        n_days, correlation
    FROM share_pairs
    WHERE correlation IS NOT NULL
)
QUALIFY position <= 5
