SELECT site_id, region, product, report, missing[1] AS gap_start, missing[-1] AS gap_end,
    CAST(len(missing) AS INTEGER) AS n_days, price_before, price AS price_after
FROM (
    SELECT *, [
        CAST(d AS DATE) FOR d IN range(day_before + 1, price_date, INTERVAL 1 DAY) IF isodow(d) < 6
    ] AS missing
    FROM (
        SELECT *, lag(price_date) OVER series AS day_before, lag(price) OVER series AS price_before
        FROM observations
        WHERE frequency = 'Daily'
        WINDOW series AS (PARTITION BY site_id, region, product, report ORDER BY price_date)
    )
)
WHERE len(missing) > 0
