SELECT site_id, region, product, report, price_date, price AS monthly_price,
    count(*) FILTER (frequency = 'Daily') OVER same_month AS n_daily,
    avg(price) FILTER (frequency = 'Daily') OVER same_month AS daily_mean,
    count(*) FILTER (frequency = 'Weekly') OVER same_month AS n_weekly,
    avg(price) FILTER (frequency = 'Weekly') OVER same_month AS weekly_mean,
    price / nullif(coalesce(daily_mean, weekly_mean), 0) AS ratio
FROM observations
WINDOW same_month AS (
    PARTITION BY site_id, region, product, report, date_trunc('month', price_date)
)
QUALIFY frequency = 'Monthly'
