SELECT *, median(price) OVER peers AS median_price, count(*) OVER peers AS n_peers
FROM observations
WINDOW peers AS (PARTITION BY region, product, report, date_trunc('month', price_date))
QUALIFY n_peers >= 5 AND (price > 2 * median_price OR price < median_price / 2)
