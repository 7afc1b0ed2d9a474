SELECT *,
    count(*) OVER (PARTITION BY region, product, report) AS n_peers,
    rank() OVER (PARTITION BY region, product, report ORDER BY price) - 1 AS n_cheaper,
    n_cheaper / n_peers AS share_cheaper
FROM observations
QUALIFY price_date = max(price_date) OVER (PARTITION BY site_id, region, product, report, frequency)
