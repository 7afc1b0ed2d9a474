SELECT site_id, url, count(*) AS n_rows, count(DISTINCT s) AS n_distinct_rows,
    count(DISTINCT region) AS n_regions, count(*) - count(price) AS n_missing_prices,
    min(price_date) AS first_date, max(price_date) AS last_date
FROM stored AS s
GROUP BY site_id, url
