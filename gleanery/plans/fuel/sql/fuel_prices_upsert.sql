SELECT site_id, region, product, report, frequency, price_date,
    coalesce(winner.price, started.price) AS price, scraped_at, batch_id,
    CASE
        WHEN started.price IS NULL THEN 'inserted'
        WHEN winner.price <> started.price THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM observations AS started
FULL JOIN (
    SELECT * FROM typed
    WHERE region IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, region, product, report, frequency, price_date
        ORDER BY scraped_at DESC, batch_id DESC, price DESC
    ) = 1
) AS winner USING (site_id, region, product, report, frequency, price_date)
