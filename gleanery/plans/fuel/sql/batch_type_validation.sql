SELECT *, NOT bool_or(bad_date OR bad_price) OVER (PARTITION BY batch_id) AS batch_passes_strict
FROM (
    SELECT batch_id, site_id, region, price_date, price, report_year, product, report, frequency,
        url,
        price_date IS NULL AND coalesce(date_text, '') <> '' AS bad_date,
        price IS NULL AND coalesce(price_text, '') <> '' AS bad_price
    FROM typed
)
