SELECT site_id, region, product, report, frequency, price_date,
    CAST(row_number() OVER in_time AS INTEGER) AS version_no, price,
    scraped_at AS valid_from, lead(scraped_at) OVER in_time AS valid_to,
    coalesce(lead(sighting_no) OVER in_time, sightings + 1) - sighting_no AS n_sightings
FROM (
    SELECT *, row_number() OVER seen AS sighting_no, lag(price) OVER seen AS price_before,
        count(*) OVER (PARTITION BY series_day) AS sightings
    FROM (
        SELECT site_id, region, product, report, frequency, price_date, scraped_at,
            (site_id, region, product, report, frequency, price_date) AS series_day,
            max(price) AS price
        FROM typed
        WHERE region IS NOT NULL AND price_date IS NOT NULL
        GROUP BY ALL
    )
    WINDOW seen AS (PARTITION BY series_day ORDER BY scraped_at)
)
WHERE sighting_no = 1 OR price IS DISTINCT FROM price_before
WINDOW in_time AS (PARTITION BY series_day ORDER BY scraped_at)
