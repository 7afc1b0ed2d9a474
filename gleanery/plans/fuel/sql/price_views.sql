WITH stored AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM fuel_history
),
observations AS (
    SELECT site_id, region, product, report, frequency, price_date, max(price) AS price
    FROM stored
    WHERE region IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
side_by_side AS (
    SELECT site_id, region, product, frequency, price_date,
        max(price) FILTER (report = 'Retail') AS retail,
        max(price) FILTER (report = 'Retail excl tax') AS retail_ex_tax,
        max(price) FILTER (report = 'Wholesale') AS wholesale
    FROM observations
    WHERE report IN ('Retail', 'Retail excl tax', 'Wholesale')
    GROUP BY ALL
),
trimmed AS (
    SELECT * REPLACE (
        regexp_replace(date_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS date_text,
        regexp_replace(price_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS price_text
    )
    FROM fuel_batches
),
typed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
                THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE)
        END AS price_date,
        CASE
            WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(price_text AS DOUBLE)) THEN try_cast(price_text AS DOUBLE)
        END AS price
    FROM trimmed
),
scraped AS (
    SELECT *,
        (site_id, region, price_date, price, report_year, product, report, frequency, url) AS whole
    FROM typed
),
unstored AS (
    SELECT * FROM scraped
    WHERE NOT EXISTS (
        SELECT 1 FROM stored AS s
        WHERE whole IS NOT DISTINCT FROM (s.site_id, s.region, s.price_date, s.price,
            s.report_year, s.product, s.report, s.frequency, s.url)
    )
)
