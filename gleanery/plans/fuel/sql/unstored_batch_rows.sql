SELECT batch_id, scraped_at, site_id, region, price_date, price, report_year, product, report,
    frequency, url
FROM unstored
