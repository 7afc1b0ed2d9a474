SELECT site_id, batch_id, n_scraped, coalesce(added, 0) AS n_added,
    CAST(
        coalesce(at_start, 0) - n_added
        + sum(coalesce(added, 0)) OVER (PARTITION BY site_id ORDER BY batch_id) AS BIGINT
    ) AS stored_before,
    stored_before + n_added AS stored_after
FROM (SELECT site_id, batch_id, count(*) AS n_scraped FROM fuel_batches GROUP BY ALL)
LEFT JOIN (
    SELECT site_id, batch_id, count(*) AS added
    FROM (SELECT * FROM unstored QUALIFY rank() OVER (PARTITION BY whole ORDER BY batch_id) = 1)
    GROUP BY ALL
) USING (site_id, batch_id)
LEFT JOIN (SELECT site_id, count(*) AS at_start FROM stored GROUP BY ALL) USING (site_id)
