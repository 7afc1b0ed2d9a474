, links AS (
    SELECT site_id, unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS linked
    FROM share_pairs
    WHERE correlation >= 0.7
),
reached AS (
    SELECT DISTINCT site_id, ticker, ticker AS member FROM equity_quotes
    UNION
    SELECT r.site_id, r.ticker, l.linked
    FROM reached AS r JOIN links AS l ON l.site_id = r.site_id AND l.ticker = r.member
)
SELECT site_id, ticker, min(member) AS group_ticker, count(*) AS group_size,
    coalesce(any_value(degree), 0) AS n_links
FROM reached
LEFT JOIN (
    SELECT site_id, ticker, count(*) AS degree FROM links GROUP BY ALL
) USING (site_id, ticker)
GROUP BY site_id, ticker
