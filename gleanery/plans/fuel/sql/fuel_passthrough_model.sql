SELECT site_id, region, product, count(*) AS n_points, any_value(gradient) AS slope,
    any_value(base) AS intercept,
    sqrt(avg((retail_ex_tax - base - gradient * wholesale) ** 2)) AS rmse
FROM (
    SELECT *, regr_slope(retail_ex_tax, wholesale) OVER market AS gradient,
        regr_intercept(retail_ex_tax, wholesale) OVER market AS base
    FROM side_by_side
    WHERE frequency = 'Weekly' AND wholesale > 0 AND wholesale < 400
        AND retail_ex_tax > 0 AND retail_ex_tax < 400
    WINDOW market AS (PARTITION BY site_id, region, product)
)
GROUP BY site_id, region, product
HAVING count(*) >= 8 AND count(DISTINCT wholesale) >= 2
