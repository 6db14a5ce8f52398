SELECT
    category,
    count(*) AS line_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (SELECT category, ln(nullif(unit_price, 0) / catalog_price) AS x, ln(quantity) AS y FROM ${order_lines})
WHERE x IS NOT NULL
GROUP BY category
