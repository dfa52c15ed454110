WITH points AS (
    SELECT country, ln(amount) AS y, created_at::DATE - min(created_at::DATE) OVER () AS x
    FROM payments WHERE amount > 0
),
centered AS (
    SELECT y - avg(y) OVER (PARTITION BY country) AS y, x - avg(x) OVER (PARTITION BY country) AS x
    FROM points
),
slope AS (SELECT coalesce(sum(x * y) / nullif(sum(x * x), 0), 0) FROM centered)
SELECT country, count(*) AS payment_count, exp(avg(y) - (FROM slope) * avg(x)) AS base_amount,
       exp((FROM slope)) AS daily_factor
FROM points
GROUP BY country
