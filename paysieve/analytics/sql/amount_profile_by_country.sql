SELECT country, currency, count(*) AS payment_count, fsum(amount) AS volume,
       favg(amount) AS mean_amount, median(amount) AS median_amount, max(amount) AS max_amount,
       volume / nullif(fsum(volume) OVER (PARTITION BY currency), 0) AS volume_share
FROM payments
GROUP BY country, currency
