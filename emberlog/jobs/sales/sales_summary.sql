-- Sales per category and minute.
SELECT category, date_trunc('minute', inserted_at) AS window_start,
    date_trunc('minute', inserted_at) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(quantity * price::DECIMAL(28, 2)) AS revenue
FROM sales_transactions
GROUP BY ALL
