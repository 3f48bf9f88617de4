-- Control totals of the sales table per day.
SELECT inserted_at::DATE AS sale_date, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transaction_ids, sum(quantity)::BIGINT AS units,
    sum(quantity * price::DECIMAL(28, 2)) AS revenue,
    min(inserted_at) AS first_at, max(inserted_at) AS last_at
FROM sales_transactions
GROUP BY ALL
