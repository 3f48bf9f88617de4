-- Sale keys per day, by whether topic and table agree on them.
WITH logged AS (
    SELECT log_offset, transaction_id, date_trunc('second', record_time) AS inserted_at,
        product_id, category, quantity,
        (TRY_CAST(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_log
    WHERE transaction_id IS NOT NULL
), firsts AS (
    SELECT * FROM logged
    QUALIFY row_number() OVER (PARTITION BY transaction_id, inserted_at ORDER BY log_offset) = 1
)
SELECT inserted_at::DATE AS sale_date,
    CASE
        WHEN t.price IS NULL THEN 'only_log'
        WHEN l.log_offset IS NULL THEN 'only_table'
        WHEN l.product_id = t.product_id AND l.category = t.category
            AND l.quantity = t.quantity AND l.price = t.price THEN 'matched'
        ELSE 'differs'
    END AS status,
    count(*) AS sale_count, coalesce(sum(t.quantity * t.price::DECIMAL(28, 2)), 0) AS table_revenue
FROM firsts l FULL JOIN sales_transactions t USING (transaction_id, inserted_at)
GROUP BY ALL
