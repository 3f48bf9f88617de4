-- The sales table, plus the first valid record of each primary key that it lacks.
WITH logged AS (
    SELECT log_offset, transaction_id, date_trunc('second', record_time) AS inserted_at,
        product_id, category, quantity,
        (TRY_CAST(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_log
    WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, inserted_at, product_id, category, quantity, price FROM sales_transactions
UNION ALL
SELECT transaction_id, inserted_at, product_id, category, quantity, price
FROM logged ANTI JOIN sales_transactions USING (transaction_id, inserted_at)
WHERE length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
    AND quantity IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, inserted_at ORDER BY log_offset) = 1
