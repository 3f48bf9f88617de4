-- The sales table after all changes of its feed.
WITH effects AS (
    SELECT transaction_id, product_id, category, quantity, price, inserted_at,
        NULL::BIGINT AS last_position, true AS stores
    FROM sales_transactions
    UNION ALL
    SELECT unnest(old_row), log_position, false FROM sales_changes WHERE op IN ('u', 'd')
    UNION ALL
    SELECT unnest(new_row), log_position, true FROM sales_changes WHERE op IN ('c', 'r', 'u')
), sales AS (
    SELECT * FROM effects
    WHERE transaction_id IS NOT NULL AND inserted_at IS NOT NULL
    QUALIFY stores AND 1 = row_number() OVER (
        PARTITION BY transaction_id, inserted_at ORDER BY last_position DESC NULLS LAST, stores DESC
    )
)
SELECT transaction_id, inserted_at, product_id, category, quantity, price, last_position FROM sales
