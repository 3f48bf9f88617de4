-- The five products with the most revenue per week and category.
WITH products AS (
    SELECT date_trunc('week', inserted_at)::DATE AS week_start, category, product_id,
        sum(quantity)::BIGINT AS units, sum(quantity * price::DECIMAL(28, 2)) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT week_start, category,
    row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id)::INTEGER AS place,
    product_id, units, revenue, sum(revenue) OVER (PARTITION BY week_start, category) AS category_revenue
FROM products
QUALIFY place <= 5
