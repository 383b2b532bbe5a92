WITH earned AS (
    SELECT p.id, p.company_id,
           greatest(coalesce(abs(sum(m.quantity_change))::BIGINT * p.price, 0), 0)
               ::DECIMAL(38, 2) AS revenue
    FROM products p
    LEFT JOIN {{distinct_ledger}} m ON m.product_id = p.id AND m.transaction_type = 'sale'
    GROUP BY p.id, p.company_id, p.price
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER (PARTITION BY company_id) AS total
    FROM earned WINDOW best_first AS (PARTITION BY company_id ORDER BY revenue DESC, id)
)
SELECT id AS product_id, company_id, revenue, revenue_rank,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN revenue = 0 THEN 'C' WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
