"""DuckDB SQL stating what the checks of bills and goods return, over the source tables as views."""

from tillscope.plans.sales_sql import CURATED_CTE

QUARANTINE_EXPORT_LINES_SQL = "WITH " + CURATED_CTE + """
SELECT p.file_name, p.line_number, e.line_text,
       list_filter([CASE WHEN p.line_no IS NULL THEN 'line_no' END, CASE WHEN p.qty IS NULL THEN 'qty' END,
                    CASE WHEN p.unit_price IS NULL THEN 'unit_price' END, CASE WHEN p.ts IS NULL THEN 'ts' END],
                   lambda x: x IS NOT NULL) AS unreadable,
       p.rn = 1 AS kept,
       (SELECT arg_min(o.file_name, (o.file_name, o.line_number)) FROM parsed o
        WHERE o.store_id = p.store_id AND o.bill_no = p.bill_no AND o.line_no = p.line_no
          AND (p.qty IS NOT NULL OR o.qty IS NOT NULL) AND (p.unit_price IS NOT NULL OR o.unit_price IS NOT NULL)
          AND (p.ts IS NOT NULL OR o.ts IS NOT NULL)) AS repair_file
FROM ranked p JOIN till_exports e ON e.file_name = p.file_name AND e.line_number = p.line_number
WHERE p.line_no IS NULL OR p.qty IS NULL OR p.unit_price IS NULL OR p.ts IS NULL"""

DAMAGED_BILLS_SQL = "WITH " + CURATED_CTE + """,
bills AS (
    SELECT store_id, business_date, bill_no,
           coalesce(sum(revenue_amount), 0) AS goods,
           coalesce(sum(qty * unit_price) FILTER (WHERE line_type = 'TAX'), 0) AS tax,
           coalesce(sum(qty * unit_price) FILTER (WHERE line_type = 'TENDER'), 0) AS tendered,
           greatest(coalesce(max(line_no), 0), 0) - count(DISTINCT line_no) FILTER (WHERE line_no > 0) AS missing_lines,
           count(*) FILTER (WHERE line_no IS NULL OR qty IS NULL OR unit_price IS NULL) AS unreadable_lines
    FROM rev WHERE bill_no <> '' GROUP BY ALL
)
SELECT store_id, business_date, bill_no, goods, tax, tendered, tendered - goods - tax AS difference, missing_lines, unreadable_lines
FROM bills WHERE missing_lines > 0 OR unreadable_lines > 0 OR tendered - goods - tax <= -0.01"""

OVERCHARGED_GOODS_SQL = "WITH " + CURATED_CTE + """,
goods AS (
    SELECT store_id, business_date, bill_no, product_code, unit_price, sum(qty) AS qty
    FROM curated WHERE bill_no <> '' AND line_type IN ('SALE', 'VOID', 'RETURN') GROUP BY ALL HAVING sum(qty) > 0
),
priced AS (
    SELECT g.*, max(r.mrp) AS mrp
    FROM goods g JOIN products p ON p.product_code = g.product_code AND g.business_date BETWEEN p.valid_from AND p.valid_to
    JOIN price_revisions r ON r.product_sk = p.product_sk AND g.business_date BETWEEN r.effective_from AND r.effective_to
    GROUP BY ALL
)
SELECT *, qty * (unit_price - mrp) AS overcharge FROM priced WHERE unit_price > mrp"""

NET_CATEGORY_REVENUE_SQL = "WITH " + CURATED_CTE + """,
lines AS (
    SELECT r.store_id, r.business_date, r.bill_no, r.line_type, coalesce(r.revenue_amount, 0) AS amount,
           (SELECT arg_max(c.category_name, (p.valid_from, p.product_sk))
            FROM products p LEFT JOIN product_categories c USING (category_id)
            WHERE p.product_code = r.product_code AND r.business_date BETWEEN p.valid_from AND p.valid_to) AS category_name
    FROM rev r WHERE r.line_type IN ('SALE', 'RETURN', 'VOID', 'DISCOUNT')
),
bills AS (
    SELECT store_id, business_date, bill_no, sum(amount) FILTER (WHERE line_type <> 'DISCOUNT') AS goods,
           coalesce(sum(amount) FILTER (WHERE line_type = 'DISCOUNT'), 0) AS off
    FROM lines WHERE bill_no <> '' GROUP BY ALL
),
parts AS (
    SELECT l.store_id, l.business_date, l.category_name, l.amount AS gross,
           CASE WHEN b.goods > 0 THEN b.off::DOUBLE * l.amount::DOUBLE / b.goods::DOUBLE ELSE 0 END AS discount
    FROM lines l LEFT JOIN bills b USING (store_id, business_date, bill_no) WHERE l.line_type <> 'DISCOUNT'
    UNION ALL
    SELECT l.store_id, l.business_date, NULL, 0, l.amount::DOUBLE
    FROM lines l LEFT JOIN bills b USING (store_id, business_date, bill_no)
    WHERE l.line_type = 'DISCOUNT' AND coalesce(b.goods, 0) <= 0
)
SELECT store_id, year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month, category_name,
       sum(gross) AS gross_revenue, round(sum(discount), 6) AS discount, round(sum(gross)::DOUBLE + sum(discount), 6) AS net_revenue
FROM parts GROUP BY ALL"""
