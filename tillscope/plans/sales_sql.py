"""DuckDB SQL stating what the sales queries return, used to cross-check the Spark plans.

Each constant is a complete query over the source tables registered as views
under their own names (``till_exports``, ``products``, ...).
"""

# Data lines of every export file, conformed by header name (before de-duplication).
PARSED_LINES_CTE = r"""
cleaned AS (
    SELECT file_name, line_number,
           CASE WHEN line_number = 1
                THEN regexp_replace(regexp_replace(line_text, '\r+$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line_text, '\r+$', '') END AS t
    FROM till_exports
),
heads AS (
    SELECT file_name,
           CASE WHEN contains(t, ',') THEN ',' ELSE ';' END AS sep,
           list_transform(string_split(t, CASE WHEN contains(t, ',') THEN ',' ELSE ';' END),
               lambda c: CASE regexp_replace(c, '^\s+|\s+$', '', 'g')
                        WHEN 'item_code' THEN 'product_code' WHEN 'quantity' THEN 'qty'
                        WHEN 'rate' THEN 'unit_price' WHEN 'type' THEN 'line_type'
                        WHEN 'txn_time' THEN 'ts'
                        ELSE regexp_replace(c, '^\s+|\s+$', '', 'g') END) AS cols,
           nullif(regexp_extract(file_name, 'SALES_(S\d{2})_(\d{8})', 1), '') AS store_id,
           try_strptime(nullif(regexp_extract(file_name, 'SALES_(S\d{2})_(\d{8})', 2), ''), '%Y%m%d')::DATE AS business_date
    FROM cleaned WHERE line_number = 1
),
fields AS (
    SELECT c.file_name, c.line_number, h.store_id, h.business_date,
           string_split(c.t, h.sep) AS f, h.cols
    FROM cleaned c JOIN heads h USING (file_name)
    WHERE c.line_number > 1 AND c.t <> ''
),
raw_fields AS (
    SELECT file_name, line_number, store_id, business_date,
           f[list_position(cols, 'bill_no')] AS bill_no,
           regexp_replace(f[list_position(cols, 'line_no')], '^\s+|\s+$', '', 'g') AS line_no,
           regexp_replace(f[list_position(cols, 'product_code')], '^\s+|\s+$', '', 'g') AS product_code,
           regexp_replace(f[list_position(cols, 'qty')], '^\s+|\s+$', '', 'g') AS qty,
           regexp_replace(f[list_position(cols, 'unit_price')], '^\s+|\s+$', '', 'g') AS unit_price,
           upper(regexp_replace(f[list_position(cols, 'line_type')], '^\s+|\s+$', '', 'g')) AS line_type,
           regexp_replace(f[list_position(cols, 'ts')], '^\s+|\s+$', '', 'g') AS ts
    FROM fields
),
parsed AS (
    SELECT file_name, line_number::INTEGER AS line_number, store_id, business_date, bill_no,
           CASE WHEN regexp_full_match(line_no, '[+-]?[0-9]+') THEN TRY_CAST(line_no AS BIGINT) END AS line_no,
           product_code,
           CASE WHEN regexp_full_match(qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(qty AS DECIMAL(12,3)) END AS qty,
           CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(unit_price AS DECIMAL(12,2)) END AS unit_price,
           line_type,
           CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+')
                THEN make_timestamp(TRY_CAST(ts AS BIGINT) * 1000000)
                ELSE coalesce(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(ts, '%d-%m-%Y %H:%M:%S')) END AS ts
    FROM raw_fields
)"""

# Curated lines: the first copy of each (store_id, bill_no, line_no) by file name, then position.
CURATED_CTE = PARSED_LINES_CTE + r""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, bill_no, line_no ORDER BY file_name, line_number) AS rn
    FROM parsed
),
curated AS (
    SELECT store_id, business_date, bill_no, line_no, product_code, qty, unit_price, line_type, ts,
           bill_no || '|' || line_no::VARCHAR AS line_key,
           year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month,
           file_name, line_number
    FROM ranked WHERE rn = 1
),
rev AS (
    SELECT *, CASE WHEN line_type IN ('SALE', 'RETURN', 'DISCOUNT', 'VOID') THEN qty * unit_price ELSE 0 END AS revenue_amount
    FROM curated
)"""

PARSE_SALES_EXPORTS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_number, store_id, business_date, bill_no, line_no, product_code, qty, unit_price, line_type, ts
FROM parsed"""

INGEST_SALES_SQL = "WITH " + CURATED_CTE + """
SELECT store_id, business_date, bill_no, line_no, product_code, qty, unit_price, line_type, ts, line_key, year, month
FROM curated"""

INGEST_AUDIT_SQL = "WITH " + CURATED_CTE + r""",
files AS (SELECT DISTINCT file_name FROM till_exports),
raw_counts AS (SELECT file_name, count(*) AS n FROM cleaned WHERE line_number > 1 AND t <> '' GROUP BY file_name),
kept_counts AS (SELECT file_name, count(*) AS n FROM curated GROUP BY file_name)
SELECT f.file_name,
       regexp_extract(f.file_name, 'SALES_(S\d{2})_(\d{8})', 1) AS store_id,
       strptime(regexp_extract(f.file_name, 'SALES_(S\d{2})_(\d{8})', 2), '%Y%m%d')::DATE AS business_date,
       coalesce(r.n, 0)::BIGINT AS raw_rows, coalesce(k.n, 0)::BIGINT AS kept_rows,
       (coalesce(r.n, 0) - coalesce(k.n, 0))::BIGINT AS removed_rows
FROM files f LEFT JOIN raw_counts r USING (file_name) LEFT JOIN kept_counts k USING (file_name)"""

RESEND_CONFLICTS_SQL = "WITH " + CURATED_CTE + """,
joined AS (
    SELECT p.*, c.file_name AS kept_file, c.line_number AS kept_line, c.unit_price AS kept_unit_price,
           (p.file_name <> c.file_name OR p.line_number <> c.line_number) AS is_other,
           (p.product_code IS DISTINCT FROM c.product_code OR p.qty IS DISTINCT FROM c.qty
            OR p.unit_price IS DISTINCT FROM c.unit_price OR p.line_type IS DISTINCT FROM c.line_type
            OR p.ts IS DISTINCT FROM c.ts) AS differs
    FROM parsed p JOIN curated c
      ON p.store_id IS NOT DISTINCT FROM c.store_id AND p.bill_no IS NOT DISTINCT FROM c.bill_no
     AND p.line_no IS NOT DISTINCT FROM c.line_no
)
SELECT store_id, bill_no, line_no, count(*)::BIGINT AS copies,
       count(*) FILTER (WHERE is_other AND differs)::BIGINT AS conflicting_copies,
       any_value(kept_file) AS kept_file, any_value(kept_unit_price) AS kept_unit_price,
       max(unit_price) FILTER (WHERE is_other) AS max_other_unit_price
FROM joined GROUP BY store_id, bill_no, line_no
HAVING count(*) FILTER (WHERE is_other AND differs) > 0"""

KEY_UNIQUENESS_SQL = "WITH " + CURATED_CTE + """
SELECT count(*)::BIGINT AS rows, count(DISTINCT (store_id, bill_no, line_no))::BIGINT AS distinct_keys,
       count(*) = count(DISTINCT (store_id, bill_no, line_no)) AS is_unique
FROM curated"""

LINE_TYPE_COUNTS_SQL = "WITH " + CURATED_CTE + """
SELECT line_type, count(*)::BIGINT AS lines FROM curated GROUP BY line_type"""

BUILD_DIM_PRODUCT_SQL = """
SELECT product_sk, product_code, product_name, category_id, valid_from, valid_to, is_current FROM products"""

FACT_CTE = CURATED_CTE + """,
fact AS (
    SELECT r.store_id, strftime(r.business_date, '%Y%m%d')::INTEGER AS date_sk, p.product_sk, r.product_code,
           r.bill_no, r.line_no, r.qty, r.unit_price, r.revenue_amount::DECIMAL(25,5) AS revenue_amount,
           r.line_type, r.business_date
    FROM rev r LEFT JOIN products p
      ON r.product_code = p.product_code AND r.business_date BETWEEN p.valid_from AND p.valid_to
)"""

BUILD_FACT_SALES_SQL = "WITH " + FACT_CTE + """
SELECT * FROM fact"""

TABLE_COUNTS_SQL = "WITH " + FACT_CTE + """
SELECT (SELECT count(*) FROM stores)::BIGINT AS dim_store,
       (SELECT count(*) FROM product_categories)::BIGINT AS dim_category,
       (SELECT count(*) FROM products)::BIGINT AS dim_product,
       (SELECT count(*) FROM fact)::BIGINT AS fact_sales"""

STORE_MONTH_REVENUE_SQL = "WITH " + CURATED_CTE + """
SELECT 'S05' AS store_id, 2025 AS year, 10 AS month, count(*)::BIGINT AS lines,
       round(sum(revenue_amount), 2)::DECIMAL(38,2) AS revenue
FROM rev
WHERE store_id = 'S05' AND business_date >= DATE '2025-10-01' AND business_date < DATE '2025-11-01'"""

DASHBOARD_REVENUE_SQL = "WITH " + FACT_CTE + """
SELECT f.store_id, c.category_name, strftime(f.business_date, '%A') AS day_of_week,
       month(f.business_date)::INTEGER AS month_number,
       round(sum(f.revenue_amount), 2)::DECIMAL(38,2) AS revenue
FROM fact f JOIN products p ON f.product_sk = p.product_sk JOIN product_categories c ON p.category_id = c.category_id
GROUP BY ALL
ORDER BY month_number, store_id, category_name, day_of_week"""

LOOKUP_CTE = CURATED_CTE + """,
lookup AS (
    SELECT r.store_id, r.bill_no, r.line_no, r.product_code, r.business_date, p.product_sk, p.product_name,
           pr.selling_price AS historical_price, pr.effective_from, pr.effective_to, r.qty, r.unit_price, r.line_type
    FROM rev r
    JOIN products p ON r.product_code = p.product_code AND r.business_date BETWEEN p.valid_from AND p.valid_to
    JOIN price_revisions pr ON pr.product_sk = p.product_sk AND r.business_date BETWEEN pr.effective_from AND pr.effective_to
)"""

HISTORICAL_PRICE_LOOKUP_SQL = "WITH " + LOOKUP_CTE + """
SELECT store_id, bill_no, line_no, product_code, business_date, product_sk, product_name, historical_price,
       effective_from, effective_to
FROM lookup WHERE business_date >= DATE '2025-03-01' AND business_date < DATE '2025-04-01'"""

HISTORICAL_PRICE_REVENUE_SQL = "WITH " + LOOKUP_CTE + """
SELECT round(sum(CASE WHEN line_type IN ('SALE', 'RETURN', 'DISCOUNT', 'VOID') THEN qty * historical_price ELSE 0 END), 2)::DECIMAL(38,2)
           AS historical_revenue,
       count(*)::BIGINT AS lines
FROM lookup WHERE business_date >= DATE '2025-10-01' AND business_date < DATE '2025-11-01'"""

MONTHLY_CTE = CURATED_CTE + """,
monthly AS (
    SELECT month(business_date)::INTEGER AS month_number, strftime(business_date, '%B') AS month_name,
           count(*)::BIGINT AS lines, round(sum(revenue_amount), 2)::DECIMAL(18,2) AS pipeline_revenue
    FROM rev WHERE year(business_date) = 2025 GROUP BY ALL
)"""

MONTHLY_REVENUE_SQL = "WITH " + MONTHLY_CTE + """
SELECT * FROM monthly"""

RECONCILE_FINANCE_SQL = "WITH " + MONTHLY_CTE + r""",
finance AS (
    SELECT month, TRY_CAST(finance_revenue AS DECIMAL(18,2)) AS finance_revenue
    FROM finance_monthly WHERE regexp_full_match(finance_revenue, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT m.month_number, m.month_name, m.pipeline_revenue, f.finance_revenue,
       (f.finance_revenue - m.pipeline_revenue)::DECIMAL(18,2) AS difference,
       CASE WHEN abs(f.finance_revenue - m.pipeline_revenue) < 0.01 THEN 'MATCH'
            WHEN m.month_number = 3 THEN 'REVENUE DEFINITION DIFFERENCE'
            WHEN m.month_number = 7 THEN 'SOURCE-DATA ISSUE'
            ELSE 'INVESTIGATE PIPELINE' END AS classification
FROM monthly m JOIN finance f ON lower(m.month_name) = lower(f.month)
ORDER BY m.month_number, f.finance_revenue"""

UNRESOLVED_PRODUCT_LINES_SQL = "WITH " + CURATED_CTE + """
SELECT r.store_id, r.bill_no, r.line_no, r.product_code, r.business_date, r.line_type,
       CASE WHEN r.product_code IN (SELECT product_code FROM products) THEN 'outside validity' ELSE 'unknown code' END AS reason,
       r.revenue_amount::DECIMAL(25,5) AS revenue_amount
FROM rev r
WHERE r.line_type IN ('SALE', 'RETURN', 'VOID')
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = r.product_code
                  AND r.business_date BETWEEN p.valid_from AND p.valid_to)"""

PRODUCT_VERSION_OVERLAPS_SQL = """
SELECT a.product_code, a.product_sk AS sk_a, b.product_sk AS sk_b,
       greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to,
       (least(a.valid_to, b.valid_to) - greatest(a.valid_from, b.valid_from) + 1)::INTEGER AS overlap_days
FROM products a JOIN products b
  ON a.product_code = b.product_code AND a.product_sk < b.product_sk
 AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to"""

PRICE_INTERVAL_ISSUES_SQL = """
WITH seq AS (
    SELECT product_sk, revision_id AS prev_revision_id, effective_to AS prev_to,
           lead(revision_id) OVER w AS next_revision_id, lead(effective_from) OVER w AS next_from,
           lead(effective_to) OVER w AS next_to
    FROM price_revisions WINDOW w AS (PARTITION BY product_sk ORDER BY effective_from, revision_id)
)
SELECT product_sk, prev_revision_id, next_revision_id,
       CASE WHEN next_from > prev_to + 1 THEN 'gap' ELSE 'overlap' END AS issue,
       (CASE WHEN next_from > prev_to + 1 THEN next_from - prev_to - 1
             ELSE least(prev_to, next_to) - next_from + 1 END)::INTEGER AS days
FROM seq WHERE next_revision_id IS NOT NULL AND next_from <> prev_to + 1"""

STORE_MONTHLY_REVENUE_SQL = "WITH " + CURATED_CTE + """
SELECT store_id, year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month,
       count(*)::BIGINT AS lines, round(sum(revenue_amount), 2)::DECIMAL(38,2) AS revenue
FROM rev GROUP BY ALL"""

PRICE_BASIS_COMPARISON_SQL = "WITH " + LOOKUP_CTE + """
SELECT year(business_date)::INTEGER AS year, month(business_date)::INTEGER AS month, count(*)::BIGINT AS lines,
       round(sum(CASE WHEN line_type IN ('SALE', 'RETURN', 'VOID') THEN qty * unit_price ELSE 0 END), 2)::DECIMAL(38,2) AS till_revenue,
       round(sum(CASE WHEN line_type IN ('SALE', 'RETURN', 'VOID') THEN qty * historical_price ELSE 0 END), 2)::DECIMAL(38,2) AS list_revenue,
       (round(sum(CASE WHEN line_type IN ('SALE', 'RETURN', 'VOID') THEN qty * unit_price ELSE 0 END), 2)
        - round(sum(CASE WHEN line_type IN ('SALE', 'RETURN', 'VOID') THEN qty * historical_price ELSE 0 END), 2))::DECIMAL(38,2) AS difference
FROM lookup GROUP BY ALL"""

FEDERATED_CATEGORY_REVENUE_SQL = "WITH " + CURATED_CTE + """
SELECT r.store_id, c.category_name, round(sum(r.revenue_amount), 2)::DECIMAL(38,2) AS revenue
FROM rev r
JOIN products p ON r.product_code = p.product_code AND r.business_date BETWEEN p.valid_from AND p.valid_to
JOIN product_categories c ON p.category_id = c.category_id
WHERE r.store_id = 'S05' AND r.business_date >= DATE '2025-10-01' AND r.business_date < DATE '2025-11-01'
GROUP BY ALL ORDER BY revenue DESC"""

# Checksum of the curated lines: each row's columns encoded as 'N' (null) or
# 'V' || length || ':' || text, SHA-256 per row, the four 16-hex-digit slices
# summed over all rows, then SHA-256 of 'count:s0:s1:s2:s3'.
DATASET_CHECKSUM_SQL = "WITH " + CURATED_CTE + """,
encoded AS (
    SELECT sha256(concat(
        CASE WHEN store_id IS NULL THEN 'N' ELSE 'V' || length(store_id) || ':' || store_id END,
        CASE WHEN business_date IS NULL THEN 'N' ELSE 'V' || length(business_date::VARCHAR) || ':' || business_date::VARCHAR END,
        CASE WHEN bill_no IS NULL THEN 'N' ELSE 'V' || length(bill_no) || ':' || bill_no END,
        CASE WHEN line_no IS NULL THEN 'N' ELSE 'V' || length(line_no::VARCHAR) || ':' || line_no::VARCHAR END,
        CASE WHEN product_code IS NULL THEN 'N' ELSE 'V' || length(product_code) || ':' || product_code END,
        CASE WHEN qty IS NULL THEN 'N' ELSE 'V' || length(qty::VARCHAR) || ':' || qty::VARCHAR END,
        CASE WHEN unit_price IS NULL THEN 'N' ELSE 'V' || length(unit_price::VARCHAR) || ':' || unit_price::VARCHAR END,
        CASE WHEN line_type IS NULL THEN 'N' ELSE 'V' || length(line_type) || ':' || line_type END
    )) AS d
    FROM curated
),
sums AS (
    SELECT count(*)::BIGINT AS row_count,
           coalesce(sum(('0x' || substring(d, 1, 16))::UBIGINT::HUGEINT), 0) AS s0,
           coalesce(sum(('0x' || substring(d, 17, 16))::UBIGINT::HUGEINT), 0) AS s1,
           coalesce(sum(('0x' || substring(d, 33, 16))::UBIGINT::HUGEINT), 0) AS s2,
           coalesce(sum(('0x' || substring(d, 49, 16))::UBIGINT::HUGEINT), 0) AS s3
    FROM encoded
)
SELECT row_count, sha256(concat_ws(':', row_count::VARCHAR, s0::VARCHAR, s1::VARCHAR, s2::VARCHAR, s3::VARCHAR)) AS checksum
FROM sums"""
