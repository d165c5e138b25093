"""Each sales query against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from tillscope.plans import sales
from tillscope.plans import sales_sql as Q

from .conftest import assert_same_rows, duck_for

CASES = [
    ("parse_sales_exports", Q.PARSE_SALES_EXPORTS_SQL),
    ("ingest_sales", Q.INGEST_SALES_SQL),
    ("ingest_audit", Q.INGEST_AUDIT_SQL),
    ("resend_conflicts", Q.RESEND_CONFLICTS_SQL),
    ("key_uniqueness", Q.KEY_UNIQUENESS_SQL),
    ("dataset_checksum", Q.DATASET_CHECKSUM_SQL),
    ("line_type_counts", Q.LINE_TYPE_COUNTS_SQL),
    ("build_dim_product", Q.BUILD_DIM_PRODUCT_SQL),
    ("build_fact_sales", Q.BUILD_FACT_SALES_SQL),
    ("table_counts", Q.TABLE_COUNTS_SQL),
    ("store_month_revenue", Q.STORE_MONTH_REVENUE_SQL),
    ("dashboard_revenue", Q.DASHBOARD_REVENUE_SQL),
    ("historical_price_lookup", Q.HISTORICAL_PRICE_LOOKUP_SQL),
    ("historical_price_revenue", Q.HISTORICAL_PRICE_REVENUE_SQL),
    ("monthly_revenue", Q.MONTHLY_REVENUE_SQL),
    ("reconcile_finance", Q.RECONCILE_FINANCE_SQL),
    ("unresolved_product_lines", Q.UNRESOLVED_PRODUCT_LINES_SQL),
    ("product_version_overlaps", Q.PRODUCT_VERSION_OVERLAPS_SQL),
    ("price_interval_issues", Q.PRICE_INTERVAL_ISSUES_SQL),
    ("store_monthly_revenue", Q.STORE_MONTHLY_REVENUE_SQL),
    ("price_basis_comparison", Q.PRICE_BASIS_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_query_matches_sql(spark, name, sql, folder):
    import os

    from .conftest import data_root

    path = os.path.join(data_root(), folder)
    con = duck_for(path)
    assert_same_rows(getattr(sales, name)(spark, path), con, sql)
