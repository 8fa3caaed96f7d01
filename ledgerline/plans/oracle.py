"""DuckDB SQL stating the result of each query that SQL can state, by query name.

The SQL reads the input tables by name (order_lines, order_returns, region_managers,
batch_lines); each constant lives beside the code of its query.
"""

from ledgerline.operators import cleaning
from ledgerline.plans import analysis, audits, behaviour, dashboard, incremental, questions, sales_cube, stored_views, warehouse

ORACLE_SQL: dict[str, str] = {
    "attribute_conflicts": audits.CONFLICTING_ATTRIBUTES_SQL,
    "bought_together": behaviour.BOUGHT_TOGETHER_SQL,
    "customer_cohorts": behaviour.CUSTOMER_COHORTS_SQL,
    "sales_cube": sales_cube.SALES_CUBE_SQL,
    "publish_views": stored_views.CUSTOMER_KEY_TOTALS_SQL,
    "reconcile_load": audits.RECONCILED_LINES_SQL,
    "daily_changes": dashboard.DAILY_CHANGES_SQL,
    "dim_order_priority": warehouse.DIM_ORDER_PRIORITY_SQL,
    "dim_ship_mode": warehouse.DIM_SHIP_MODE_SQL,
    "dim_product": warehouse.DIM_PRODUCT_SQL,
    "dim_customer": warehouse.DIM_CUSTOMER_SQL,
    "dim_region": warehouse.DIM_REGION_SQL,
    "dim_manager": warehouse.DIM_MANAGER_SQL,
    "dim_organized_region": warehouse.DIM_ORGANIZED_REGION_SQL,
    "reject_lines": warehouse.REJECT_LINES_SQL,
    "full_warehouse_load": warehouse.TABLE_COUNTS_SQL,
    "load_warehouse": warehouse.TABLE_COUNTS_SQL,
    "canonical_members": warehouse.CANONICAL_PRODUCTS_SQL,
    "surrogate_keys": cleaning.DENSE_CUSTOMER_KEY_IDS_SQL,
    "orders_by_region": questions.ORDERS_BY_REGION_SQL,
    "orders_with_managers": questions.ORDERS_WITH_MANAGERS_SQL,
    "customer_totals": questions.CUSTOMER_TOTALS_SQL,
    "top_customers_in_region": questions.TOP_CUSTOMERS_IN_EAST_SQL,
    "top_subcategories": questions.TOP_SUBCATEGORIES_BY_LINES_SQL,
    "monthly_large_lines": questions.MONTHLY_LARGE_LINES_SQL,
    "monthly_averages": questions.MONTHLY_AVERAGES_SQL,
    "rank_subcategories": questions.RANK_SUBCATEGORIES_BY_SALES_SQL,
    "rank_subcategories_top5": questions.TOP5_SUBCATEGORY_SALES_RANKS_SQL,
    "rank_managers": questions.RANK_MANAGERS_BY_PROFIT_SQL,
    "rank_returned_subcategories": questions.RANK_RETURNED_SUBCATEGORIES_SQL,
    "rank_subcategories_by_lines": questions.RANK_SUBCATEGORIES_BY_LINES_SQL,
    "most_returned_subcategory": questions.MOST_RETURNED_SUBCATEGORY_SQL,
    "overview": dashboard.OVERVIEW_SQL,
    "overview_furniture": dashboard.OVERVIEW_FURNITURE_SQL,
    "overview_by_subcategory": dashboard.OVERVIEW_BY_TECHNOLOGY_SUBCATEGORY_SQL,
    "sales_by_region": dashboard.SALES_BY_REGION_OF_STATE_SQL,
    "sales_by_region_other_state": dashboard.SALES_BY_REGION_OF_OTHER_STATE_SQL,
    "sales_totals": dashboard.SALES_TOTALS_SQL,
    "sales_totals_state": dashboard.SALES_TOTALS_OF_STATE_SQL,
    "sales_totals_other_state": dashboard.SALES_TOTALS_OF_OTHER_STATE_SQL,
    "sales_totals_category": dashboard.SALES_TOTALS_OF_CATEGORY_SQL,
    "sales_totals_priority": dashboard.SALES_TOTALS_OF_PRIORITY_SQL,
    "lines_by_city": dashboard.LINES_BY_CITY_PREFIX_SQL,
    "lines_by_city_office_supplies": dashboard.LINES_BY_CITY_OFFICE_SUPPLIES_SQL,
    "delivery_listing": dashboard.DELIVERY_LISTING_SQL,
    "ship_cost_range": dashboard.SHIP_COST_RANGE_SQL,
    "profit_totals": dashboard.PROFIT_TOTALS_SQL,
    "profit_by_subcategory": dashboard.PROFIT_BY_SUBCATEGORY_SQL,
    "profit_by_subcategory_window": dashboard.PROFIT_BY_OFFICE_SUPPLIES_SUBCATEGORY_IN_WINDOW_SQL,
    "profit_by_subcategory_state": dashboard.PROFIT_BY_SUBCATEGORY_OF_STATE_SQL,
    "profit_subtotal_sum": dashboard.PROFIT_SUBTOTAL_SUM_SQL,
    "customer_purchases": dashboard.CUSTOMER_PURCHASES_BY_NAME_SQL,
    "customer_purchases_postal": dashboard.CUSTOMER_PURCHASES_BY_POSTAL_CODE_SQL,
    "orders_to_date": dashboard.ORDERS_TO_MARCH_FIRST_SQL,
    "orders_to_date_january": dashboard.ORDERS_IN_JANUARY_SQL,
    "fact_listing": dashboard.ORDER_DATES_SQL,
    "daily_sales": dashboard.DAILY_SALES_IN_RANGE_SQL,
    "daily_sales_days": dashboard.DAILY_SALES_ON_DAYS_SQL,
    "average_order_value": dashboard.AVERAGE_ORDER_VALUE_ON_DAY_SQL,
    "average_order_value_other_day": dashboard.AVERAGE_ORDER_VALUE_ON_OTHER_DAY_SQL,
    "lines_by_category": dashboard.LINES_BY_CATEGORY_IN_MAY_SQL,
    "customer_lookup": dashboard.CUSTOMER_LOOKUP_SQL,
    "dimension_check": dashboard.DIMENSION_CHECK_BY_PRIORITY_SQL,
    "dimension_check_segment": dashboard.DIMENSION_CHECK_BY_SEGMENT_SQL,
    "dimension_check_category": dashboard.DIMENSION_CHECK_BY_CATEGORY_SQL,
    "dimension_check_subcategory": dashboard.DIMENSION_CHECK_BY_SUBCATEGORY_SQL,
    "dimension_check_state": dashboard.DIMENSION_CHECK_BY_STATE_SQL,
    "orders_by_subcategory": dashboard.ORDERS_BY_SUBCATEGORY_SQL,
    "largest_sales": dashboard.LARGEST_TECHNOLOGY_SALES_SQL,
    "correlation_matrix": analysis.CORRELATION_MATRIX_SQL,
    "top_correlations": analysis.TOP_CORRELATIONS_SQL,
    "top_correlations_mirrored": analysis.TOP_CORRELATIONS_BOTH_ORDERS_SQL,
    "bottom_correlations": analysis.BOTTOM_CORRELATIONS_SQL,
    "top_customers": analysis.TOP_CUSTOMER_NAMES_SQL,
    "summary_by_priority": analysis.SUMMARY_BY_PRIORITY_SQL,
    "summary_by_segment": analysis.SUMMARY_BY_SEGMENT_SQL,
    "summary_by_category": analysis.SUMMARY_BY_CATEGORY_SQL,
    "summary_by_subcategory": analysis.SUMMARY_BY_SUBCATEGORY_SQL,
    "summary_by_state": analysis.SUMMARY_BY_STATE_SQL,
    "sales_distribution": analysis.SALES_BOX_PLOT_BY_CATEGORY_SQL,
    "lines_by_subcategory": analysis.LINES_BY_SUBCATEGORY_SQL,
    "monthly_order_trend": analysis.MONTHLY_LINE_TREND_SQL,
    "monthly_returns": analysis.MONTHLY_RETURNS_SQL,
    "cumulative_state_sales": analysis.CUMULATIVE_STATE_SALES_SQL,
    "state_sales_race": analysis.STATE_SALES_RACE_SQL,
    "trim_labels": cleaning.TRIMMED_LABELS_SQL,
    "pad_postal_code": cleaning.PADDED_POSTAL_CODES_SQL,
    "default_measures": cleaning.DEFAULTED_MEASURES_SQL,
    "flag_returns": cleaning.ORDER_RETURN_FLAGS_SQL,
    "delivery_days": cleaning.DELIVERY_DAYS_SQL,
    "impute_median": cleaning.MEASURE_MEDIAN_FILL_SQL,
    "null_audit": cleaning.NULL_COUNTS_SQL,
    "clean_order_id": incremental.BATCH_ORDER_IDS_SQL,
    "coerce_types": incremental.LENIENT_BATCH_FIELDS_SQL,
    "read_batch": incremental.TYPED_BATCH_LINES_SQL,
    "batch_dates": incremental.BATCH_DATES_SQL,
    "new_dates": incremental.DATES_MISSING_FROM_CALENDAR_SQL,
    "batch_dimensions": incremental.BATCH_MEMBER_CANDIDATES_SQL,
    "new_members": incremental.NEW_BATCH_CUSTOMERS_SQL,
    "resolve_keys": incremental.BATCH_KEY_FLAGS_SQL,
    "unmapped_counts": incremental.UNMAPPED_KEY_COUNTS_SQL,
    "split_unmapped": incremental.BATCH_LINE_ROUTES_SQL,
    "incremental_batch_load": incremental.LOADED_BATCH_LINES_SQL,
}
