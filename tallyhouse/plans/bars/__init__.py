"""Bar chain jobs: a sales warehouse and reports on glass usage, stock and prices."""

from tallyhouse.plans.bars.appends import append_feeds_to_warehouse
from tallyhouse.plans.bars.catalog import (
    catalog_by_initial,
    catalog_first_match,
    catalog_search,
    explode_catalog_responses,
    upsert_drink_catalog,
)
from tallyhouse.plans.bars.forecast import forecast_glass_demand
from tallyhouse.plans.bars.increments import incremental_sales_load, refresh_daily_usage
from tallyhouse.plans.bars.loads import ingest_feed_files, load_unknown_feed
from tallyhouse.plans.bars.prices import (
    daily_takings_vs_list_price,
    first_prices,
    price_history,
    suspect_list_prices,
)
from tallyhouse.plans.bars.quality import (
    check_foreign_keys,
    check_not_null,
    check_unique_keys,
    feed_delays,
    feed_sequence_gaps,
    reconcile_sales_to_report,
    suggest_name_fixes,
)
from tallyhouse.plans.bars.sales import (
    approx_frequent_drinks,
    drink_counts_by_bar,
    sales_fact,
)
from tallyhouse.plans.bars.scripts import run_analyst_sql, run_report_script
from tallyhouse.plans.bars.stock import (
    glass_dimension,
    stock_fact,
    upsert_stock_recounts,
)
from tallyhouse.plans.bars.usage import (
    daily_usage_vs_stock,
    glass_purchase_plan,
    glass_transfer_plan,
    peak_glasses_in_use,
    shortage_streaks,
    usage_vs_stock_as_of,
)
from tallyhouse.plans.bars.warehouse import build_warehouse, drink_dimension

__all__ = [
    "append_feeds_to_warehouse",
    "approx_frequent_drinks",
    "build_warehouse",
    "catalog_by_initial",
    "catalog_first_match",
    "catalog_search",
    "check_foreign_keys",
    "check_not_null",
    "check_unique_keys",
    "daily_takings_vs_list_price",
    "daily_usage_vs_stock",
    "drink_counts_by_bar",
    "drink_dimension",
    "explode_catalog_responses",
    "feed_delays",
    "feed_sequence_gaps",
    "first_prices",
    "forecast_glass_demand",
    "glass_dimension",
    "glass_purchase_plan",
    "glass_transfer_plan",
    "incremental_sales_load",
    "ingest_feed_files",
    "load_unknown_feed",
    "peak_glasses_in_use",
    "price_history",
    "reconcile_sales_to_report",
    "refresh_daily_usage",
    "run_analyst_sql",
    "run_report_script",
    "sales_fact",
    "shortage_streaks",
    "stock_fact",
    "suggest_name_fixes",
    "suspect_list_prices",
    "upsert_drink_catalog",
    "upsert_stock_recounts",
    "usage_vs_stock_as_of",
]
