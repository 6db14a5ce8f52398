"""Registry of jobs that can be run by name.

A batch job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also accept a
`warehouse` and use a temporary environment if it is omitted. A streaming job takes a `StreamRunner`
and streaming DataFrames, whose parameter names identify the expected inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.audits import clean_tables, deliveries, landed_files, losses, raw_feeds
from tillworks.changes import (
    erasure,
    history,
    lateness,
    operations,
    repairs,
    star,
    summaries,
    upsert,
)
from tillworks.matching import customers as customer_matching
from tillworks.matching import labels as label_matching
from tillworks.matching import orders as order_matching
from tillworks.matching import products as product_matching
from tillworks.models import categories, demand, recommendations, returns
from tillworks.models import customers as customer_models
from tillworks.plans import extract, gold, lines, silver
from tillworks.previews import records as record_previews
from tillworks.previews import summaries as summary_previews
from tillworks.previews import values as value_previews
from tillworks.reports import baskets, estimates, sales
from tillworks.reports import customers as customer_reports
from tillworks.reports import products as product_reports
from tillworks.sources import csv_lines
from tillworks.streaming import items as item_streams
from tillworks.streaming import orders as order_streams
from tillworks.streaming import windows as window_streams

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "tables": (
        silver.silver_transform,
        silver.silver_customers,
        silver.silver_products,
        silver.silver_orders,
        silver.silver_order_items,
        silver.silver_quarantine,
        gold.gold_daily_sales,
        gold.gold_product_sales,
        gold.gold_customer_sales,
        lines.order_lines,
        lines.order_totals,
        extract.environment_extract,
        csv_lines.csv_scan_item_files,
    ),
    "audits": (
        landed_files.csv_infer_types,
        landed_files.csv_file_audit,
        raw_feeds.raw_column_profile,
        raw_feeds.duplicate_key_audit,
        raw_feeds.label_mapping_audit,
        raw_feeds.date_format_audit,
        raw_feeds.number_parse_audit,
        losses.row_loss_ledger,
        losses.dedupe_casualties,
        losses.undated_order_recovery,
        losses.quarantine_root_causes,
        losses.quarantine_repair_hints,
        losses.blocked_revenue_by_product,
        losses.records_without_sales,
        clean_tables.gold_reconciliation,
        clean_tables.silver_quality_checks,
        clean_tables.unit_price_outliers,
        deliveries.feed_drift,
        deliveries.id_sequence_gaps,
        deliveries.next_delivery_impact,
    ),
    "reports": (
        sales.sales_cube,
        sales.net_sales_by_month,
        sales.revenue_bridge,
        sales.daily_sales_trend,
        sales.daily_sales_anomalies,
        sales.city_order_values,
        product_reports.top_products_by_category,
        product_reports.product_abc_classes,
        product_reports.product_discounts,
        product_reports.stock_cover,
        product_reports.replenishment_cycles,
        product_reports.product_return_rates,
        customer_reports.customer_rfm,
        customer_reports.customer_order_sequence,
        customer_reports.cohort_retention,
        customer_reports.repeat_purchase_curve,
        customer_reports.signup_conversion,
        customer_reports.monthly_customer_movements,
        baskets.product_pair_affinity,
        baskets.frequent_product_sets,
        baskets.product_copurchase_rank,
        estimates.approx_distinct_buyers,
        estimates.approx_rolling_buyers,
        estimates.approx_line_value_quantiles,
        estimates.approx_hot_keys,
    ),
    "changes": (
        upsert.merge_order_updates,
        summaries.daily_sales_restatement,
        summaries.customer_sales_merge,
        star.sales_star_schema,
        repairs.quarantine_replay,
        repairs.catalog_changes,
        history.customer_history,
        history.item_price_as_of,
        history.order_status_transitions,
        operations.order_backlog,
        operations.stockout_periods,
        operations.price_change_impact,
        lateness.feed_lateness,
        erasure.customer_erasure,
    ),
    "matching": (
        order_matching.double_submitted_orders,
        product_matching.similar_product_listings,
        customer_matching.customer_identity_clusters,
        customer_matching.customer_fuzzy_match,
        label_matching.label_alias_discovery,
    ),
    "models": (
        categories.category_imputation,
        returns.order_return_risk,
        customer_models.repurchase_propensity,
        customer_models.customer_segments,
        recommendations.product_recommendations,
        demand.category_demand_forecast,
        demand.price_elasticity,
    ),
    "previews": (
        value_previews.tidy_customer_name,
        value_previews.tidy_email,
        value_previews.tidy_city,
        value_previews.tidy_phone,
        value_previews.tidy_product_name,
        value_previews.canonical_country,
        value_previews.canonical_category,
        value_previews.canonical_status,
        value_previews.canonical_payment,
        value_previews.canonical_shipping_city,
        value_previews.bound_age,
        value_previews.parse_price,
        value_previews.parse_stock,
        value_previews.parse_unit_price,
        value_previews.parse_quantity,
        value_previews.parse_signup_date,
        value_previews.parse_order_date,
        record_previews.stamped_orders,
        record_previews.quarantined_orders,
        record_previews.items_with_keys,
        record_previews.deduplicated_items,
        record_previews.priced_products,
        record_previews.categorized_products,
        record_previews.positive_quantity_items,
        record_previews.priced_items,
        record_previews.dated_orders,
        record_previews.orders_with_customer,
        record_previews.items_with_order,
        record_previews.items_with_product,
        record_previews.orphan_orders,
        record_previews.orphan_items_by_order,
        record_previews.orphan_items_by_product,
        summary_previews.product_lines,
        summary_previews.customer_lines,
        summary_previews.orders_by_status,
        summary_previews.units_by_category,
        summary_previews.revenue_by_payment_method,
        summary_previews.product_selling_spans,
        summary_previews.orders_by_date,
        summary_previews.orders_by_value,
        summary_previews.layer_row_counts,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}

STREAMS: dict[str, Callable[..., None]] = {
    stream.__name__: stream
    for stream in (
        item_streams.ingest_items,
        item_streams.route_items,
        item_streams.maintain_daily_sales,
        item_streams.dedupe_item_changes,
        order_streams.maintain_order_state,
        order_streams.match_items_to_placements,
        order_streams.alert_unshipped_orders,
        window_streams.count_statuses_hourly,
        window_streams.rank_trending_products,
    )
}

# Maps streams that buffer rows for late data to the finalizers that resolve those rows at end of input.
STREAM_FINALIZERS: dict[Callable[..., None], Callable[..., None]] = {
    order_streams.match_items_to_placements: order_streams.close_item_matching,
    order_streams.alert_unshipped_orders: order_streams.close_unshipped_alerts,
}
