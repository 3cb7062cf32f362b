"""Job names for the command line, each a function of (spark, source)."""

from __future__ import annotations

from skewkit.plans import detail, jobs, orders, pricing, refresh
from skewkit.sources import ingest, paylog
from skewkit.streaming import ingest as streaming
from skewkit.streaming import totals

JOBS = {
    "ingest_shop_tables": ingest.ingest_shop_tables,
    "ingest_bucketed_facts": ingest.ingest_bucketed_facts,
    "parse_pay_log": paylog.parse_pay_log_job,
    "pay_log_rejects": paylog.pay_log_rejects_job,
    "upsert_pay_delivery": paylog.upsert_pay_delivery_job,
    "delivery_changes": paylog.delivery_changes_job,
    "scan_json_payments": paylog.scan_json_payments_job,
    "stream_cart_ingest": streaming.stream_cart_ingest,
    "stream_pay_log_ingest": streaming.stream_pay_log_ingest,
    "detail_by_cart": detail.detail_by_cart_job,
    "detail_by_cart_broadcast": detail.detail_by_cart_broadcast_job,
    "detail_by_cart_sort_merge": detail.detail_by_cart_sort_merge_job,
    "detail_by_cart_salted": detail.detail_by_cart_salted_job,
    "detail_by_cart_auto_salted": detail.detail_by_cart_auto_salted_job,
    "detail_by_cart_adaptive": detail.detail_by_cart_adaptive_job,
    "detail_by_course": detail.detail_by_course_job,
    "detail_by_course_skew_split": detail.detail_by_course_skew_split_job,
    "detail_by_course_sized_files": detail.detail_by_course_sized_files_job,
    "detail_bucketed": detail.detail_bucketed_job,
    "refresh_detail_after_delivery": refresh.refresh_detail_after_delivery,
    "compare_detail_tables": detail.compare_detail_tables_job,
    "stream_hourly_sales": totals.stream_hourly_sales,
    "price_at_sale": pricing.price_at_sale_job,
    "courses_bought_together": orders.courses_bought_together_job,
    "payment_delay": orders.payment_delay_job,
    "match_orphan_payments": orders.match_orphan_payments_job,
    "top_lines_per_course": orders.top_lines_per_course_job,
    "rewrite_cart_partitions": jobs.rewrite_cart_partitions,
    "cache_and_export_orderids": jobs.cache_and_export_orderids,
    "read_shop_table": jobs.read_shop_table,
    "table_stats": jobs.table_stats,
    "column_stats": jobs.column_stats,
    "column_stats_approx": jobs.column_stats_approx,
    "partition_row_counts": jobs.partition_row_counts,
    "hot_keys_exact": jobs.hot_keys_exact,
    "sampled_hot_keys": jobs.sampled_hot_keys,
    "key_frequency": jobs.key_frequency,
    "top_keys": jobs.top_keys,
    "join_key_fanout": jobs.join_key_fanout,
    "small_file_report": jobs.small_file_report,
    "salt_plan": jobs.salt_plan,
    "hot_partition_lines": jobs.hot_partition_lines,
    "sales_by_course": jobs.sales_by_course,
    "sales_by_course_salted": jobs.sales_by_course_salted,
    "sales_by_course_auto_salted": jobs.sales_by_course_auto_salted,
    "sales_by_course_sql_salted": jobs.sales_by_course_sql_salted,
    "course_revenue": jobs.course_revenue,
    "teacher_revenue": jobs.teacher_revenue,
    "subject_sales": jobs.subject_sales,
    "daily_site_revenue": jobs.daily_site_revenue,
    "order_payment_by_course": jobs.order_payment_by_course,
    "course_conversion": jobs.course_conversion,
    "order_reconciliation": jobs.order_reconciliation,
    "amount_quality_report": jobs.amount_quality_report,
    "late_cart_lines": jobs.late_cart_lines,
    "unpaid_cart_lines": jobs.unpaid_cart_lines,
    "orphan_payments": jobs.orphan_payments,
    "cross_partition_payments": jobs.cross_partition_payments,
    "duplicate_payments": jobs.duplicate_payments,
    "courses_without_carts": jobs.courses_without_carts,
    "unknown_course_carts": jobs.unknown_course_carts,
    "course_price_changes": jobs.course_price_changes,
    "latest_course_snapshot": jobs.latest_course_snapshot,
    "approx_distinct_orders_per_course": jobs.approx_distinct_orders_per_course,
    "dedup_cart_lines": jobs.dedup_cart_lines,
    "cart_payments": jobs.cart_payments,
    "ranged_payments": jobs.ranged_payments,
    "course_pairs": jobs.course_pairs,
    "course_pairs_salted": jobs.course_pairs_salted,
    "join_course_cart_inner": jobs.join_course_cart_inner,
    "join_course_cart_right": jobs.join_course_cart_right,
}
