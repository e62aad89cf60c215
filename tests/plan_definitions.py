"""Map each plan that can be expressed in SQL to its reference query."""

from orderloom.plans import (
    customers,
    customers_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    publishing,
    publishing_sql,
    sales,
    sales_sql,
    tables,
    tables_sql,
)

SQL_DEFINITIONS = {
    ingest.ingest_order_stream: ingest_sql.ORDER_LINES,
    ingest.ingest_restart_after_stop: ingest_sql.ORDER_LINES,
    ingest.ingest_from_saved_offsets: ingest_sql.LINES_AFTER_SAVED_OFFSETS,
    ingest.ingest_with_quarantine: ingest_sql.QUARANTINED_MESSAGES,
    ingest.ingest_added_fields: ingest_sql.WIDENED_LINES,
    ingest.stream_drop_resent_messages: ingest_sql.DEDUPLICATED_MESSAGE_LINES,
    ingest.archive_raw_messages: ingest_sql.DECODED_MESSAGES,
    ingest.ingest_from_archive: ingest_sql.ORDER_LINES,
    ingest.query_order_stream_views: ingest_sql.KEYED_ITEMS,
    ingest.backfill_order_lines: ingest_sql.STORED_AND_NEW_LINES,
    ingest.merge_new_order_lines: ingest_sql.LINES_NOT_YET_STORED,
    ingest.load_daily_order_lines: ingest_sql.DATED_ORDER_LINES,
    ingest.decode_messages: ingest_sql.DECODED_MESSAGES,
    ingest.parse_orders: ingest_sql.PARSED_ORDERS,
    ingest.explode_order_items: ingest_sql.KEYED_ITEMS,
    ingest.flatten_orders: ingest_sql.ORDER_LINES,
    ingest.flatten_orders_with_sql: ingest_sql.ORDER_LINES,
    publishing.publish_order_files: publishing_sql.PUBLISHED_MESSAGES,
    publishing.stream_publish_order_files: publishing_sql.PUBLISHED_MESSAGES,
    publishing.publish_report: publishing_sql.OUTCOMES_BY_FILE,
    publishing.retry_failed_deliveries: publishing_sql.RETRIED_LINES,
    publishing.audit_published_files: publishing_sql.FILE_AUDIT,
    publishing.failed_lines_in_log: publishing_sql.FAILED_LINES_IN_LOG,
    publishing.repeated_order_files: publishing_sql.DUPLICATE_FILES,
    publishing.delivery_outcomes_by_hour: publishing_sql.HOURLY_OUTCOMES,
    publishing.stream_confirm_deliveries: publishing_sql.CONFIRMATIONS,
    tables.create_and_append_table: tables_sql.BOTH_SAMPLE_LOADS,
    tables.count_order_lines: tables_sql.LINE_COUNT,
    tables.check_order_lines: tables_sql.RULE_VIOLATIONS,
    tables.dedupe_order_table: tables_sql.LINE_DUPLICATE_COUNTS,
    tables.erase_tombstoned_customers: tables_sql.LINES_AFTER_ERASURE,
    tables.upsert_current_orders: tables_sql.CURRENT_ORDER_LINES,
    monitoring.topic_partition_skew: monitoring_sql.PARTITION_LOAD,
    monitoring.keys_across_partitions: monitoring_sql.MULTI_PARTITION_KEYS,
    monitoring.offset_gaps: monitoring_sql.MISSING_OFFSETS,
    monitoring.message_lateness: monitoring_sql.LATENESS,
    monitoring.consumer_lag: monitoring_sql.CONSUMER_LAG,
    monitoring.consumer_rewinds: monitoring_sql.OFFSET_REWINDS,
    monitoring.reconcile_ingest: monitoring_sql.INGEST_RECONCILIATION,
    monitoring.key_payload_mismatches: monitoring_sql.MISKEYED_MESSAGES,
    monitoring.resent_orders: monitoring_sql.DUPLICATE_ORDERS,
    monitoring.payload_field_census: monitoring_sql.FIELD_PROFILE,
    monitoring.recover_mistyped_lines: monitoring_sql.RECOVERED_LINES,
    sales.order_totals: sales_sql.TOTALS_PER_ORDER,
    sales.revenue_by_state_and_city: sales_sql.REVENUE_BY_LOCATION,
    sales.top_products_by_state: sales_sql.BEST_SELLERS,
    sales.daily_revenue_trend: sales_sql.REVENUE_BY_DAY,
    sales.products_bought_together: sales_sql.PRODUCT_PAIRS,
    sales.frequent_product_sets: sales_sql.FREQUENT_ITEMSETS,
    sales.stream_hourly_revenue: sales_sql.HOURLY_REVENUE,
    sales.stream_product_totals: sales_sql.PRODUCT_TOTALS,
    tables.repair_order_addresses: tables_sql.ADDRESS_REPAIRS,
    publishing.stream_enrich_orders: publishing_sql.ENRICHED_ORDERS,
    sales.stream_layered_net_sales: sales_sql.NET_SALES,
    sales.order_change_feed: sales_sql.LINE_CHANGES,
    sales.load_sales_star: sales_sql.SALES_FACTS,
    customers.customer_value: customers_sql.RANKS_BY_SPEND,
    customers.link_customer_accounts: customers_sql.LINKED_ACCOUNTS,
    customers.customer_address_history: customers_sql.ADDRESS_HISTORY,
    customers.upsert_customers: customers_sql.LATEST_CUSTOMERS,
    customers.stream_customer_sessions: customers_sql.SESSIONS,
    customers.stream_order_bursts: customers_sql.ORDER_BURSTS,
}
