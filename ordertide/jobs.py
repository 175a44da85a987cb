"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import changes, customers, order_log, sales, streams, topics
from ordertide.streaming import board, carried, jobs as stream_jobs, orders

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module, names: list[str]) -> dict[str, Job]:
    return {n: getattr(module, n) for n in names}


JOBS: dict[str, Job] = {
    **_public_jobs(sales, ["category_day_totals", "day_total_sales", "category_day_top3", "category_day_dashboard"]),
    **_public_jobs(
        changes,
        [
            "order_change_dedup", "cdc_envelope_normalise", "cdc_table_filter", "cdc_drop_deletes",
            "cdc_order_after_image", "cdc_record_key", "scene_partition_routing", "cdc_orders_to_topic",
            "cdc_envelope_flatten", "order_current_state_upsert", "order_state_at_cutover", "order_rows_to_database",
            "order_top10_newest", "order_topic_running_revenue", "order_topic_net_revenue",
            "order_topic_sliding_customer_revenue",
        ],
    ),
    **_public_jobs(order_log, ["order_history", "order_partner_as_of", "order_snapshot_reconcile", "shop_day_fulfilment"]),
    **_public_jobs(
        topics,
        [
            "order_message_lenient_parse", "order_topic_latest3", "topic_read_from_offsets",
            "page_status_strict_parse", "page_status_success_lenient", "page_status_success_changelog",
            "page_status_to_json_topic",
        ],
    ),
    **_public_jobs(
        streams,
        [
            "sensor_line_parse", "sensor_line_rejects", "sensor_reject_counts", "sensor_tumbling_totals", "sensor_sliding_time_totals",
            "sensor_count_window_totals", "sensor_sliding_count_totals", "timed_order_watermark",
            "timed_order_window_stats", "timed_order_late_rows", "daily_message_count_trigger",
            "daily_message_late_rows", "running_quantity_total", "running_quantity_by_category",
            "word_frequency_sum", "word_frequency_over3", "word_frequency_equals2",
            "word_frequency_over3_changelog", "word_frequency_equals2_changelog", "product_order_filter_union",
            "release_first_bad_version", "charge_band_rank", "charge_band_position", "patient_catalog_export",
        ],
    ),
    **_public_jobs(customers, ["customer_retention", "page_sessions", "product_affinity"]),
    **_public_jobs(
        orders,
        [
            "order_service_view", "order_unshipped_alerts_stream", "order_topic_latest3_stream",
            "order_topic_sliding_customer_revenue_stream",
        ],
    ),
    **_public_jobs(board, ["live_sales_board_stream"]),
    **_public_jobs(carried, ["running_quantity_stream", "sensor_sliding_count_totals_stream"]),
    **_public_jobs(
        stream_jobs,
        [
            "category_day_totals_stream", "word_frequency_over3_stream", "sensor_count_window_totals_stream",
            "daily_message_count_trigger_stream", "timed_order_window_stats_stream", "order_state_stream",
            "running_revenue_stream", "word_frequency_over3_changelog_stream", "cdc_orders_to_topic_stream",
        ],
    ),
}
