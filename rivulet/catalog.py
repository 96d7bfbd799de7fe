"""Named batch jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import (access, accounts, keyed, logs, lookups, patterns, reports, scores, search, sessions, shop,
                           trades, traces)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "hot_items_top3": shop.hot_items_top3,
    "hot_items_report": shop.hot_items_report,
    "item_window_view_counts": shop.item_window_view_counts,
    "item_pv_buy_join": shop.item_pv_buy_join,
    "user_view_buy_zip": shop.user_view_buy_zip,
    "same_second_view_buy_join": shop.same_second_view_buy_join,
    "distinct_user_items": shop.distinct_user_items,
    "user_click_sessions": shop.user_click_sessions,
    "region_tumble_counts": access.region_tumble_counts,
    "region_hop_counts": access.region_hop_counts,
    "region_session_counts": access.region_session_counts,
    "region_proctime_daily_counts": access.region_proctime_daily_counts,
    "trade_category_totals": trades.trade_category_totals,
    "trade_global_aggregates": trades.trade_global_aggregates,
    "trade_extrema_rows": trades.trade_extrema_rows,
    "trades_with_category_count": trades.trades_with_category_count,
    "trade_weighted_avg": trades.trade_weighted_avg,
    "trade_tumble_avg_cnt": trades.trade_tumble_avg_cnt,
    "trade_slide_sum": trades.trade_slide_sum,
    "trade_session_sum": trades.trade_session_sum,
    "trade_running_sum_rows": trades.trade_running_sum_rows,
    "trade_running_sum_range": trades.trade_running_sum_range,
    "trade_sum_last3": trades.trade_sum_last3,
    "trade_sum_10s_range": trades.trade_sum_10s_range,
    "keyed_pairs_exploded": keyed.keyed_pairs_exploded,
    "keyed_running_fold": keyed.keyed_running_fold,
    "service_latency_daily": reports.service_latency_daily,
    "category_purchase_funnel": reports.category_purchase_funnel,
    "shop_daily_report": reports.shop_daily_report,
    "keyed_rolling_sum": keyed.keyed_rolling_sum,
    "keyed_rolling_max": keyed.keyed_rolling_max,
    "keyed_rolling_max_by": keyed.keyed_rolling_max_by,
    "keyed_count_window_sums": keyed.keyed_count_window_sums,
    "keyed_pair_window_avg": keyed.keyed_pair_window_avg,
    "keyed_pair_window_stats": keyed.keyed_pair_window_stats,
    "keyed_sliding_count_sums": keyed.keyed_sliding_count_sums,
    "keyed_running_min_ttl": keyed.keyed_running_min_ttl,
    "keyed_running_count_ttl": keyed.keyed_running_count_ttl,
    "keyed_map_sum_ttl": keyed.keyed_map_sum_ttl,
    "keyed_proctime_tumble_sums": keyed.keyed_proctime_tumble_sums,
    "keyed_proctime_slide_sums": keyed.keyed_proctime_slide_sums,
    "keyed_proctime_session_sums": keyed.keyed_proctime_session_sums,
    "line_tokens_lateral": keyed.line_tokens_lateral,
    "line_tokens_lateral_left": keyed.line_tokens_lateral_left,
    "shard_record_count": keyed.shard_record_count,
    "resumable_running_count": keyed.resumable_running_count,
    "async_key_lookup": lookups.async_key_lookup,
    "async_key_lookup_unordered": lookups.async_key_lookup_unordered,
    "late_session_concat": sessions.late_session_concat,
    "late_rejected_rows": sessions.late_rejected_rows,
    "late_session_revisions": sessions.late_session_revisions,
    "pattern_matches": patterns.pattern_matches,
    "name_count_upsert": logs.name_count_upsert,
    "log_name_count_changelog": logs.log_name_count_changelog,
    "log_strict_quarantine": logs.log_strict_quarantine,
    "log_json_positional_row": logs.log_json_positional_row,
    "schema_map_ingest": logs.schema_map_ingest,
    "message_word_counts": logs.message_word_counts,
    "word_counts_ordered": logs.word_counts_ordered,
    "search_response_extract": search.search_response_extract,
    "search_response_quarantine": search.search_response_quarantine,
    "search_items_flat": search.search_items_flat,
    "score_lines_parse": scores.score_lines_parse,
    "score_lines_quarantine": scores.score_lines_quarantine,
    "player_top3": scores.player_top3,
    "capital_account_snapshot": accounts.capital_account_snapshot,
    "capital_accounts_jdbc_read": accounts.capital_accounts_jdbc_read,
    "capital_balance_rolling": accounts.capital_balance_rolling,
    "span_decode": traces.span_decode,
    "span_decode_quarantine": traces.span_decode_quarantine,
    "distinct_spans_per_trace": traces.distinct_spans_per_trace,
    "merged_rpc_spans": traces.merged_rpc_spans,
    "span_tree_nodes": traces.span_tree_nodes,
    "nearest_rpc_ancestors": traces.nearest_rpc_ancestors_job,
    "trace_link_counts": traces.trace_link_counts,
    "service_dependency_graph": traces.service_dependency_graph,
    "daily_service_links": traces.daily_service_links,
    "span_links_json_messages": traces.span_links_json_messages,
    "span_depths_iterated": traces.span_depths_iterated,
    "service_reachability": traces.service_reachability,
    "trace_dependency_links": traces.trace_dependency_stream,
}
