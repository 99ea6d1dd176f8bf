"""The library's named batch queries, by name, for the command line and tests."""

from reckon.plans import queries as q

BATCH_QUERIES = {
    "channel_reconciliation_batch": q.channel_reconciliation_batch,
    "gated_kpi_publication": q.gated_kpi_publication,
    "fmea_detection_run": q.fmea_detection_run,
    "incremental_shard_refresh": q.incremental_shard_refresh,
    "order_ingest_validation": q.order_ingest_validation,
    "ledger_status_upsert": q.ledger_status_upsert,
    "stage_purchases": q.stage_purchases,
    "extract_params": q.extract_params,
    "clean_purchase_seed": q.clean_purchase_seed,
    "parse_order_time": q.parse_order_time,
    "event_time_normalization": q.event_time_normalization,
    "assign_event_id": q.assign_event_id,
    "page_context": q.page_context,
    "shape_payload": q.shape_payload,
    "late_event_report": q.late_event_report,
    "reconcile_orders": q.reconcile_orders,
    "classify_integrity": q.classify_integrity_query,
    "reconcile_within_flag": q.reconcile_within_flag,
    "reconcile_within_match": q.reconcile_within_match,
    "find_suppressed_orders": q.find_suppressed_orders,
    "find_phantom_purchases": q.find_phantom_purchases,
    "find_orphan_purchases": q.find_orphan_purchases,
    "find_duplicate_fires": q.find_duplicate_fires,
    "find_cross_domain_dropoff": q.find_cross_domain_dropoff,
    "find_stripped_utm": q.find_stripped_utm,
    "integrity_summary": q.integrity_summary,
    "over_attribution_total": q.over_attribution_total,
    "divergence_gate": q.divergence_gate,
    "divergence_gate_daily": q.divergence_gate_daily,
    "record_balance": q.record_balance,
    "ledger_summary": q.ledger_summary,
    "leak_rate_by_period": q.leak_rate_by_period,
    "leak_rate_cutover": q.leak_rate_cutover,
    "channel_health_daily": q.channel_health_daily,
    "dedupe_purchases": q.dedupe_purchases,
    "dedupe_deliveries": q.dedupe_deliveries,
    "route_by_consent": q.route_by_consent,
    "consent_routing_summary": q.consent_routing_summary,
    "browser_block_rate": q.browser_block_rate,
    "ledger_as_of": q.ledger_as_of,
    "impute_revenue": q.impute_revenue,
    "inject_reversals": q.inject_reversals,
    "jitter_timestamps": q.jitter_timestamps,
    "derive_matched_orders": q.derive_matched_orders,
    "inject_untracked_orders": q.inject_untracked_orders,
    "shuffle_rows": q.shuffle_rows,
    "fault_recovery_check": q.fault_recovery_check,
    "channel_health_deduped": q.channel_health_deduped,
    "channel_health_within_tolerance": q.channel_health_within_tolerance,
    "channel_health_restated": q.channel_health_restated,
    "channel_health_by_property": q.channel_health_by_property,
    "revenue_mismatch_pairs": q.revenue_mismatch_pairs,
    "match_latency_quantiles": q.match_latency_quantiles,
    "dropoff_by_referrer_host": q.dropoff_by_referrer_host,
    "late_reversal_findings": q.late_reversal_findings,
    "duplicate_fire_revenue": q.duplicate_fire_revenue,
    "untracked_revenue_by_property": q.untracked_revenue_by_property,
    "live_purchase_staging": q.live_purchase_staging,
    "live_delivery_dedupe": q.live_delivery_dedupe,
    "live_delivery_routing": q.live_delivery_routing,
    "intraday_daily_merge": q.intraday_daily_merge,
    "order_update_conflicts": q.order_update_conflicts,
    "repeated_param_keys": q.repeated_param_keys,
    "currency_normalized_channel_health": q.currency_normalized_channel_health,
    "stripped_channel_recovery": q.stripped_channel_recovery,
    "order_tracking_trace": q.order_tracking_trace,
    "conversion_adjustment_feed": q.conversion_adjustment_feed,
    "suppression_drift_monitor": q.suppression_drift_monitor,
    "consent_enforced_events": q.consent_enforced_events,
    "reversal_maturity_curve": q.reversal_maturity_curve,
    "suppressed_order_attribution": q.suppressed_order_attribution,
    "unidentified_purchase_matching": q.unidentified_purchase_matching,
    "verified_revenue_attribution": q.verified_revenue_attribution,
}
