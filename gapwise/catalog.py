"""Registry of named queries. Each takes a SparkSession and a data folder, returning a DataFrame."""

from gapwise.jobs import backfill, daily, devices, exports, handover, recovery
from gapwise.models import automation, continuation, segments, timeouts
from gapwise.plans import (
    capacity,
    enrichment,
    identity,
    ingest,
    journeys,
    lateness,
    paths,
    sequences,
    sessions,
    users,
)
from gapwise.streaming import (
    closed,
    dedup,
    intake,
    live,
    merge,
    ordered,
    orders,
    releases,
    session_table,
)

_QUERIES = (
    closed.closed_sessions_stream,
    dedup.event_dedup_stream,
    intake.topic_read_from_latest,
    intake.ingest_quality_stream,
    live.topic_session_stream,
    live.broker_session_service,
    live.session_stream_restart,
    live.session_publish_latency,
    releases.session_release_stream,
    merge.partition_merge_stream,
    ordered.session_ordered_stream,
    orders.order_feed_stream,
    orders.order_print_stream,
    orders.order_source_generate,
    orders.order_hourly_totals_stream,
    session_table.session_table_upsert_stream,
    backfill.topic_session_backfill,
    daily.session_daily_increment,
    devices.device_session_job,
    exports.dead_letters,
    recovery.dead_letter_replay,
    exports.session_records,
    handover.session_state_snapshot,
    handover.session_resume_from_state,
    capacity.heavy_keys_approx,
    capacity.active_keys_approx,
    enrichment.session_enrich,
    enrichment.session_enrich_gap_table,
    enrichment.session_enrich_by_device,
    enrichment.custom_type_sessions,
    enrichment.session_enrich_repaired_time,
    enrichment.session_expiry_trace,
    enrichment.session_debug_lines,
    enrichment.event_time_text,
    identity.identity_clusters,
    identity.cross_device_sessions,
    identity.session_id_collisions,
    identity.shared_ip_sessions,
    ingest.parse_events,
    ingest.payload_field_profile,
    ingest.topic_partition_progress,
    ingest.clock_anomalies,
    journeys.checkin_stays,
    journeys.session_funnel,
    journeys.session_transitions,
    journeys.checkout_odds,
    lateness.watermark_progress,
    lateness.late_events,
    lateness.watermark_allowance_sweep,
    lateness.watermark_culprits,
    lateness.session_enrich_arrival,
    lateness.session_start_causes,
    lateness.session_late_corrections,
    lateness.arrival_delay_quantiles,
    paths.session_top_paths,
    sequences.session_frequent_sequences,
    sessions.session_summary,
    sessions.session_daily_kpis,
    sessions.longest_sessions,
    sessions.concurrent_sessions,
    sessions.timeout_sweep,
    sessions.session_duration_quantiles,
    users.user_session_profile,
    users.user_retention,
    automation.automated_traffic_scores,
    continuation.session_continuation_model,
    segments.session_segments,
    timeouts.timeout_mixture_fit,
)

QUERIES = {query.__name__: query for query in _QUERIES}
