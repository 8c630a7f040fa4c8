"""Registry of all queries that run on a folder of tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bedpulse.models import hour_ahead, profiles
from bedpulse.plans.capacity import (
    bands,
    episodes,
    holding,
    overloads,
    recovery,
    resources,
)
from bedpulse.plans.dashboard import (
    estimates,
    hospitals,
    hours,
    refresh,
    regions,
    store,
)
from bedpulse.plans.directory import (
    delistings,
    districts,
    duplicates,
    history,
    items,
    locations,
    upsert,
)
from bedpulse.plans.feeds import audit, beds, notices, outages, replay
from bedpulse.plans.geo import live_map
from bedpulse.plans.mart import provinces, rollup, runs, upkeep
from bedpulse.plans.observations import (
    compaction,
    export,
    loads,
    region_backfill,
    retention,
)
from bedpulse.plans.quality import coverage, identity, profile, reporting
from bedpulse.plans.topic import delivery, quarantine
from bedpulse.streaming import (
    alerts,
    board,
    collection,
    database_load,
    dedupe,
    feed_health,
    hourly,
    ingest,
    restart_drill,
    sessions,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        audit.api_error_messages,
        audit.feed_completeness_audit,
        audit.feed_tag_profile,
        audit.response_gate,
        beds.bed_feed_items,
        beds.bed_feed_publish,
        notices.notice_cache_age,
        notices.notice_feed_load,
        notices.notice_refresh_schedule,
        outages.collector_outages,
        replay.feeds_to_hourly_status,
        delistings.directory_delistings,
        districts.clean_directory,
        districts.district_er_counts,
        duplicates.directory_duplicate_groups,
        history.directory_history,
        items.directory_feed_items,
        items.directory_limit_check,
        locations.directory_location_repair,
        upsert.directory_daily_upsert,
        delivery.delivery_lag,
        delivery.topic_offset_audit,
        quarantine.bed_event_quarantine,
        alerts.stream_saturation_alerts,
        board.stream_live_board,
        board.stream_sliding_region_load,
        collection.stream_bed_feed_publish,
        database_load.live_broker_to_database,
        dedupe.stream_event_dedupe,
        feed_health.stream_feed_health,
        hourly.stream_closed_hours,
        hourly.stream_hourly_status,
        ingest.bed_stream_ingest,
        restart_drill.bed_stream_restart,
        sessions.stream_reporting_sessions,
        compaction.realtime_compaction,
        export.realtime_event_export,
        loads.load_batch_audit,
        region_backfill.realtime_region_backfill,
        retention.realtime_retention,
        provinces.hourly_status_by_province,
        rollup.hourly_status_backfill,
        rollup.hourly_status_nationwide,
        runs.hourly_run_coverage,
        runs.hourly_status_insert_missing,
        runs.hourly_status_job,
        runs.hourly_status_replace,
        upkeep.daily_status_from_mart,
        upkeep.hourly_status_dedupe,
        upkeep.hourly_status_reconcile,
        estimates.approx_bed_quantiles,
        estimates.approx_hospital_counts,
        estimates.region_stratified_sample,
        hospitals.latest_status_map,
        hospitals.recent_saturated_rows,
        hospitals.worst_hospitals,
        hours.hour_profile,
        hours.peak_hours,
        hours.region_rolling_trend,
        hours.weekday_hour_heatmap,
        refresh.dashboard_refresh,
        regions.band_counts,
        regions.region_saturation,
        regions.saturation_drilldown,
        store.relational_store_sync,
        coverage.directory_misses,
        coverage.region_coding_crosscheck,
        coverage.silent_er_operators,
        identity.hospital_id_spellings,
        identity.hospital_identity_changes,
        profile.realtime_column_profile,
        reporting.bed_count_outliers,
        reporting.frozen_bed_counts,
        reporting.reporting_gaps,
        bands.band_outlook,
        bands.band_transitions,
        episodes.notice_spells,
        episodes.saturation_episodes,
        holding.hospital_daily_scorecard,
        holding.region_free_beds_timeline,
        overloads.region_overloads,
        recovery.saturation_recovery,
        resources.capability_availability,
        resources.equipment_availability,
        resources.equipment_outages,
        live_map.map_grid_status,
        live_map.nearest_available_er,
        live_map.saturation_hotspots,
        hour_ahead.hospital_bed_forecast,
        hour_ahead.next_hour_saturation_model,
        profiles.hospital_profile_clusters,
    )
}
