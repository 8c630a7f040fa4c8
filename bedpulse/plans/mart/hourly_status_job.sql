SELECT run_id, fresh.*, started_at + INTERVAL 9 HOUR AS created_at
FROM ($hourly_status_backfill) fresh
JOIN ($aligned_ranges) ON stat_hour >= range_start AND stat_hour < range_end
