SELECT DISTINCT sha256(payload) AS payload_sha256, hpid, event_time, hvec, region
FROM ($usable_events)
