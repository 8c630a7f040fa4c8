SELECT * FROM ($decoded_events) WHERE hpid <> '' AND event_time IS NOT NULL
