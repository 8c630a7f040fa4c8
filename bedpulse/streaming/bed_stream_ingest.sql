SELECT * EXCLUDE (logged_at, payload, event) FROM ($decoded_events)
