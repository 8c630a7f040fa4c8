SELECT * FROM (
    SELECT topic_partition, topic_offset, logged_at,
           CASE WHEN event IS NULL THEN 'not_json'
                WHEN coalesce(hpid, '') = '' THEN 'no_id'
                WHEN (hvec IS NULL AND json_type(event, 'hvec') <> 'NULL')
                     OR (hvoc IS NULL AND json_type(event, 'hvoc') <> 'NULL')
                     OR (hvgc IS NULL AND json_type(event, 'hvgc') <> 'NULL') THEN 'bad_count'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN greatest(length(hpid), length(duty_tel), length(data_type)) > 20
                     OR length(hpname) > 100
                     OR greatest(length(hvctayn), length(hvmriayn),
                                 length(hvangioayn), length(hvventiayn)) > 10 THEN 'too_long'
           END AS reason
    FROM ($decoded_events)
)
WHERE reason IS NOT NULL
