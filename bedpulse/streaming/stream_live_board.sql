SELECT hpid, hpname, hvec, $band AS band, hvctayn, hvventiayn, notice_msg, region, event_time
FROM ($usable_events)
QUALIFY row_number() OVER (
    PARTITION BY hpid ORDER BY event_time DESC, logged_at DESC, topic_partition DESC, topic_offset DESC
) = 1
