SELECT topic_partition, date_trunc('hour', logged_at) AS logged_hour, count(*) AS stored_rows,
       count(DISTINCT topic_offset) AS distinct_offsets,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) - count(hpid) AS null_hpid_rows, coalesce(sum(hvec), 0)::BIGINT AS hvec_sum
FROM ($decoded_events)
GROUP BY 1, 2
