SELECT topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER in_order - 1 AS last_missing,
       lead(topic_offset) OVER in_order - 1 - topic_offset AS missing_records,
       logged_at AS before_at, lead(logged_at) OVER in_order AS after_at
FROM bed_topic
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_records > 0
