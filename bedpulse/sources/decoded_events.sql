WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM bed_topic
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS event FROM texts
)
SELECT topic_partition, topic_offset, logged_at, payload, event,
       event ->> 'hpid' AS hpid,
       event ->> 'hpname' AS hpname,
       if(json_type(event, 'hvec') LIKE '%BIGINT', try_cast(event ->> 'hvec' AS INT), NULL) AS hvec,
       if(json_type(event, 'hvoc') LIKE '%BIGINT', try_cast(event ->> 'hvoc' AS INT), NULL) AS hvoc,
       if(json_type(event, 'hvgc') LIKE '%BIGINT', try_cast(event ->> 'hvgc' AS INT), NULL) AS hvgc,
       event ->> 'hvctayn' AS hvctayn,
       event ->> 'hvmriayn' AS hvmriayn,
       event ->> 'hvangioayn' AS hvangioayn,
       event ->> 'hvventiayn' AS hvventiayn,
       event ->> 'duty_tel' AS duty_tel,
       event ->> 'notice_msg' AS notice_msg,
       event ->> 'data_type' AS data_type,
       CASE WHEN regexp_full_match(
                     event ->> 'created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(event ->> 'created_at' AS TIMESTAMP) + INTERVAL 9 HOUR END AS event_time,
       $region_of_duty_tel AS region
FROM objects
