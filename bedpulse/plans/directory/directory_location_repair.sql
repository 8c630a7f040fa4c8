WITH split AS (
    SELECT hpid, wgs84_lat::DOUBLE AS lat, wgs84_lon::DOUBLE AS lon,
           regexp_extract_all(
               regexp_replace(nfc_normalize(duty_addr), '\A[-0-9()\s\v\x85\pZ]+', ''),
               '[^\s\v\x85\pZ]+') AS words
    FROM er_hospitals
), named AS (
    SELECT *,
           if(words[1][:2] IN ('충청', '전라', '경상'), words[1][1] || words[1][3], words[1][:2]) AS short,
           CASE WHEN lat BETWEEN 33 AND 39 AND lon BETWEEN 124 AND 132 THEN 'sound'
                WHEN lon BETWEEN 33 AND 39 AND lat BETWEEN 124 AND 132 THEN 'swapped'
                WHEN lat <> 0 AND lon <> 0 THEN 'abroad'
                ELSE 'missing' END AS verdict
    FROM split
)
SELECT hpid,
       if(short IN ('서울', '경기', '인천', '강원', '충남', '대전', '충북', '세종', '부산', '울산', '대구',
                    '경북', '경남', '전남', '광주', '전북', '제주'), short, NULL) AS province,
       if(province IS NULL, NULL, words[2]) AS district,
       verdict AS "position",
       CASE verdict WHEN 'sound' THEN lat WHEN 'swapped' THEN lon END AS wgs84_lat,
       CASE verdict WHEN 'sound' THEN lon WHEN 'swapped' THEN lat END AS wgs84_lon
FROM named
