CASE if(duty_tel LIKE '02%', '02', left(duty_tel, 3))
    WHEN '02' THEN '서울' WHEN '031' THEN '경기' WHEN '032' THEN '인천' WHEN '033' THEN '강원'
    WHEN '041' THEN '충남' WHEN '042' THEN '대전' WHEN '043' THEN '충북' WHEN '044' THEN '세종'
    WHEN '051' THEN '부산' WHEN '052' THEN '울산' WHEN '053' THEN '대구' WHEN '054' THEN '경북'
    WHEN '055' THEN '경남' WHEN '061' THEN '전남' WHEN '062' THEN '광주' WHEN '063' THEN '전북'
    WHEN '064' THEN '제주' ELSE '기타' END
