round(2 * 6371000 * asin(sqrt(
    pow(sin(radians(b.wgs84_lat - a.wgs84_lat) / 2), 2)
    + cos(radians(a.wgs84_lat)) * cos(radians(b.wgs84_lat))
      * pow(sin(radians(b.wgs84_lon - a.wgs84_lon) / 2), 2)
)))::BIGINT
