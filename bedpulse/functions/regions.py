"""Derive a hospital's region from its phone number or its address.

Phone regions cover the whole country. Directory regions are coded differently (충청 where the
phone region is 충남 or 충북), so the two are never joined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean landline area codes and the regions they serve.
AREA_CODES = {
    "02": "서울",
    "031": "경기",
    "032": "인천",
    "033": "강원",
    "041": "충남",
    "042": "대전",
    "043": "충북",
    "044": "세종",
    "051": "부산",
    "052": "울산",
    "053": "대구",
    "054": "경북",
    "055": "경남",
    "061": "전남",
    "062": "광주",
    "063": "전북",
    "064": "제주",
}
OTHER_REGION = "기타"


def phone_region(phone: Column | str) -> Column:
    """Look up the region by the untrimmed number's area code prefix, defaulting to 기타."""
    regions = F.map_from_arrays(
        F.lit(list(AREA_CODES)), F.lit(list(AREA_CODES.values()))
    )
    code_lengths = sorted({len(code) for code in AREA_CODES})
    matches = [
        F.try_element_at(regions, F.substring(phone, 1, length))
        for length in code_lengths
    ]
    return F.coalesce(*matches, F.lit(OTHER_REGION))


def address_region(address: Column | str) -> Column:
    """Return the first two characters of the address, which abbreviate its province."""
    return F.substring(address, 1, 2)


def address_district(address: Column | str) -> Column:
    """Return the second token of the address split on single spaces, or '' if there is none."""
    return F.coalesce(F.split_part(address, F.lit(" "), F.lit(2)), F.lit(""))
