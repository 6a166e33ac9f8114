"""Parsing of raw ZIP lookup-service responses into (city, state).

A response succeeds when its HTTP status is 200 and its body is a JSON object
whose "places" is a non-empty array whose first element is an object; only
that first place counts. Everything else falls back to ('UNKNOWN', '').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.keys import UNKNOWN_CITY

# Characters Python's str.strip() removes by default (Unicode White_Space plus
# the four ASCII information separators), as a Java regex character class.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_BODY = "struct<places: array<string>>"
_PLACE = "struct<`place name`: string, `state abbreviation`: string>"
# Strict JSON, as the service's clients parse it.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def strip_white_space(value: Column) -> Column:
    return F.regexp_replace(value, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def lookup_fields(http_status: Column, payload: Column) -> tuple[Column, Column, Column]:
    """(succeeded, city_name, state_code) of one response.

    city_name is the first place's "place name" stripped and upper-cased, or
    'UNKNOWN' when missing or blank; state_code its "state abbreviation"
    stripped and upper-cased, or '' when missing.
    """
    first = F.get(F.from_json(payload, _BODY, _JSON_OPTIONS).getField("places"), 0)
    place = F.from_json(first, _PLACE, _JSON_OPTIONS)
    succeeded = F.coalesce(
        (http_status == F.lit(200)) & first.isNotNull() & first.startswith("{"), F.lit(False)
    )
    name = F.upper(strip_white_space(place.getField("place name")))
    state = F.upper(strip_white_space(place.getField("state abbreviation")))
    city_name = F.when(succeeded, F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_CITY))).otherwise(
        F.lit(UNKNOWN_CITY)
    )
    state_code = F.when(succeeded, F.coalesce(state, F.lit(""))).otherwise(F.lit(""))
    return succeeded, city_name, state_code
