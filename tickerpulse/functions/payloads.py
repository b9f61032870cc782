"""Parsing of fetched message payloads, whose set of JSON keys varies from row to row.

The text is parsed once into a VARIANT; each field is then typed from the JSON value's own type, so a
number is never mistaken for text or the other way round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload keys that map onto message columns; any other key is ignored.
MESSAGE_FIELDS = ["status", "board_code", "message_date", "sentiment_polarity", "sentiment_subjectivity"]

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
#: Plain decimal text; NaN, infinities and type suffixes are no numbers here.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


@dataclass
class ParsedPayload:
    is_object: Column          # the text is a JSON object
    keys: Column               # sorted top-level keys; null when not an object
    has: dict[str, Column]     # field key present (a JSON null counts as present)
    values: dict[str, Column]  # typed values; null for JSON null, wrong type or unconvertible text
    usable: Column             # an object holding at least one message field


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def parse_payload(text: Column) -> ParsedPayload:
    v = F.try_parse_json(text)
    # The parser stops after the first value. A mark after the text shows that it held one whole value and no more.
    mark = F.md5(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    one_value = (F.try_variant_get(whole, "$[1]", "string") == mark) & F.variant_get(whole, "$[2]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & one_value, F.lit(False))
    keys = F.when(is_object, F.array_sort(F.json_object_keys(text)))
    has, values = {}, {}
    for key in MESSAGE_FIELDS:
        raw = _field(v, key)
        kind = F.schema_of_variant(raw)
        has[key] = is_object & raw.isNotNull()
        as_text = F.when(kind == "STRING", F.variant_get(raw, "$", "string"))
        if key in ("status", "board_code"):
            values[key] = as_text
        elif key == "message_date":
            values[key] = F.when(as_text.rlike(_DATE_TEXT), as_text.try_cast("timestamp_ntz"))
        else:
            values[key] = (F.when(as_text.rlike(_NUMBER_TEXT), as_text.try_cast("double"))
                           .when(kind.rlike(_NUMERIC_TYPE), F.try_variant_get(raw, "$", "double")))
        values[key] = F.when(is_object, values[key])
    usable = is_object & F.greatest(*[has[k] for k in MESSAGE_FIELDS])
    return ParsedPayload(is_object, keys, has, values, usable)
