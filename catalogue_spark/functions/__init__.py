"""Column-level helpers. Every function takes and returns ``pyspark.sql.Column``."""

from catalogue_spark.functions.html import (
    attribute,
    decode_entities,
    element_text,
    elements,
    markup_only,
    script_bodies,
    start_tags,
    strip_comments,
)
from catalogue_spark.functions.text import (
    ascii_decimal,
    clean_lines,
    ellipsize,
    iso_stamp,
    name_key,
    percent,
    ustrip,
)
from catalogue_spark.functions.urls import (
    detail_url,
    id_prefix,
    query_param,
    ramz_code_of,
    range_start,
    resolve_url,
    strip_fragment,
    url_slug,
)

__all__ = [
    "attribute", "decode_entities", "element_text", "elements", "markup_only", "script_bodies",
    "start_tags", "strip_comments", "ascii_decimal", "ellipsize", "iso_stamp", "name_key",
    "percent", "ustrip", "query_param", "ramz_code_of", "resolve_url",
    "strip_fragment", "url_slug", "clean_lines", "detail_url", "id_prefix", "range_start",
]
