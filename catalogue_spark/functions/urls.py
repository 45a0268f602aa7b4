"""URL helpers: resolving hrefs, reading query parameters, programme codes and file slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogue_spark.functions.core import let
from catalogue_spark.functions.text import ustrip

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _base_parts(base: Column | str) -> dict[str, Column]:
    b = F.lit(base) if isinstance(base, str) else base
    origin = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    no_frag = F.regexp_extract(b, r"^([^#]*)", 1)
    no_query = F.regexp_extract(b, r"^([^?#]*)", 1)
    directory = F.when(no_query == origin, F.concat(origin, F.lit("/"))).otherwise(
        F.regexp_extract(no_query, r"^(.*/)", 1)
    )
    return {"base": b, "origin": origin, "scheme": scheme, "no_frag": no_frag,
            "no_query": no_query, "dir": directory}


def _remove_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments of an absolute URL, as URL joining does."""
    def on_parts(u: Column) -> Column:
        origin = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
        rest = F.substring(u, F.length(origin) + 1, 1 << 30)
        path = F.regexp_extract(rest, r"^([^?#]*)", 1)
        tail = F.regexp_extract(rest, r"^[^?#]*(.*)$", 1)
        segments = F.split(F.substring(path, 2, 1 << 30), "/")
        walked = F.aggregate(segments, F.array().cast("array<string>"), lambda up, s: F.when(
            s == "..", F.slice(up, F.lit(1), F.greatest(F.size(up) - 1, F.lit(0)))).when(s == ".", up).otherwise(F.concat(up, F.array(s))))
        ends_in_folder = F.when(path.rlike(r"/\.\.?\z"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
        p = F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(F.concat(walked, ends_in_folder), "/"))).otherwise(path)
        return F.concat(origin, p, tail)
    return let(url, on_parts)


def resolve_url(base: Column | str, href: Column) -> Column:
    """Resolve ``href`` against ``base`` the way a browser or ``urllib.parse.urljoin`` does.

    Absolute URLs are kept; ``//host``, ``/path``, ``?query``, ``#fragment`` and relative
    paths are joined to the matching part of the base. ``base`` may be a literal (the site
    root) or a Column (the page's own URL).
    """
    def join(b: Column, h: Column) -> Column:
        p = _base_parts(b)
        return (
            F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h == "", p["no_frag"])
            .when(h.rlike(SCHEME), h)
            .when(h.startswith("//"), F.concat(p["scheme"], F.lit(":"), h))
            .when(h.startswith("/"), F.concat(p["origin"], h))
            .when(h.startswith("?"), F.concat(p["no_query"], h))
            .when(h.startswith("#"), F.concat(p["no_frag"], h))
            .otherwise(F.concat(p["dir"], h))
        )

    def tidy(u: Column) -> Column:
        return F.when(u.rlike(SCHEME + r"//[^/?#]*/(.*/)?\.\.?(/|[?#]|$)"), _remove_dot_segments(u)).otherwise(u)

    if isinstance(base, str):
        return let(ustrip(href), lambda h: let(join(F.lit(base), h), tidy))
    return let(base, lambda b: let(ustrip(href), lambda h: let(join(b, h), tidy)))


def strip_fragment(url: Column) -> Column:
    """The URL without its ``#fragment``."""
    return F.regexp_replace(url, r"#.*$", "")


def query_param(url: Column, name: str) -> Column:
    """First non-empty value of query parameter ``name``, URL-decoded; null when none.

    A value that is not valid percent-encoding is returned as written.
    """
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    pairs = F.split(query, "&")
    prefix = name + "="
    values = F.transform(
        F.filter(pairs, lambda p: p.startswith(prefix)), lambda p: F.substring(p, len(prefix) + 1, 1 << 30)
    )
    first = F.get(F.filter(values, lambda v: v != ""), 0)
    return let(first, lambda v: F.make_valid_utf8(F.coalesce(F.try_url_decode(v), v)))


def ramz_code_of(ramz_id: Column) -> Column:
    """Programme code of a page id: the last five characters when the id is longer.

    Ids are a one-digit bac followed by a five-digit code, or the bare code.
    """
    return let(ramz_id, lambda r: F.when(F.length(r) > 5, F.substring(r, -5, 5)).otherwise(r))


def url_slug(url: Column) -> Column:
    """File name for a page: ``/`` and ``.`` become ``_``, ``:`` is dropped, ``.html`` appended."""
    return F.concat(F.translate(url, "/.:", "__"), F.lit(".html"))


def id_prefix(ramz_id: Column, ramz_code: Column) -> Column:
    """The page id with its programme code removed: the bac prefix, or ``''``."""
    return F.replace(ramz_id, ramz_code, F.lit(""))


def range_start(ramz_code: Column) -> Column:
    """First code of a code's range: its first three digits followed by ``01``."""
    return F.concat(F.substring(ramz_code, 1, 3), F.lit("01")).try_cast("int")


def detail_url(base: str, ramz_id: Column) -> Column:
    """URL of a programme's detail page."""
    from catalogue_spark import site
    return F.concat(F.lit(base + site.DETAIL_PATH), ramz_id)
