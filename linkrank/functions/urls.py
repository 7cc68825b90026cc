"""URL references resolved against a base URL (RFC 3986, section 5), as column expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The parts of a URL by the RFC's appendix B, each with its delimiter: scheme, authority, path, query, fragment.
PARTS = r"(?s)^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Parts(NamedTuple):
    """Parts of a URL with their delimiters; a part that is missing is empty text."""

    scheme: Column
    authority: Column
    path: Column
    query: Column
    fragment: Column


def url_parts(url: Column) -> Parts:
    return Parts(*(F.regexp_extract(url, PARTS, group) for group in range(1, 6)))


def trimmed(text: Column) -> Column:
    """Text without ASCII white space around it."""
    return F.regexp_replace(text, r"^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+$", "")


def without_dot_segments(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments applied."""
    rest = F.regexp_replace(path, r"^(\.\.?/)+|^\.\.?$", "")
    segments = F.regexp_extract_all(rest, F.lit("/[^/]*|^[^/]+"), 0)
    here, up = F.lit("/."), F.lit("/..")

    def step(done: Column, segment: Column) -> Column:
        shorter = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(segment == here, done).when(segment == up, shorter).otherwise(F.concat(done, F.array(segment)))

    kept = F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "")
    applied = F.concat(kept, F.when(rest.rlike(r"/\.\.?$"), F.lit("/")).otherwise(F.lit("")))
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), applied).otherwise(path)


def resolved(reference: Column, base: Column) -> Column:
    """The URL that ``reference`` stands for on the page ``base``; null if either is null."""
    r, b = url_parts(reference), url_parts(base)
    beside = F.when((b.authority != "") & (b.path == ""), F.concat(F.lit("/"), r.path)).otherwise(
        F.concat(F.regexp_replace(b.path, r"[^/]*$", ""), r.path)
    )
    merged = F.when(r.path.startswith("/"), r.path).otherwise(beside)
    whole, elsewhere, same = r.scheme != "", r.authority != "", r.path == ""
    path = F.when(whole | elsewhere | ~same, without_dot_segments(F.when(whole | elsewhere, r.path).otherwise(merged))).otherwise(b.path)
    return F.concat(
        F.when(whole, r.scheme).otherwise(b.scheme),
        F.when(whole | elsewhere, r.authority).otherwise(b.authority),
        path,
        F.when(whole | elsewhere | ~same | (r.query != ""), r.query).otherwise(b.query),
        r.fragment,
    )


def page_address(url: Column) -> Column:
    """The page a full URL leads to: no fragment, scheme and host in lower case, at least ``/`` as path."""
    p = url_parts(url)
    user = F.regexp_extract(p.authority, r"(?s)^//(?:.*@)?", 0)
    host = F.substr(p.authority, F.length(user) + 1)
    return F.concat(
        F.translate(p.scheme, UPPER, LOWER), user, F.translate(host, UPPER, LOWER), F.when(p.path == "", F.lit("/")).otherwise(p.path), p.query
    )
