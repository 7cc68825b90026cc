"""Find credentials in texts, linking the parts of multipart ones.

Strong patterns (assignments, access-key ids, long hexadecimal strings) are
reported wherever they occur.  A weak candidate, a long token of mixed
character classes, is reported only if a complementary part (an access
identifier or an endpoint) lies beside it in the same scope, a block of text
between blank lines.  The host and path of an address are an endpoint; what it
holds before the host or after the path can be a secret for it.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import load_table

KINDS = ("assign", "access", "hex", "linked")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def span_finder():
    """Return ``find(text) -> [(kind, start, end)]``, sorted by start and kind; ends are exclusive."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    access = re.compile(r"AKIA[A-Z0-9]+")
    token = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
    hexadecimal = re.compile(r"[0-9a-f]{24,}")
    classes = [re.compile(c) for c in ("[a-z]", "[A-Z]", "[0-9]")]
    identifier = re.compile(r"(?:client_?id|key_?id|user(?:name)?|login|account)[\"']?\x20*[:=]", re.I | re.A)
    address = re.compile(r"[a-z][a-z0-9+.-]{1,20}://(?:[^\s\"'<>/?#@]*@)?([^\s\"'<>?#]*)[^\s\"'<>]*", re.I | re.A)
    endpoint = re.compile(r"\b(?:host|endpoint|server)[\"']?\x20*[:=]", re.I | re.A)
    blank = re.compile(r"\n[\x20\t\r]*\n")
    rank = {k: i for i, k in enumerate(KINDS)}

    def linked(text, weak, strong):
        """Sweep weak candidates and complementary parts by position, scope by scope.

        A part completes the candidates that it doesn't overlap: those after the
        first end of a part, and those before the last start of one.  An address
        doesn't complete a candidate that is itself part of an address.
        """
        parts = [(s, "part", e) for k, s, e in strong if k == "access"]
        parts += [(m.start(), "part", m.end()) for p in (identifier, endpoint) for m in p.finditer(text)]
        addresses = [(m.start(1), "address", m.end(1)) for m in address.finditer(text) if m[1]]
        if not parts and not addresses:
            return []

        def in_address(start, end):
            at = bisect_left(addresses, (end,)) - 1
            return at >= 0 and addresses[at][2] > start

        events = sorted([(m.start(), "end") for m in blank.finditer(text)] + parts + addresses + [(s, "weak", e) for s, e in weak])
        nothing = (len(text) + 1, -1)
        found, waiting, reach = [], [], {"part": nothing, "address": nothing}
        for event in [*events, (len(text), "end")]:
            if event[1] == "weak":
                waiting.append(("linked", event[0], event[2]))
            elif event[1] != "end":
                reach[event[1]] = min(reach[event[1]][0], event[2]), event[0]
            else:
                for _, start, end in waiting:
                    usable = [reach["part"]] if in_address(start, end) else reach.values()
                    found += [("linked", start, end)] * any(first_end <= start or end <= last_start for first_end, last_start in usable)
                waiting, reach = [], {"part": nothing, "address": nothing}
        return found

    def find(text):
        spans, weak, lower = [], [], text.lower()
        if any(w in lower for w in ("passw", "secret", "token", "api")):
            spans += [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            spans += [("access", *m.span()) for m in access.finditer(text) if len(m[0]) >= 20]
        for m in token.finditer(text):
            inside = [("hex", m.start() + h.start(), m.start() + h.end()) for h in hexadecimal.finditer(m[0])]
            spans += inside
            if not inside and all(c.search(m[0]) for c in classes):
                weak.append(m.span())
        weak = [(s, e) for s, e in weak if not any(s < b and a < e for _, a, b in spans)] if len(weak) * len(spans) < 10_000 else _apart(weak, spans)
        if weak:
            spans += linked(text, weak, spans)
        return sorted(spans, key=lambda x: (x[1], rank[x[0]]))

    def _apart(weak, spans):
        """Candidates that touch no span, by one sweep over both sorted lists."""
        out, spans, i, reach = [], sorted(spans, key=lambda x: x[1]), 0, 0
        for s, e in sorted(weak):
            while i < len(spans) and spans[i][1] < e:
                reach, i = max(reach, spans[i][2]), i + 1
            if reach <= s:
                out.append((s, e))
        return out

    return find


def secret_spans(text: Column) -> Column:
    """Spans of credentials in code points; a null text has none."""
    find = span_finder()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def batch(texts):
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find(t.as_py() or "")] for t in texts], kind)

    return F.arrow_udf(batch, SPANS, F.ArrowUDFType.SCALAR)(text)


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Add the credential spans of column ``text`` as column ``name``; rows and other columns stay."""
    return docs.withColumn(name, secret_spans(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the credential spans of every document."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(load_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
