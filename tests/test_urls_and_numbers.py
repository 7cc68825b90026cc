"""URL resolution by the standard's own examples, and shortest number text."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from linkrank.functions.text import java_double_text
from linkrank.functions.urls import page_address, resolved, trimmed

#: RFC 3986, section 5.4: references on the page http://a/b/c/d;p?q and what they stand for.
EXAMPLES = """
g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g | ?y http://a/b/c/d;p?y
g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g#s http://a/b/c/g#s | g?y#s http://a/b/c/g?y#s | ;x http://a/b/c/;x
g;x http://a/b/c/g;x | g;x?y#s http://a/b/c/g;x?y#s | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/ | ../ http://a/b/
../g http://a/b/g | ../.. http://a/ | ../../ http://a/ | ../../g http://a/g | ../../../g http://a/g | ../../../../g http://a/g
/./g http://a/g | /../g http://a/g | g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g.. | ..g http://a/b/c/..g
./../g http://a/b/g | ./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h | g/../h http://a/b/c/h | g;x=1/./y http://a/b/c/g;x=1/y
g;x=1/../y http://a/b/c/y | g?y/./x http://a/b/c/g?y/./x | g?y/../x http://a/b/c/g?y/../x | g#s/./x http://a/b/c/g#s/./x
g#s/../x http://a/b/c/g#s/../x | http:g http:g
"""


def test_references_resolve_as_the_standard_says(spark):
    pairs = [tuple(e.split()) for e in EXAMPLES.replace("\n", "|").split("|") if e.strip()] + [("", "http://a/b/c/d;p?q"), (None, None)]
    rows = spark.createDataFrame(pairs, "reference string, expected string")
    found = rows.select("reference", "expected", resolved(F.col("reference"), F.lit("http://a/b/c/d;p?q")).alias("url")).collect()
    assert len(found) == 43 and [(r.reference, r.url) for r in found] == pairs
    assert spark.range(1).select(resolved(F.lit("x"), F.lit("http://a")).alias("u")).first().u == "http://a/x"


def test_page_addresses(spark):
    pages = {"HTTP://Me:Pw@Host.Example:80?Q#f": "http://Me:Pw@host.example:80/?Q", "https://a.example/P#": "https://a.example/P", "mailto:A@b": "mailto:A@b"}
    rows = spark.createDataFrame([(f" \t{u}\n",) for u in pages], "u string").select(page_address(trimmed(F.col("u"))).alias("p")).collect()
    assert [r.p for r in rows] == list(pages.values())


def java_text(x):
    """The fewest digits that read back, as Java writes them."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        plain = format(Decimal(repr(x)), "f")
        return plain if "." in plain else f"{plain}.0"
    mantissa, _, power = f"{Decimal(repr(x)):E}".partition("E")
    head, _, tail = mantissa.partition(".")
    return f"{head}.{tail.rstrip('0') or '0'}E{int(power)}"


def test_number_text_is_shortest(spark):
    rng = random.Random(4)
    numbers = [2.0**-k for k in range(1000)] + [float(f"{rng.randrange(1, 10 ** rng.randrange(1, 17))}e{rng.randrange(-40, 1)}") for _ in range(3000)]
    numbers += [1e23, 2e23, -1e23, 2e-3, 0.15, 0.15000000596046448, 123456.0, 1e7, 0.0, -0.5, 5.684341886080802e-14] + [rng.random() for _ in range(1000)]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", java_double_text(F.col("x")).alias("text")).collect()
    assert [(r.x, r.text) for r in rows if r.text != java_text(r.x)] == []
    special = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r.t for r in special.select(java_double_text(F.col("x")).alias("t")).collect()] == ["NaN", "Infinity", "-Infinity", None]
