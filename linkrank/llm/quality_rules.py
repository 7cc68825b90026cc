"""Rule-based quality filter: one table of thresholds, one Spark projection.

Every measure is a built-in Spark expression over the whole text, so the filter
runs inside the scan's stage without shuffles or user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import load_table

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is it that for with was as on are be this by from or "
    "der die das und in ist zu den von mit für auf im ein eine nicht sich dem als "
    "le la les de des du et un une que qui dans pour au par est sur avec "
    "el los las y en que un una por con no se del al lo"
).split()


class Rule(NamedTuple):
    """A text passes if ``least <= measure <= most`` (None: no bound)."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeated_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 14),
    Rule("symbol_ratio", None, 0.25),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("stop_words", 2, None),
)


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words lying in a 3-word window that occurs at least twice in the text.

    Texts whose window hashes are all different are done at once.  In others
    windows are sorted by hash and position, so equal ones become neighbours,
    and neighbours with the same hash are compared word by word.
    """
    n = F.size(words)
    triples = F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c"))
    hashes = F.slice(F.transform(triples, lambda x: F.xxhash64(x)), 1, F.greatest(n - 2, F.lit(0)))

    def equal(x: Column, y: Column) -> Column:
        window = lambda z: F.slice(words, z["at"] + 1, 3)
        return F.coalesce((x["hash"] == y["hash"]) & (window(x) == window(y)), F.lit(False))

    def again(w: Column) -> Column:
        return F.filter(w, lambda x, k: equal(x, F.get(w, k - 1)) | equal(x, F.get(w, k + 1)))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        hit = F.size(F.array_distinct(F.flatten(F.transform(_bind(placed, again), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(hit)

    return _bind(hashes, count)


def measures(text: Column) -> Column:
    """Struct of counts and ratios of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE_RUN), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    stop = F.array(*[F.lit(w) for w in dict.fromkeys([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)])])

    def counted(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _bind(lines, F.size).cast("long").alias("n_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(w, stop)).cast("long").alias("n_stop_words"),
        )

    return _bind(words, counted)


def ratios(m: Column) -> dict[str, Column]:
    """The measures that rules can name, from a :func:`measures` struct."""
    per_word = F.greatest(m["n_words"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_length": m["word_chars"] / per_word,
        "symbol_ratio": m["n_symbols"] / per_word,
        "stop_words": m["n_stop_words"],
        "repeated_word_ratio": m["n_repeat_words"] / per_word,
        "duplicate_line_ratio": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Compile the rule table to one boolean expression."""
    known, verdict = ratios(m), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict = verdict & (known[rule.measure] >= rule.least)
        if rule.most is not None:
            verdict = verdict & (known[rule.measure] <= rule.most)
    return verdict


def with_measures(docs: DataFrame, name: str = "measures") -> DataFrame:
    """Add the measures of column ``text`` as struct column ``name``; rows and other columns stay."""
    return docs.withColumn(name, measures(F.col("text")))


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document.

    Empty, blank and null texts have zero counts and fail.  ``base_failed``
    holds the two hard rules (too few words, mostly repeated windows);
    ``kept`` needs every rule of the table.
    """
    def report(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*counts, failed.alias("base_failed"), (~failed & passes(m)).alias("kept"))

    docs = load_table(spark, folder, "documents")
    return docs.select("doc_id", F.inline(F.array(_bind(measures(F.col("text")), report))))
