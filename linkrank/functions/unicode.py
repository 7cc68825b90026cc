"""Unicode folding of node ids, for spotting ids that only look different.

Spark has no built-in NFKC normalisation, so these steps are Arrow-batched
pandas UDFs; they only run over distinct ids or link targets.  The UDFs are
built when called so they travel to the workers whole, without the workers
importing this package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


def folded(c: Column) -> Column:
    """NFKC normal form, then full case folding, then outer white space removed."""

    def fold(values):
        import unicodedata as ud

        return values.map(
            lambda s: None if s is None else ud.normalize("NFKC", s).casefold().strip()
        )

    return F.pandas_udf(fold, StringType())(c)


def nfc_normalized(c: Column) -> Column:
    """True when the text is already in NFC form (null for null)."""

    def check(values):
        import unicodedata as ud

        return values.map(lambda s: None if s is None else ud.is_normalized("NFC", s))

    return F.pandas_udf(check, BooleanType())(c)
