"""Column expressions for the line-based text formats.

Edge-list lines are ``src TAB dst``.  Snapshot lines are
``node TAB rank TAB link1,link2,...``.  Ranking lines are ``rank TAB node``.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"  # byte-order mark some files start with

# Decimal grammar accepted by Java's Double.parseDouble (without hex forms):
# optional sign, digits with an optional point (or a leading point), optional
# exponent and an optional float/double suffix; also NaN and Infinity.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)"
    r"([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*$"
)


def file_name(path: Column) -> Column:
    """The last path component."""
    return F.substring_index(path, "/", -1)


def is_hidden_file(path: Column) -> Column:
    """Files whose name starts with '_' or '.' are temporary and never read."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def folder_of(path: Column) -> Column:
    """The path up to (not including) its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def crawl_folder_date(path: Column) -> Column:
    """The date of the ``crawl-YYYY-MM-DD`` folder named in a path."""
    text = F.regexp_extract(path, r"crawl-([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def has_bom(value: Column, line_no: Column) -> Column:
    """A byte-order mark to drop: at the start of line 1."""
    return value.startswith(BOM) & F.coalesce(line_no == 1, F.lit(False))


def raw_line_kind(value: Column, line_no: Column) -> Column:
    """Kind of the cleaned line, computed from the raw value.

    Removing a leading byte-order mark or one trailing CR never changes the
    tab count, so each test reads the raw text with small expressions that
    stay cheap when the optimizer copies them into pushed-down filters.  They
    compare bytes: with one tab, the texts before and after it are all but one byte.
    """
    bom = has_bom(value, line_no)
    cr = value.endswith("\r")
    extra = F.when(bom, F.lit(len(BOM.encode()))).otherwise(F.lit(0)) + cr.cast("int")
    comment = value.startswith("#") | (bom & value.startswith(BOM + "#"))
    head = F.substring_index(value, "\t", 1)
    tail = F.substring_index(value, "\t", -1)
    one_tab = F.octet_length(head) + F.octet_length(tail) + 1 == F.octet_length(value)
    empty_head = (head == "") | (bom & (head == BOM))
    empty_tail = (tail == "") | (tail == "\r")
    return (
        F.when(F.octet_length(value) == extra, F.lit("blank"))
        .when(comment, F.lit("comment"))
        .when(~F.contains(value, F.lit("\t")), F.lit("no_tab"))
        .when(~one_tab, F.lit("extra_field"))
        .when(empty_head | empty_tail, F.lit("empty_id"))
        .otherwise(F.lit("valid"))
    )


def raw_source(value: Column, line_no: Column) -> Column:
    """Text before the tab, without a byte-order mark to drop."""
    head = F.substring_index(value, "\t", 1)
    return F.when(has_bom(value, line_no), F.substr(head, F.lit(2))).otherwise(head)


def raw_target(value: Column) -> Column:
    """Text after the first tab, without one trailing CR."""
    tail = F.substr(value, F.instr(value, "\t") + 1)
    return F.when(tail.endswith("\r"), F.substr(tail, F.lit(1), F.length(tail) - 1)).otherwise(tail)


def java_double(text: Column) -> Column:
    """Parse Java double text; null when it is not one."""
    return F.when(
        text.rlike(JAVA_DOUBLE_PATTERN),
        F.regexp_replace(text, r"[fFdD][\x00-\x20]*$", "").try_cast("double"),
    )


def java_double_text(x: Column) -> Column:
    """Shortest Java-style text of a double (``0.15``, ``3.6E-5``, ``Infinity``).

    Java before release 19 prints some numbers in E-notation with digits that are
    not needed (``5.6843418860808015E-14``).  Those are rounded to the fewest digits
    that still read back as the same number.  From 1E17 on, the last of 17 digits can
    be one off from the nearest.
    """
    text = x.cast("string")
    digits, power = F.substring_index(text, "E", 1).cast("decimal(20,18)"), F.substring_index(text, "E", -1).cast("int")

    def written(number: Column) -> Column:
        plain, ten = F.regexp_replace(number.cast("string"), r"(\.[0-9]+?)0*$", "$1"), r"^(-?1)0\."
        return F.concat(F.regexp_replace(plain, ten, "$1."), F.lit("E"), power + plain.rlike(ten).cast("int"))

    shorter = [written(F.round(digits, k)) for k in range(1, 17)]
    # More numbers read back as a power of two from above it than from below.
    half = F.when(x < 0, F.lit(Decimal("-5E-16"))).otherwise(F.lit(Decimal("5E-16")))
    shorter.insert(15, written(F.round((digits + half).cast("decimal(20,18)"), 15)))
    reads_back = [t.cast("double") == x for t in shorter]
    # Fewer digits never read back where more don't, so most numbers need few tries.
    shortest = F.coalesce(*[F.when(same, t) for same, t in zip(reads_back[:14], shorter)])
    fixed = F.when(reads_back[13], shortest)
    for same, t in zip(reads_back[14:], shorter[14:]):
        fixed = fixed.when(same, t)
    return F.when(F.contains(text, F.lit("E")), fixed.otherwise(text)).otherwise(text)


def narrow(x: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it back exactly."""
    return x.cast("float").cast("double")
