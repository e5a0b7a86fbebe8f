"""Cleaning of scraped cell text into typed values, as native column expressions.

Every cleaner is NULL-safe and never raises, whatever the text: a regular-expression
guard admits only well-formed input before a ``try_*`` conversion, so results do not
depend on ANSI mode. None of these is a Python UDF; they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware trimming: Spark's trim() removes only ASCII spaces, scraped text also
# carries tabs, newlines and no-break spaces.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A finite number in ASCII digits: optional sign, digits with optional fraction (or a
# bare fraction such as .750), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Whole-text 'a-b' pair of unsigned integers, spaces allowed around the dash.
PAIR_PATTERN = r"(?U)^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"

# English month abbreviations accepted by the game date reader.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

EM_DASH = "—"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col) -> Column:
    """Strip leading and trailing whitespace, Unicode spaces included."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def clean_int(col) -> Column:
    """Cell text to a whole number: commas removed, truncated toward zero, else NULL.

    '1,234' -> 1234, '12.9' -> 12, '-3.7' -> -3, '1e3' -> 1000; '-', '', 'DNP', '5f',
    '45%', 'inf' and 'nan' -> NULL; values outside the int range -> NULL.
    """
    s = F.regexp_replace(unicode_trim(col), ",", "")
    as_double = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    truncated = F.when((as_double > F.lit(-2147483649.0)) & (as_double < F.lit(2147483648.0)),
                       as_double.cast("long"))
    return truncated.try_cast("int")


def clean_float(col) -> Column:
    """Cell text to a double with '%' removed and no rescaling: '45.5%' -> 45.5, '.750' -> 0.75.

    Commas are not removed, so '1,234.5' -> NULL; '', '-', 'nan' and 'inf' -> NULL.
    """
    s = F.regexp_replace(unicode_trim(col), "%", "")
    number = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def split_pair(col) -> tuple[Column, Column]:
    """'95-269' -> (95, 269); '3 - 4' -> (3, 4); anything else -> (NULL, NULL).

    An unmatched pattern extracts '' for both groups, which casts to NULL.
    """
    c = _c(col)
    first = F.regexp_extract(c, PAIR_PATTERN, 1).try_cast("int")
    second = F.regexp_extract(c, PAIR_PATTERN, 2).try_cast("int")
    both = first.isNotNull() & second.isNotNull()
    return F.when(both, first), F.when(both, second)


def height_inches(col) -> Column:
    """Feet-inches text to inches: '6-1' -> 73, '6-13' -> 85, "6'1" -> NULL (and NULL beyond the int range)."""
    ft, inch = split_pair(col)
    return (ft.cast("long") * 12 + inch).try_cast("int")


def height_display(inches) -> Column:
    """Inches back to feet-inches text; an em dash for NULL or 0."""
    i = _c(inches)
    return F.when(i.isNull() | (i == 0), F.lit(EM_DASH)).otherwise(
        F.concat(F.floor(i / 12).cast("string"), F.lit("-"), F.pmod(i, F.lit(12)).cast("string")))


def game_date(col) -> Column:
    """Raw game date to a date.

    A leading three-letter word and the whitespace after it are removed, then the rest
    must read 'MMM d, yyyy'. 'Fri Nov 7, 2025' -> 2025-11-07; 'Nov 7, 2025' (its month is
    removed as the word), 'TBA', '11/07/2025' and impossible dates -> NULL.
    """
    rest = F.regexp_replace(_c(col), r"^[A-Za-z]{3}\s+", "")
    well_formed = rest.rlike(rf"^(?i:{MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}$")
    return F.when(well_formed, F.try_to_date(rest, "MMM d, yyyy"))


def number_text(col) -> Column:
    """A number as its decimal digits, or an em dash when NULL."""
    return F.coalesce(_c(col).cast("string"), F.lit(EM_DASH))


def url_param(url, name: str, fallback: str | None = None) -> Column:
    """First non-blank value of query parameter ``name`` in ``url``, URL-decoded.

    The query string is the text after the first '?' up to any '#', split on '&'. '+'
    decodes to a space and %XX escapes as UTF-8; when decoding fails the raw value is
    kept. NULL when the parameter is absent or blank. With ``fallback`` the parameter
    of that name is tried when ``name`` has no value.
    """
    u = _c(url)
    query = F.regexp_extract(u, r"^[^?]*\?([^#]*)", 1)
    pairs = F.split(query, "&")

    def first_value(param: str) -> Column:
        values = F.transform(
            F.filter(pairs, lambda p: p.startswith(param + "=")),
            lambda p: F.substring(p, len(param) + 2, 1 << 30))
        # Escapes that are no UTF-8 decode to a replacement character; that counts as failed.
        decoded = F.transform(values, lambda v: F.coalesce(
            F.when(~F.try_url_decode(v).contains("\ufffd") | F.upper(v).contains("%EF%BF%BD"), F.try_url_decode(v)), v))
        return F.get(F.filter(decoded, lambda v: F.length(unicode_trim(v)) > 0), 0)

    out = first_value(name)
    if fallback:
        out = F.coalesce(out, first_value(fallback))
    return F.when(F.instr(u, "?") > 0, out)
