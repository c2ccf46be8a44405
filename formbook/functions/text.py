"""Team key normalisation, and parsers that return null for malformed input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numbers import finite_or_null

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,9}+(?:\.[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def team_key(name: Column | str) -> Column:
    """Build a team key by lowercasing the name and replacing spaces with underscores, without trimming."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def trimmed_or_null(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null for blank text."""
    return F.when(~is_blank(text), F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0))


def parse_integer(text: Column) -> Column:
    """Trim and parse a 32-bit integer. Values such as ``3.0`` and ``2019/2020`` become null."""
    return _trim_if_matches(text, _INTEGER_PATTERN).try_cast("int")


def parse_number(text: Column) -> Column:
    """Trim and parse a finite double. Values such as ``NaN``, ``2,10``, ``5/2`` and ``1.5d`` become null."""
    fallback = finite_or_null(_trim_if_matches(text, _DECIMAL_PATTERN).cast("double"))
    return F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double")
    ).otherwise(fallback)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict ``dd/MM/yyyy`` format, returning null if it is invalid."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.like("__/__/____"), parse_iso_date(iso_text))


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches the pattern, else null. This avoids failed casts, which are slow."""
    anchored_pattern = rf"(?U)\A\s*+({pattern})\s*+\z"
    return F.when(
        text.rlike(anchored_pattern), F.regexp_extract(text, anchored_pattern, 1)
    )
