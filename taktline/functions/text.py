"""Four levels of string normalization. All of them treat a null cell as an empty string."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, upper

# Unicode whitespace, as a string of characters and as a regex character class. Spark's built-in trim
# removes only U+0020. The zero-width space U+200B is not whitespace.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WHITE_SPACE_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, also escaping ``${...}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def build_full_match_pattern(pattern: str) -> str:
    """Return a SQL regex literal that fully matches ``pattern``, allowing surrounding whitespace."""
    return rf"r'^{WHITE_SPACE_CLASS}*+{pattern}{WHITE_SPACE_CLASS}*+\z'"


def _trim_sql(cell: str) -> str:
    # Trimming with a large character set is slow, and most cells start and end with visible ASCII.
    is_trimmed = (
        f"{cell} >= '!' AND {cell} < '~' AND substr({cell}, -1) BETWEEN '!' AND '~'"
    )
    return f"coalesce(if({is_trimmed}, {cell}, btrim({cell}, {quote_literal(WHITE_SPACE)})), '')"


def trimmed(cell: str) -> Column:
    """Strip leading and trailing whitespace from the cell."""
    return expr(_trim_sql(cell))


def squeezed(cell: str) -> Column:
    """Trim the cell and remove its internal ASCII spaces."""
    return expr(f"replace({_trim_sql(cell)}, ' ', '')")


def folded(cell: str) -> Column:
    """Apply :func:`squeezed` and uppercase the result, so that ``b 1`` and ``B1`` compare equal."""
    return upper(squeezed(cell))


def compacted(cell: str) -> Column:
    """Uppercase the cell and remove all whitespace and zero-width spaces."""
    return expr(
        rf"upper(regexp_replace(coalesce({cell}, ''), r'[{WHITE_SPACE_CLASS}\x{{200B}}]', ''))"
    )
