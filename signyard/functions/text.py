"""Text clean-up that knows Unicode, unlike ``trim`` and ``initcap``, which only know the space."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName

# The characters with the Unicode White_Space property, and the pattern for one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove white space from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_end(text: ColumnOrName) -> Column:
    """Remove trailing white space and keep any indentation."""
    return F.rtrim(text, F.lit(WHITE_SPACE))


def squeeze(text: ColumnOrName, separator: str = " ") -> Column:
    """Strip the text and turn each inner run of white space into one separator; null gives ''."""
    return null_as_empty(F.regexp_replace(strip(text), f"{SPACE}+", separator))


def null_as_empty(text: ColumnOrName) -> Column:
    """The text, or '' for null."""
    return F.coalesce(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """True unless the text is null or ''; never null."""
    return null_as_empty(text) != ""


def empty_as_null(text: ColumnOrName) -> Column:
    """The text, or null for ''."""
    return F.nullif(text, F.lit(""))


def capitalize(text: ColumnOrName) -> Column:
    """An upper-case first character and a lower-case rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of letters, so hyphens, digits and apostrophes start new words."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(words, capitalize), "")


def recode(text: Column, table: Mapping[str, str], otherwise: Column) -> Column:
    """Look the text up in a short fixed table."""
    if not table:
        return otherwise
    entries = [F.lit(side) for entry in table.items() for side in entry]
    return F.coalesce(F.try_element_at(F.create_map(*entries), text), otherwise)


def comma_list(text: ColumnOrName) -> Column:
    """The stripped, non-empty pieces between commas; null gives an empty list."""
    pieces = F.transform(F.split(null_as_empty(text), ","), strip)
    return F.array_remove(pieces, "")


def before(text: ColumnOrName, marker: str) -> Column:
    """The text before the first marker, or all of it if there is none."""
    return F.substring_index(text, marker, 1)


def after(text: ColumnOrName, marker: str) -> Column:
    """The text after the first marker, or '' if there is none."""
    return F.substr(text, F.length(before(text, marker)) + (len(marker) + 1))
