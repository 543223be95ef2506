"""Word tokenizing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: any run of the 32 ASCII punctuation marks (Java's \p{Punct},
# ' and _ included) or of white space, where white space is Java's \s plus the
# other characters Unicode treats as spaces or separators: the information
# separators \x1c-\x1f, next line \x85 and every \p{Z} character (no-break
# space, the typographic spaces, line and paragraph separators).
WORD_SEPARATORS = r"[\p{Punct}\s\x0b\x1c-\x1f\x85\p{Z}]+"


def words(text: Column) -> Column:
    """Array of lower-cased tokens of ``text``; may contain empty strings at the
    ends, which callers drop."""
    return F.split(F.lower(text), WORD_SEPARATORS)
