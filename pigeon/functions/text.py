"""Message text: words, lengths and normalised forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of letters, marks and digits; runs joined by a single
# apostrophe form one word ("don't").
WORD = r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}\p{M}\p{N}]+)*"

# A letter, mark or digit: content without one has no words.
WORD_CHAR = r"[\p{L}\p{M}\p{N}]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(content: Column | str, pattern: str = WORD) -> Column:
    """Array of the lower-cased words of a text; NULL text gives no words.

    Lower-casing is Unicode full case mapping (a final capital sigma becomes
    a final small sigma).  There are no stop words, stemming or entity
    decoding: ``&lt;`` yields the word ``lt``.
    """
    v = _c(content)
    return F.when(v.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.lower(v), F.lit(pattern), 0)
    )


def word_count(content: Column | str) -> Column:
    """Number of words of a text (0 for NULL)."""
    return F.size(words(content))


def has_word(content: Column | str) -> Column:
    """True when the text holds a letter, mark or digit."""
    return _c(content).rlike(WORD_CHAR)


def code_points(content: Column | str) -> Column:
    """Length in Unicode code points, untrimmed."""
    return F.char_length(_c(content))


def text_form(content: Column | str) -> Column:
    """Lower-cased text with white-space runs collapsed and ends trimmed."""
    v = F.lower(_c(content))
    v = F.regexp_replace(v, r"\p{IsWhite_Space}+", " ")
    return F.regexp_replace(v, r"^ | \z", "")
