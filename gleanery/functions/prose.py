"""Section extraction and tokenization for free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column
from gleanery.functions.strings import trim

# Words too common to be informative.
STOP_WORDS = tuple(
    "a an and are as at be for i in is it of on that the this to we with".split()
)

WORD_CHARACTERS = r"\p{L}\p{Nd}_"
# Group 1 captures a word with its internal apostrophes; a trailing 's is matched but not captured.
WORD = f"([{WORD_CHARACTERS}]++(?:'(?!s(?![{WORD_CHARACTERS}']))[{WORD_CHARACTERS}]*+)*+)(?:'s)?"


def extract_sections(text: ColumnOrName, marker: str) -> Column:
    """Extract the lines between each `marker` line and the next blank line, joined by spaces.

    The text and its lines are trimmed first. Sections may overlap, and a section that is not
    terminated by a blank line is dropped.
    """
    lines = F.array_join(F.transform(F.split(trim(text), r"\R"), trim), "\n")
    section_pattern = rf"(?md)^{re.escape(marker)}\n(?=((?:.++\n)*+)\n)"
    return F.transform(
        F.regexp_extract_all(lines, F.lit(section_pattern), 1),
        lambda section: F.rtrim(F.replace(section, F.lit("\n"), F.lit(" "))),
    )


def join_sections(sections: ColumnOrName) -> Column:
    """Concatenate a document's sections into one lowercase string, or null if it has none."""
    return F.when(F.array_size(sections) > 0, F.lower(F.array_join(sections, " ")))


def tokens(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words in order, dropping leading apostrophes and trailing 's."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)


def is_term(token: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return whether a token is neither a stop word nor a number."""
    token = as_column(token)
    return ~token.isin(list(stop_words)) & token.rlike(r"\P{Nd}")
