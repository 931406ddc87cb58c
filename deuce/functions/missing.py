"""Missing-value tokens of the season files.

The feed spells a missing value in many ways.  A cell whose whole text is one
of these tokens (exact, case-sensitive, untrimmed) means "no value".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cell texts that mean "missing", as the feed's CSV readers have always
# treated them: the empty string and eighteen spellings of NA / NaN / NULL.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(c: Column) -> Column:
    """The cell text, or NULL when the cell is NULL or a missing-value token."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def missing_token(c: Column) -> Column:
    """Which token spells a missing cell: '' for NULL or empty, the token text
    otherwise; NULL for a cell that holds a value."""
    return F.when(c.isNull(), F.lit("")).when(c.isin(*MISSING_TOKENS), c)
