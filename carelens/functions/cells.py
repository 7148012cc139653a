"""Parse a feed's raw string columns into typed values.

A value is *missing* if it is null or a common null token. Any other value is *valid* if it
matches its column's format and *malformed* otherwise. Parsers return null for both missing and
malformed values and never raise; use `is_unreadable` to distinguish the two.

Spark's casts are more lenient than the feed formats (they accept `12d` as a number and `2022`
as a date), so each parser validates the format before casting. Parsers take a column name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from carelens.functions.measures import finite_or_null

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_NULL_TOKENS_SQL = "('" + "', '".join(NULL_TOKENS) + "')"

# Text and numeric sentinels for an unrated hospital in the rating files, and the maximum rating.
UNRATED_TEXT = "Not Available"
UNRATED = -1
MAX_RATING = 5

# Number, integer and date formats. `\z` rejects the trailing newline that `$` allows.
NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d\1\d\d\z"


def text(col_name: str) -> Column:
    """Return the raw string unchanged, or null if it is missing."""
    return expr(f"CASE WHEN {col_name} NOT IN {_NULL_TOKENS_SQL} THEN {col_name} END")


def number(col_name: str) -> Column:
    """Parse the column as a finite double."""
    return finite_or_null(parse_number_or_sentinel(col_name))


def parse_number_or_sentinel(col_name: str) -> Column:
    """Parse like `number`, but return NaN or infinity for malformed values (see `is_marked`).

    Validating many columns this way keeps the generated code small enough for the JVM to compile.
    """
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({col_name} AS double)"
        f" WHEN {col_name} NOT IN {_NULL_TOKENS_SQL} THEN double('NaN') END"
    )


def is_marked(name: str) -> Column:
    """Check whether `parse_number_or_sentinel` flagged a value as malformed; null if missing."""
    return expr(f"abs({name}) >= double('inf')")


def parse_integer(col_name: str) -> Column:
    """Parse the column as a 32-bit integer. Decimals such as `3.0` are malformed."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({col_name} AS int) END"
    )


def date(col_name: str) -> Column:
    """Parse a valid calendar date formatted as `2022-10-21` or `2022/10/21`."""
    cast_sql = f"try_cast(replace({col_name}, '/', '-') AS date)"
    return expr(f"CASE WHEN {col_name} RLIKE r'{DATE_PATTERN}' THEN {cast_sql} END")


def parse_yes_flag(col_name: str) -> Column:
    """Return true for exactly `Yes` and false for anything else, including missing values."""
    return col(col_name).eqNullSafe("Yes")


def parse_rating_code(col_name: str) -> Column:
    """The rating as delivered, not checked for range, with `UNRATED` for `Not Available`."""
    return when(col(col_name) == UNRATED_TEXT, UNRATED).otherwise(
        parse_integer(col_name)
    )


def is_valid_rating_code(code: Column) -> Column:
    """Check whether a rating code is in range. Null is invalid: unrated must be explicit."""
    return coalesce(code.between(UNRATED, MAX_RATING), lit(False))


def rating(code: Column) -> Column:
    """Convert a code to a rating, or null for an unrated hospital. Zero is a valid rating."""
    return nullif(code, lit(UNRATED))


def is_unreadable(col_name: str, parsed: Column | str) -> Column:
    """Check whether a non-missing value failed to parse."""
    return isnull(parsed) & isnotnull(text(col_name))
