"""String cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"
# A local part of dot-separated segments, an @, and a domain with an alphabetic TLD.
EMAIL_PATTERN = (
    r"[A-Za-z0-9_%+'-]+(?:\.[A-Za-z0-9_%+'-]+)*+@(?:[A-Za-z0-9-]+\.)++[A-Za-z]{2,}"
)
# A word is a sequence of ASCII letters and apostrophes.
WORD_PATTERN = "[a-zA-Z']+"


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return when(text != "", text)


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(text, lit(old), lit(new))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_email(text: Column) -> Column:
    """Return whether the untrimmed string is an email address; false for null."""
    return text.isNotNull() & is_full_match(text, EMAIL_PATTERN)


def display_name(email: Column) -> Column:
    """Return the part before the first @, with its first character uppercased and the rest unchanged."""
    local_part = substring_index(email, "@", 1)
    return concat(upper(substring(local_part, 1, 1)), substr(local_part, lit(2)))


def extract_words(text: Column) -> Column:
    """Tokenize text into an array of words made of ASCII letters and apostrophes."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def single_quote(text: Column) -> Column:
    """Wrap text in single quotes, backslash-escaping embedded single quotes and backslashes."""
    return concat(lit("'"), regexp_replace(text, r"['\\]", r"\\$0"), lit("'"))
