"""Unicode-aware validation and normalisation of personal names."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, regexp_replace, trim

# Unicode's White_Space property. Java's \s would miss U+0085 and the no-break space.
_WHITE_SPACE = r"\p{IsWhite_Space}"


def has_invalid_characters(name: Column) -> Column:
    """Return whether a name contains characters other than Unicode letters and whitespace."""
    return name.rlike(rf"[^\p{{L}}{_WHITE_SPACE}]")


def replace_non_letters(name: Column) -> Column:
    """Normalise a name to NFC, replace each run of non-letters with one space, and trim it."""
    # Spark has no built-in NFC normalisation, but it bundles ICU for collation support.
    nfc_name = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    return trim(regexp_replace(nfc_name, r"\P{L}+", " "))


def normalise_name(name: Column) -> Column:
    """Lowercase a name, collapse each run of whitespace to one space, and trim it."""
    return trim(regexp_replace(lower(name), f"{_WHITE_SPACE}+", " "))
