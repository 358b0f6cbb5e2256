"""Column expressions for tokenizing catalog text and strictly parsing CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    from_csv,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches one RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on very long fields.
CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^",\r\n]*+)'
# Spark's CSV reader treats NUL and U+FFFF as special characters and corrupts records that contain them.
CSV_RESERVED_PATTERN = r"[\x00\x{FFFF}]"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def terms(*texts: Column | str) -> Column:
    """Tokenize text into lowercase terms of two or more letters, numbers or underscores, keeping duplicates."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(TERM_PATTERN), 0)


def parse_csv_record(line: Column, field_names: list[str]) -> Column:
    """Parse a CSV line into a struct of string fields, or null if its quoting or field count is invalid.

    Whitespace is not trimmed. Empty fields become null, whether quoted or not.
    """
    record_pattern = r"\A" + ",".join([CSV_FIELD_PATTERN] * len(field_names)) + r"\z"

    def extract_field(group: int) -> Column:
        unquoted = regexp_replace(
            regexp_extract(line, record_pattern, group), r'\A"|"\z', ""
        )
        return nullif(replace(unquoted, lit('""'), lit('"')), lit(""))

    regex_parsed = struct(
        *[extract_field(group).alias(name) for group, name in enumerate(field_names, 1)]
    )
    csv_parsed = from_csv(
        line, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
    )
    return when(
        line.rlike(record_pattern),
        when(line.rlike(CSV_RESERVED_PATTERN), regex_parsed).otherwise(csv_parsed),
    )


def parse_strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date, returning null for invalid input."""
    return when(text.rlike(DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_strict_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-3.5`` as a double, returning null for any other format."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
