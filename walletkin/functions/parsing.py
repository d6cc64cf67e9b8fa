"""Strict string parsers. Invalid input yields null rather than an error or a coerced value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    transform,
    when,
    xxhash64,
)

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into untrimmed fields, returning null if its quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``ddMMyyyy`` format."""
    iso_text = concat_ws("-", text.substr(5, 4), text.substr(3, 2), text.substr(1, 2))
    return when(length(text) == 8, iso_date(iso_text))


def parse_integer(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, with an optional leading minus sign, as a bigint."""
    return when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits, with an optional leading minus sign and optional fractional part, as a double."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def extract_json_string(document: Column, field_name: str) -> Column:
    """Extract a top-level string field if ``document`` is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the document is
    wrapped in a two-element array with a sentinel containing the document's hash. The sentinel is
    parsed as the second element only if there is no trailing content.
    """
    envelope = concat(
        lit("["),
        document,
        lit(',{"_hash":'),
        xxhash64(document).cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        envelope,
        f"array<struct<`{field_name}`: variant, _hash: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_field(elements: Column) -> Column:
        value = get(elements, 0)[field_name]
        sentinel_matches = get(elements, 1)["_hash"] == xxhash64(document).cast(
            "string"
        )
        return when(
            sentinel_matches & (schema_of_variant(value) == "STRING"),
            value.cast("string"),
        )

    # Bind the parsed envelope to a lambda variable so that it is parsed only once per row.
    return transform(array(parsed), extract_field)[0]
