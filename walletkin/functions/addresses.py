"""Address normalisation, validation and binary encoding."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    substring,
    translate,
    trim,
    unhex,
    when,
)

from walletkin.functions.evaluation import prevent_inlining

_DIGITS, _TEXT = b"\x00", b"\x01"


def canonical(address: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    trimmed = trim(address)
    is_ascii = octet_length(trimmed) == length(trimmed)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


def is_malformed(address: Column) -> Column:
    """Return true for non-null addresses that are not ``0x`` followed by 40 lowercase hex digits."""
    return address.isNotNull() & ~address.rlike(r"\A0x[0-9a-f]{40}\z")


@dataclass(frozen=True)
class AddressPacking:
    """Lossless binary encoding of addresses, used because the shuffle codec cannot compress hex digits.

    A well-formed address takes 21 bytes instead of 42; any other string grows by one byte.
    Equality and nulls are preserved, but sort order is not. Non-string addresses are left unchanged.
    """

    is_text: bool

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "AddressPacking":
        return cls(all(dtype == "string" for _, dtype in df.select(*columns).dtypes))

    def pack(self, df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.withColumns({name: _pack_address(col(name)) for name in columns})
            if self.is_text
            else df
        )

    def unpack(self, df: DataFrame, *columns: str) -> DataFrame:
        for name in columns if self.is_text else ():
            df = df.withColumn(name, prevent_inlining(_unpack_address(name)))
        return df


def _pack_address(address: Column) -> Column:
    tagged_text = concat(lit(_TEXT), address.cast("binary"))
    packed = when(is_malformed(address), tagged_text).otherwise(
        concat(lit(_DIGITS), unhex(address.substr(3, 40)))
    )
    # This form lets Spark evaluate downstream null checks on the original address without packing it again.
    return when(address.isNotNull(), coalesce(packed, lit(b"")))


def _unpack_address(column: str) -> Column:
    payload = expr(f"substring({column}, 2)")
    is_text = substring(column, 1, 1) == lit(_TEXT)
    return when(is_text, payload.cast("string")).otherwise(
        concat(lit("0x"), lower(F.hex(payload)))
    )
