"""Types for columns that changed theirs from one load to the next."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Digits of the largest value of each type of whole numbers.
WHOLE_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
FRACTIONS = (FloatType, DoubleType)
MOST_DIGITS = 38  # in a decimal


def _common_number(a: DataType, b: DataType) -> DataType:
    if type(a) in WHOLE_DIGITS and type(b) in WHOLE_DIGITS:
        return max(a, b, key=lambda t: WHOLE_DIGITS[type(t)])
    if isinstance(a, FRACTIONS) or isinstance(b, FRACTIONS):
        return DoubleType()
    decimals = [t if isinstance(t, DecimalType) else DecimalType(WHOLE_DIGITS[type(t)], 0) for t in (a, b)]
    scale = max(t.scale for t in decimals)
    digits = max(t.precision - t.scale for t in decimals) + scale
    return DecimalType(digits, scale) if digits <= MOST_DIGITS else DoubleType()


def common_type(a: DataType, b: DataType) -> DataType:
    """The type that holds the values of both: the wider number, the time of a date, otherwise text.

    Structs are combined field by field and arrays by their elements. Whole
    numbers and decimals meet floating-point numbers as doubles, so beyond
    2**53 they keep about 16 digits.
    """
    numbers = (*WHOLE_DIGITS, *FRACTIONS, DecimalType)
    times = (DateType, TimestampType, TimestampNTZType)
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        theirs = {f.name: f.dataType for f in b}
        fields = [StructField(f.name, common_type(f.dataType, theirs.pop(f.name, f.dataType))) for f in a]
        return StructType(fields + [StructField(name, kind) for name, kind in theirs.items()])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, numbers) and isinstance(b, numbers):
        return _common_number(a, b)
    if isinstance(a, times) and isinstance(b, times):
        return TimestampType() if TimestampType in (type(a), type(b)) else TimestampNTZType()
    return StringType()


def as_type(value: Column, have: DataType, want: DataType) -> Column:
    """``value`` of type ``have`` as ``want``, a type that ``common_type`` gave for it."""
    if have == want:
        return value
    if isinstance(want, StructType) and isinstance(have, StructType):
        mine = {f.name: f.dataType for f in have}

        def field(name: str, kind: DataType) -> Column:
            found = as_type(value.getField(name), mine[name], kind) if name in mine else F.lit(None).cast(kind)
            return found.alias(name)

        return F.when(value.isNotNull(), F.struct(*[field(f.name, f.dataType) for f in want]))
    if isinstance(want, ArrayType) and isinstance(have, ArrayType):
        return F.transform(value, lambda item: as_type(item, have.elementType, want.elementType))
    if isinstance(want, StringType) and isinstance(have, (StructType, ArrayType, MapType)):
        return F.to_json(value)
    return value.cast(want)
