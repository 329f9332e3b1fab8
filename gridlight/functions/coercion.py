"""Typing of DBF attribute text.

Overlay attributes arrive as the text of their DBF fields.  Ids become ints
and areas doubles:

* ``coerce_id``      - the value if the text is a number with an integral value
  in int range ('7', '7.000000'), else NULL.  A missing id is NULL, never 0,
  because cell 0 is a real cell.
* ``coerce_measure`` - the number, or 0.0 when the text is blank or not a number.

``compat`` variants check the declared field type instead of converting: a
blank id is 0, an id counts only in an ``int`` field, and an area only in a
``double`` field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

ID_FIELDS = ("nl_obs", "pop_part", "nl_part", "pop_obs")
AREA_FIELDS = ("pop_area", "int_area", "nl_area")
# The fragment's seven attributes in record order.
FRAGMENT_FIELDS = ("nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs")


# Digits with an optional sign, decimal point and exponent.  Casts also accept
# type suffixes ("7f"), hexadecimal floats, "NaN" and "Infinity"; data has none.
NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
PLAIN_NUMBER = f"^{NUMBER}$"


def is_plain_number(text: Column) -> Column:
    return F.trim(text).rlike(PLAIN_NUMBER)


def typed_number(text: Column, dtype: str) -> Column:
    """Trimmed text as a number of type ``dtype``, NULL if it is not written as a plain number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(dtype))


def as_number(text: Column) -> Column:
    """Trimmed text as a double, NULL if it is blank or not a number."""
    return typed_number(text, "double")


def is_blank(text: Column) -> Column:
    """NULL, empty or only spaces."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def is_int_value(d: Column) -> Column:
    """True when the double ``d`` holds a whole number in int range."""
    return (d >= F.lit(float(INT_MIN))) & (d <= F.lit(float(INT_MAX))) & (d % F.lit(1.0) == F.lit(0.0))


def coerce_id(text: Column) -> Column:
    d = as_number(text)
    return F.when(is_int_value(d), d.cast("int"))


def coerce_measure(text: Column) -> Column:
    return F.coalesce(as_number(text), F.lit(0.0))


def dbf_value_type(field_type: Column, width: Column, decimals: Column) -> Column:
    """The type a DBF field descriptor declares: 'int', 'long', 'double' or 'string'.

    ``F`` or ``N`` with decimals is a double; ``N`` without decimals is an int
    below width 10 and a long from width 10 on.
    """
    return (
        F.when((field_type == "F") | ((field_type == "N") & (decimals > 0)), F.lit("double"))
        .when((field_type == "N") & (width < 10), F.lit("int"))
        .when(field_type == "N", F.lit("long"))
        .otherwise(F.lit("string"))
    )


def coerce_id_compat(text: Column, value_type: Column) -> Column:
    """Id in compat mode: blank is 0, only int fields count."""
    return (
        F.when(is_blank(text), F.lit(0))
        .when(value_type == "int", F.coalesce(coerce_id(text), F.lit(0)))
        .otherwise(F.lit(None).cast("int"))
    )


def coerce_measure_compat(text: Column, value_type: Column) -> Column:
    """Area in compat mode: only double fields count, else 0.0."""
    return F.when(value_type == "double", coerce_measure(text)).otherwise(F.lit(0.0))
