"""Parse numeric amounts from price strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, translate, when


def plain_amount(price: Column) -> Column:
    """Parse a plain price like ``12.5`` as a decimal; null for ``$12``, ``12,50`` or free text."""
    is_plain = price.rlike(r"\A[0-9]{1,12}(\.[0-9]{1,4})?\z")
    return when(is_plain, price.try_cast("decimal(16,4)"))


def guessed_amount(price: Column) -> Column:
    """Heuristically parse a free-form price such as ``$1,299.00`` or ``12,99 EUR``.

    Accurate enough for a model feature; reports use :func:`plain_amount`.
    """
    number = regexp_extract(price, r"[0-9][0-9.,]*(E[0-9])?", 0)
    with_decimal_comma = translate(number, ",.", ".")
    with_decimal_point = translate(number, ",", "")
    has_decimal_comma = number.rlike(r",[0-9]{1,2}\z")
    normalized = when(has_decimal_comma, with_decimal_comma).otherwise(
        with_decimal_point
    )
    return nullif(normalized.try_cast("double"), lit(float("inf")))
