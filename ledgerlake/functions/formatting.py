"""Display text for amounts, fixed to US conventions whatever the locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_integer(amount: Column) -> Column:
    """1234567 -> '1,234,567'; -1234 -> '-1,234'; NULL stays NULL."""
    return F.call_function("format_number", amount, F.lit("#,##0"))


def grouped_decimal(amount: Column) -> Column:
    """Grouped thousands, at most 3 decimals, trailing fraction zeros and a
    bare point dropped: 1234.50 -> '1,234.5'; 2.000 -> '2'."""
    return F.call_function("format_number", amount, F.lit("#,##0.###"))


def gain_or_loss(amount: Column) -> Column:
    """'gain' above zero, 'loss' at or below zero, NULL when NULL."""
    return F.when(amount > 0, F.lit("gain")).when(amount <= 0, F.lit("loss"))


def day_label(day: Column) -> Column:
    """A date as '01-Jul-22' (English month abbreviations)."""
    return F.date_format(day, "dd-MMM-yy")


def format_report(df, amounts=(), signed=(), dates=()):
    """Display columns for an export: each column in ``amounts`` as grouped
    text (whole numbers for integers, at most 3 decimals otherwise), a
    ``<column>_sign`` of 'gain' or 'loss' for each column in ``signed``, and
    each column in ``dates`` as a day label.  Other columns pass through."""
    from pyspark.sql import types as T

    out = df
    for name in signed:
        out = out.withColumn(f"{name}_sign", gain_or_loss(F.col(name)))
    for name in amounts:
        kind = df.schema[name].dataType
        text = grouped_integer(F.col(name)) if isinstance(kind, T.IntegralType) else grouped_decimal(F.col(name))
        out = out.withColumn(name, text)
    for name in dates:
        out = out.withColumn(name, day_label(F.col(name)))
    return out
