"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; none of it runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column whose stored name may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def round_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even after scaling, the way pandas ``round`` does.

    ``bround`` works on the decimal expansion and disagrees with pandas on
    values such as 1.015, so the value is scaled, rounded with ``rint`` and
    scaled back.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den``; a zero or NULL denominator gives ``default``."""
    r = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def nullable_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` or NULL when the denominator is 0 or NULL (never an error)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean across columns skipping NULLs; NULL when every input is NULL."""
    cs = [col_of(c) for c in cols]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cs), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def weighted_sum(weights: Mapping[str, float] | Iterable[tuple[str | Column, float]]) -> Column:
    """Linear composite ``Σ w_i · c_i``; NULL if any input is NULL."""
    items = weights.items() if isinstance(weights, Mapping) else weights
    out = None
    for c, w in items:
        term = col_of(c) * F.lit(float(w))
        out = term if out is None else out + term
    return out


def year_from_text(c: str | Column, century: int = 1900) -> Column:
    """The integer after the last ``/`` of a date text; two-digit years get ``century``."""
    y = F.trim(F.substring_index(col_of(c), "/", -1)).try_cast("int")
    return F.when(y < 100, y + F.lit(century)).otherwise(y)


def clean_number(c: str | Column) -> Column:
    """Digits grouped with commas (and padded with spaces) as a long; NULL if unparseable."""
    s = F.trim(F.regexp_replace(col_of(c), ",", ""))
    return F.when(s == "", None).otherwise(s).try_cast("long")


def band_factor(age: str | Column) -> Column:
    """Age adjustment for a one-year-forward value projection.

    Bands: below 21 → 1.12, below 24 → 1.06, up to 29 → 1.00, up to 32 → 0.90,
    otherwise (including unknown age) → 0.78.
    """
    a = col_of(age)
    return (F.when(a < 21, 1.12).when(a < 24, 1.06).when(a <= 29, 1.00)
            .when(a <= 32, 0.90).otherwise(0.78))


def label_concat(a: str | Column, b: str | Column) -> Column:
    """``a (b)``, the label format used by leaderboards and charts."""
    return F.concat(col_of(a).cast("string"), F.lit(" ("), col_of(b).cast("string"), F.lit(")"))


def _fixed(v: Column, digits: int) -> Column:
    """Fixed-point text; the value is rounded half to even first so the text never
    depends on how a formatter breaks ties."""
    return F.format_string(f"%.{digits}f", round_even(v, digits))


def money_label(c: str | Column) -> Column:
    """Compact dollar label: ``$1.23M`` from a million, ``$45K`` from a thousand, else ``$7``."""
    v = col_of(c).cast("double")
    return (F.when(F.abs(v) >= 1e6, F.concat(F.lit("$"), _fixed(v / 1e6, 2), F.lit("M")))
            .when(F.abs(v) >= 1e3, F.concat(F.lit("$"), _fixed(v / 1e3, 0), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), _fixed(v, 0))))


def euro_label(c: str | Column) -> Column:
    """Compact label of whole euros: ``€12.4M`` from a million, ``€450K`` from a thousand, else ``€7``.

    Exact halves round up; the unit is chosen before rounding.
    """
    v = col_of(c).cast("decimal(20,0)")

    def units(size: int, digits: int) -> Column:
        return F.round(v / F.lit(size).cast("decimal(7,0)"), digits).cast(f"decimal(22,{digits})").cast("string")

    return F.concat(F.lit("€"), F.when(F.abs(v) >= 1_000_000, F.concat(units(1_000_000, 1), F.lit("M")))
                    .when(F.abs(v) >= 1_000, F.concat(units(1_000, 0), F.lit("K"))).otherwise(v.cast("string")))


def percent_label(c: str | Column, digits: int = 1) -> Column:
    """A 0..1 share as ``12.3%``."""
    return F.concat(_fixed(col_of(c).cast("double") * 100.0, digits), F.lit("%"))


def thousands_label(c: str | Column) -> Column:
    """Whole number with thousands commas."""
    return F.format_number(col_of(c), 0)


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN is treated as missing everywhere in this library."""
    x = col_of(c)
    return F.when(F.isnan(x), None).otherwise(x)
