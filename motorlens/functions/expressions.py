"""Scalar and aggregate Column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlens.schema import REVENUE_TYPE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- rounding and text


def round_half_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, ties to even, on ``x * 10^digits``.

    This is the scale-and-round-to-nearest-even rule of array libraries: 2.5 -> 2.0 and
    1.015 -> 1.01 (1.015 * 100 is 101.49999... in double arithmetic). Spark's ``round`` and
    ``bround`` round the decimal expansion instead and give 1.02 for the second case.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def format_grouped(c: ColumnOrName) -> Column:
    """A whole number written with a comma between groups of three digits: '1,234,567'."""
    return F.format_number(_col(c), 0)


def format_dollars(c: ColumnOrName) -> Column:
    """'$' and the value rounded to a whole number, half to even, digits grouped.

    Decimals round exactly (``bround``); doubles round on their binary value (``rint``).
    1234.5 -> '$1,234' and 1235.5 -> '$1,236'. Null stays null.
    """
    x = _col(c)
    return F.concat(F.lit("$"), F.format_number(x, 0))


def format_dollars_double(c: ColumnOrName) -> Column:
    return format_dollars(F.rint(_col(c).cast("double")))


def format_dollars_decimal(c: ColumnOrName) -> Column:
    return format_dollars(F.bround(_col(c), 0))


def format_fixed(c: ColumnOrName, digits: int) -> Column:
    """A number with exactly ``digits`` decimals (at most 3) and no grouping, half to even
    on the exact value of the double: 0.8954 -> '0.895', -0.61 -> '-0.610', and 0.3145,
    which is stored slightly above, -> '0.315'.

    The fraction counts in steps of 2^-54, so scaling and rounding are whole-number
    arithmetic: times 5^digits, then divided by 2^(54 - digits).
    """
    x = _col(c).cast("double")
    whole = F.floor(F.abs(x)).cast("bigint")
    scaled = ((F.abs(x) - whole) * float(2**54)).cast("bigint") * 5**digits
    shift = 54 - digits
    low, rest = F.shiftright(scaled, shift), scaled.bitwiseAND(F.lit(2**shift - 1))
    half = 2 ** (shift - 1)
    up = (rest > half) | ((rest == half) & (low % 2 == 1))
    total = whole * 10**digits + low + up.cast("bigint")
    text = F.lpad(total.cast("string"), F.greatest(F.length(total.cast("string")), F.lit(digits + 1)), F.lit("0"))
    sign = F.when((x < 0) & (total > 0), "-").otherwise("")
    split = F.length(text) - digits
    return F.concat(sign, F.substring(text, F.lit(1), split), F.lit("."), F.substring(text, split + 1, F.lit(digits)))


def format_percent(c: ColumnOrName, digits: int = 1, signed: bool = False) -> Column:
    """A percentage with ``digits`` decimals (half to even on x * 10^digits) and a '%'
    sign, no grouping; ``signed`` puts '+' before positive values: 12.34 -> '12.3%',
    '+12.3%'."""
    x = round_half_even(c, digits)
    text = F.concat(F.regexp_replace(F.format_number(x, digits), ",", ""), F.lit("%"))
    if signed:
        text = F.when(x > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return text


# Display styles of report measures.
MEASURE_STYLES = ("grouped", "dollars", "coefficient", "percent", "signed_percent")


def format_measure(c: ColumnOrName, style: str) -> Column:
    """Text for a report table: 'grouped' integer ('1,234,567'), whole 'dollars'
    ('$1,234'), 3-decimal 'coefficient' ('-0.610'), 'percent' ('12.3%') or
    'signed_percent' ('+12.3%'). Null stays null."""
    if style == "grouped":
        return format_grouped(F.rint(_col(c).cast("double")))
    if style == "dollars":
        return format_dollars_double(c)
    if style == "coefficient":
        return format_fixed(c, 3)
    if style == "percent":
        return format_percent(c, 1)
    if style == "signed_percent":
        return format_percent(c, 1, signed=True)
    raise ValueError(f"unknown style {style!r}; expected one of {MEASURE_STYLES}")


def humanize_name(c: ColumnOrName) -> Column:
    """Underscores become spaces: 'Price_USD' -> 'Price USD'."""
    return F.translate(_col(c), "_", " ")


def classify_strength(r: ColumnOrName, strong_at: float = 0.7) -> Column:
    """'strong' when |r| reaches ``strong_at``, else 'moderate'."""
    return F.when(F.abs(_col(r)) >= F.lit(strong_at), F.lit("strong")).otherwise(F.lit("moderate"))


def classify_direction(r: ColumnOrName) -> Column:
    """'positive' when r > 0, else 'negative'."""
    return F.when(_col(r) > 0, F.lit("positive")).otherwise(F.lit("negative"))


def classify_correlation(r: ColumnOrName, strong_at: float = 0.7) -> Column:
    """'strong positive', 'moderate negative' and so on; null for a null r."""
    return F.when(
        _col(r).isNotNull(), F.concat(classify_strength(r, strong_at), F.lit(" "), classify_direction(r))
    )


def is_finite(c: ColumnOrName) -> Column:
    """True when the value is not null, not NaN and not infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Division that gives null for a zero or null denominator, also under ANSI mode."""
    return F.try_divide(_col(numerator), _col(denominator))


# ---------------------------------------------------------------- sales measures


def volume_sum(c: ColumnOrName = "sales_volume") -> Column:
    """Sum of non-null units; 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("bigint")


def mean_of(c: ColumnOrName) -> Column:
    """Unweighted mean of the non-null values as a double; null when there are none.

    Decimals are summed exactly and divided once, instead of ``avg`` of a decimal, which
    keeps only six places.
    """
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def mean_price(c: ColumnOrName = "price_usd") -> Column:
    return mean_of(c)


def price_variance(c: ColumnOrName = "price_usd") -> Column:
    """Sample variance (divisor n - 1) as a double; null below two values."""
    return F.var_samp(_col(c).cast("double"))


def price_stddev(c: ColumnOrName = "price_usd") -> Column:
    """Sample standard deviation (divisor n - 1) as a double; null below two values."""
    return F.stddev_samp(_col(c).cast("double"))


def revenue_of(price: ColumnOrName = "price_usd", volume: ColumnOrName = "sales_volume") -> Column:
    """Row revenue, unit price times units; null when either is null."""
    return (_col(price) * _col(volume)).cast(REVENUE_TYPE)


def revenue_sum(price: ColumnOrName = "price_usd", volume: ColumnOrName = "sales_volume") -> Column:
    """Sum of price x units over rows where both are present; 0 when there are none."""
    return F.coalesce(F.sum(revenue_of(price, volume)), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE)
