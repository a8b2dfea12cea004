"""Column expressions for rounding, comparing and formatting monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_string,
    lit,
    replace,
    rint,
    rpad,
    substring_index,
    try_divide,
    when,
)

from shelfledger.schemas import PRICE, PRICE_TOTAL


def stored_price(amount: Column) -> Column:
    """Cast an amount to the price log's decimal type, returning null if it overflows or is not finite.

    The cast uses the double's shortest decimal representation and rounds half away from zero, so
    1.005 becomes 1.01 even though the nearest double is slightly below 1.005.
    """
    return amount.try_cast(PRICE)


def pence(price: Column) -> Column:
    """Convert a stored price to integer minor units for exact, cheap arithmetic."""
    return rint(price.cast("double") * 100).cast("bigint")


def from_pence(minor_units: Column) -> Column:
    """Convert minor units back to a price; the inverse of :func:`pence`."""
    return (minor_units.cast("decimal(10,0)") * expr("0.01")).cast(PRICE)


def price_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two prices as doubles, since decimal division would keep only a few decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def is_marked_down(price: Column, previous_price: Column) -> Column:
    """Return whether a price is at least 10% below a previous price, using exact arithmetic."""
    return price * 10 <= previous_price * 9


def sum_prices(price: Column) -> Column:
    """Sum prices using a decimal type wide enough to avoid overflow."""
    return F.sum(price.cast("decimal(18,2)")).cast(PRICE_TOTAL)


def was_price(offer: Column, display: Column) -> Column:
    """Return the list price if it exceeds the offer, otherwise null. An offer of zero is not a promotion."""
    return when((offer != 0) & (display > offer), display)


def discount_pct(offer: Column, previous_price: Column) -> Column:
    """Return the discount as an integer percentage, computed on doubles and rounded half to even."""
    return rint((1 - try_divide(offer, previous_price)) * 100).try_cast("bigint")


def two_places(amount: Column) -> Column:
    """Format an amount of any magnitude with two decimal places, rounding like :func:`stored_price`."""
    return when(F.abs(amount) >= 1e16, _convert_large_amount(amount)).otherwise(
        amount.cast("decimal(38,2)").cast("string")
    )


def _convert_large_amount(amount: Column) -> Column:
    """Format a large amount using the fewest digits that round-trip. Java renders 1e23 as 9.999999999999999e22."""
    candidates = [
        format_string(f"%.{precision - 1}e", F.abs(amount))
        for precision in (15, 16, 17)
    ]
    shortest = coalesce(
        *[
            when(candidate.try_cast("double") == F.abs(amount), candidate)
            for candidate in candidates
        ]
    )
    digits = replace(substring_index(shortest, "e", 1), lit("."))
    integer_part = rpad(
        digits, substring_index(shortest, "e", -1).try_cast("int") + 1, lit("0")
    )
    return concat(when(amount < 0, "-").otherwise(""), integer_part, lit(".00"))
