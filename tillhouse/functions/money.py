"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Exchange rate: USD per unit of the currency in which shopper purchases are recorded.
USD_RATE = 0.011672908


def to_usd(amount: ColumnOrName, rate: float = USD_RATE) -> Column:
    """Convert a shopper purchase amount to USD without rounding."""
    return as_column(amount) * rate


def line_total(
    price: ColumnOrName = "unit_price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity, or null if either is null."""
    return as_column(price) * as_column(quantity)


def order_value(
    price: ColumnOrName = "unit_price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity, or 0 if either is null."""
    return F.coalesce(line_total(price, quantity), F.lit(0.0))


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents. Rankings use this so that floating-point summation order can't affect them."""
    return F.round(amount, 2)


def positive_price(price: ColumnOrName, fallback: float = 1.0) -> Column:
    """Return the price if it is a positive number, otherwise ``fallback``."""
    price = as_column(price)
    return F.when((price > 0) & ~F.isnan(price), price).otherwise(fallback)
