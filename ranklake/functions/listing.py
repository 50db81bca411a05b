"""The four string fields of a listing record, and helpers for parsing and comparing their numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName, as_column

PRICE_FIELDS = ("original_price", "sale_price")
LISTING_FIELDS = ("rank", "name", *PRICE_FIELDS)
MISSING_PRICE_MARKER = "N/A"
# Name given to the unnamed index column when an exported CSV file is loaded.
INDEX_COLUMN = "Unnamed: 0"


def fill_missing_price(price: ColumnOrName) -> Column:
    """Replace a null price with the missing-price marker used in exports."""
    return F.coalesce(price, F.lit(MISSING_PRICE_MARKER))


def rank_number(rank: ColumnOrName) -> Column:
    """Parse a positive rank of 1 to 9 ASCII digits. Return null for badges and any other text."""
    return _parse_positive_number(as_column(rank), 9, "int")


def amount(price: ColumnOrName) -> Column:
    """Parse a positive price of 1 to 12 ASCII digits, ignoring commas. Return null for any other text."""
    return _parse_positive_number(F.replace(price, F.lit(",")), 12, "long")


def discount_rate(original_amount: ColumnOrName, sale_amount: ColumnOrName) -> Column:
    """Return the discount as a fraction of the original amount, negative if the sale amount is higher."""
    return (as_column(original_amount) - as_column(sale_amount)) / as_column(
        original_amount
    )


def multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two amounts as decimals to avoid overflow, so that ratios can be compared exactly."""
    return left.cast("decimal(12)") * right.cast("decimal(12)")


def _parse_positive_number(text: Column, max_digits: int, data_type: str) -> Column:
    return F.when(
        text.rlike(rf"\A(?!0+\z)[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type)
    )
