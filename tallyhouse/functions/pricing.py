"""Usage pricing and currency conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

# Tariff rates: data is billed per byte and calls per second.
ZAR_PER_GIGABYTE = 49
BYTES_PER_GIGABYTE = 10**9
ZAR_PER_MINUTE = 1


def data_cost(byte_count: Column) -> Column:
    """Return the unrounded cost of a data volume in ZAR."""
    return byte_count.cast("double") * ZAR_PER_GIGABYTE / BYTES_PER_GIGABYTE


def call_cost(seconds: Column) -> Column:
    """Return the unrounded cost of a call duration in ZAR."""
    return seconds.cast("double") * ZAR_PER_MINUTE / 60


def usage_cost(category: Column, amount: Column) -> Column:
    """Return the cost in ZAR of an amount in bytes (category 'data') or seconds (category 'call')."""
    return when(category == "data", data_cost(amount)).otherwise(call_cost(amount))


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the exact midpoint of the bid and ask prices."""
    return ((bid + ask) * lit("0.5").cast("decimal(1,1)")).cast("decimal(18,6)")


def convert_to_wak(amount_zar: Column, zar_per_wak: Column) -> Column:
    """Convert ZAR to WAK, returning null if the rate is null or zero."""
    return try_divide(amount_zar, zar_per_wak)
