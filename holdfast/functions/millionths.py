"""SQL expressions for exact fixed-point arithmetic on integer millionths (six decimal places).

Spark widens decimal sums beyond 64 bits, and then adds and shuffles them as byte arrays. With one
group per customer, plain integers do the same aggregation in two thirds of the time. They have a
wider range than a ``decimal(18,6)`` result, and raise an error on overflow.
"""


def from_amount(amount: str) -> str:
    """A ``decimal(18,6)`` as a whole number of millionths."""
    return f"bigint({amount} * 1000000)"


def to_amount(millionths: str) -> str:
    """A whole number of millionths as a ``decimal(18,6)``."""
    return f"CAST(CAST({millionths} AS decimal(18,0)) * 0.000001 AS decimal(18,6))"


def mean(millionths: str, count: str) -> str:
    """Return total / count as an amount, rounded half away from zero; null for x / 0."""
    rounding_offset = f"if({millionths} < 0, -{count}, {count})"
    return to_amount(
        f"(2 * {millionths} + {rounding_offset}) div if({count} > 0, 2 * {count}, NULL)"
    )


def share(count: str, total: str) -> str:
    """Return the ratio of two counts as an amount, rounded half up; null for x / 0."""
    return to_amount(
        f"(2000000 * {count} + {total}) div if({total} > 0, 2 * {total}, NULL)"
    )
