"""Order-independent summation of monetary amounts."""

MONEY_SCALE_FACTOR = 10**8
# Amounts are clamped to this magnitude so that decimal sums at cent precision do not overflow.
MAX_AMOUNT = 1e22


def money_sum(amount: str) -> str:
    """Return SQL that sums a double `amount` to eight decimal places; null if it has no values.

    The integer and scaled fractional parts are summed separately as whole numbers. A payment and
    its reversal therefore cancel exactly, regardless of order or batching, as long as sums stay
    below 2^53 units. Larger and infinite amounts behave as in a plain sum.
    """
    scaled_fraction = (
        f"bigint(rint(nanvl({amount} - rint({amount}), 0D) * {MONEY_SCALE_FACTOR}))"
    )
    return f"(sum(rint({amount})) + sum({scaled_fraction}) / {MONEY_SCALE_FACTOR}D)"


def round_to_cents(amount: str) -> str:
    """Return SQL that casts a double to a decimal rounded to cents.

    Ties round away from zero. Null, NaN and infinite values become 0.
    """
    clamped = f"greatest(least({amount}, {MAX_AMOUNT}), -{MAX_AMOUNT})"
    return f"CAST(IF(abs({amount}) < double('inf'), {clamped}, 0) AS DECIMAL(25, 2))"
