"""SQL expressions for rounding and padding numbers."""

_VELTKAMP_SPLITTER = 2**27 + 1


def round_half_up(value: str, decimals: int) -> str:
    """Round a non-negative double to `decimals` places, with ties rounded up.

    Depending on summation order, floating-point error can put a mean slightly above or below an
    exact tie. A small epsilon makes both cases round the same way, so results are reproducible.
    """
    return f"(floor(({value}) * 1e{decimals} + 0.50000001D) / 1e{decimals})"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double to `decimals` places, with only exact ties rounded to even.

    Spark's `round` and `bround` use the decimal string form, so 82.35 counts as a tie although the
    double is slightly smaller. Scaling can also produce false ties, so ties are broken by the
    product's exact rounding error (Dekker, 1971).
    """
    scale = f"1e{decimals}"
    scaled = f"(({value}) * {scale})"
    split_product = f"(({value}) * {_VELTKAMP_SPLITTER})"
    high_part = f"({split_product} - ({split_product} - ({value})))"
    error = f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    return f"(rint(if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({error}) / 4, {scaled})) / {scale})"


def zero_pad(number: str, width: int) -> str:
    """Left-pad with zeros to `width`, without truncating longer numbers."""
    return f"lpad(string({number}), greatest(length(string({number})), {width}), '0')"
