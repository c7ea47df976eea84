"""Parse a pay band such as `$120K – $150K` from free text."""

from hiretide.functions.sql import quoted

_AMOUNT = r"([0-9]+(?:\.[0-9]+)?)K"
_BAND = rf"^([$€£]){_AMOUNT} *[-–] *\1{_AMOUNT}"


def parse_pay_band(text: str) -> str:
    """Return a struct of currency, low, high and midpoint (in thousands), or null if no band is found."""
    currency, low, high = (
        f"regexp_extract({text}, {quoted(_BAND)}, {group})" for group in (1, 2, 3)
    )
    low = f"try_cast({low} AS DOUBLE)"
    high = f"try_cast({high} AS DOUBLE)"
    return f"""IF({low} <= {high}, named_struct(
        'currency', {currency}, 'low', {low}, 'high', {high}, 'midpoint', ({low} + {high}) / 2
    ), NULL)"""
