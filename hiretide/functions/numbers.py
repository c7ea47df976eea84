"""Rounded ratios of counts."""


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return `numerator / denominator` rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic because a double can't represent ties such as 1.005 exactly.
    """
    scale = 10**digits
    return f"(({2 * scale}L * ({numerator}) + ({denominator})) DIV nullif(2 * ({denominator}), 0)) / {scale}D"


def percentage(numerator: str, denominator: str, digits: int = 1) -> str:
    """Return `numerator` as a rounded percentage of `denominator`."""
    return rounded_ratio(f"100L * ({numerator})", denominator, digits)
