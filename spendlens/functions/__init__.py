"""Column expressions and fixed value lists shared by every job."""

from spendlens.functions.columns import (as_of_month_start, has_visible_text, iso_date,
                                          money_text_value, reasons, to_money)
from spendlens.functions.constants import (BUILTIN_CATEGORIES, DEFAULT_RATES, FREQUENCIES,
                                            STOP_WORDS)

__all__ = [
    "BUILTIN_CATEGORIES", "DEFAULT_RATES", "FREQUENCIES", "STOP_WORDS", "as_of_month_start",
    "has_visible_text", "iso_date", "money_text_value", "reasons", "to_money",
]
