"""Column expressions used by many jobs.  All run inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Money typed into a form: digits, optionally a point and one or two decimals.
_MONEY_TEXT = r"^[0-9]+(\.[0-9]{1,2})?$"


def iso_date(c: Column | str) -> Column:
    """The text as a date if it is a real calendar date written exactly as yyyy-MM-dd, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def money_text_value(c: Column | str) -> Column:
    """Form text as DECIMAL(18,2): trimmed of white space, digits with at most two decimals."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_MONEY_TEXT), trimmed.try_cast("decimal(18,2)"))


def to_money(c: Column | str) -> Column:
    """A double amount rounded half up to cents, as DECIMAL(18,2); NULL when it does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).try_cast("decimal(18,2)")


def has_visible_text(c: Column | str) -> Column:
    """True when the text holds at least one character that is not Unicode white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def reasons(*checks: tuple[Column, str]) -> Column:
    """The labels of the failing checks, in the given order (an empty array when all pass)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(label))
                                     for bad, label in checks]))


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    return as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))


def as_of_month_start(as_of: str | dt.datetime) -> dt.date:
    moment = parse_as_of(as_of)
    return dt.date(moment.year, moment.month, 1)
