"""Tag text into words, the way the tag cloud weighs them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts with a Unicode letter, digit or underscore and continues with those or apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def tag_words(tags: Column | str, stop_words: Iterable[str]) -> Column:
    """Array of the cleaned words of a tag string (NULL tags give an empty array).

    Words are lower-cased, lose a final ``'s``, and digit-only words and stop
    words are dropped.  Commas separate words like any other non-word character.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    raw = F.regexp_extract_all(F.lower(F.coalesce(tags, F.lit(""))), F.lit(WORD_PATTERN), 0)
    stripped = F.transform(raw, lambda w: F.regexp_replace(w, "'s$", ""))
    stops = sorted(set(stop_words))

    def keep(w: Column) -> Column:
        ok = (F.length(w) > 0) & ~w.rlike(r"^\p{N}+$")
        # A long IN list of literals is evaluated as a hash-set lookup.
        return ok & ~w.isin(stops) if stops else ok

    return F.filter(stripped, keep)
