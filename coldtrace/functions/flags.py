"""Flag text to boolean.

Producers spell boolean flags as text in several ways ('true', 'True', 'TRUE',
'1', ' true', 'untrue', ...). Two readings of that text are in use and are kept
apart on purpose, because the per-truck tables and the dashboard disagree:

* lenient: the lower-cased text *contains* ``true`` (so 'True', ' true' and even
  'untrue' count, '1' does not). Used for the per-truck tables.
* exact: the text is exactly one of ``true``, ``TRUE`` or ``1``. Used by the
  dashboard views.

Null is false under both. A plain boolean cast is not used: it would also
accept 'yes', 't' and 'y'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flag spellings the dashboard accepts as true, exactly as written.
EXACT_TRUE_SPELLINGS = ("true", "TRUE", "1")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_flag(c: Column | str) -> Column:
    """True when the lower-cased text contains 'true'; null is false."""
    return F.coalesce(F.lower(_col(c)).contains("true"), F.lit(False))


def exact_flag(c: Column | str) -> Column:
    """True only for the exact texts 'true', 'TRUE' or '1'; null is false."""
    return F.coalesce(_col(c).isin(*EXACT_TRUE_SPELLINGS), F.lit(False))
