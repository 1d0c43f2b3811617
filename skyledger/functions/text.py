"""Text normalisation for location and holiday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space, ogham space mark, en quad
# through hair space, narrow no-break space, medium mathematical space and ideographic space. Tabs and
# line breaks are not space separators and are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(x: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators; null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.trim(x, F.lit(SPACE_SEPARATORS))


def country(x: Column | str) -> Column:
    """Normalise a country code: trimmed and upper-cased."""
    return F.upper(trim_spaces(x))
