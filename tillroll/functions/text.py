"""Text helpers: Unicode-aware trimming and snake_case column names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts: ASCII controls
# \t \n \v \f \r, the information separators U+001C-U+001F, the space, NEL,
# the no-break space and the Unicode space separators.  Spark's trim() only
# removes U+0020, so we pass this set to btrim() instead.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A value made only of white space becomes the empty string.  Text that begins
    and ends with visible ASCII characters, as most does, has nothing to remove
    and is not searched.
    """
    text = F.col(col) if isinstance(col, str) else col
    visible = lambda at: F.substring(text, at, 1).between("!", "~")
    return F.when(visible(1) & visible(-1), text).otherwise(F.btrim(text, F.lit(UNICODE_WHITESPACE)))


def snake_case(name: str) -> str:
    """Turn a source header into a snake_case column name.

    A capital starts a new word after a lower-case letter or digit, and as the
    last of several capitals when a lower-case letter follows: ``CustomerID`` ->
    ``customer_id``, ``HTTPStatus`` -> ``http_status``, ``Unit Price`` -> ``unit_price``.
    """
    lower, upper = string.ascii_lowercase, string.ascii_uppercase
    out = []
    for before, letter, after in zip(" " + name, name, name[1:] + " "):
        new_word = letter in upper and (before in lower + string.digits or (before in upper and after in lower))
        out.append(f"_{letter}" if new_word else letter)
    return "".join(out).lower().replace(" ", "_")
