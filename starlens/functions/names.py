"""Normalising user and owner names, and splitting them into name tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name token: a maximal run of letters, digits and underscores.
NAME_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def norm_name(col: Column | str) -> Column:
    """Name with leading and trailing spaces removed, in lower case.

    This is how a typed user name is compared with a catalog owner: case and
    outer spaces do not matter.
    """
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def name_tokens(col: Column | str) -> Column:
    """Distinct lower-case name tokens; hyphens, spaces and punctuation separate.

    ``Ann-Lee`` gives ``[ann, lee]``, which is how a full-text match on an
    owner field treats the name.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(NAME_TOKEN_PATTERN), 0))
