"""Surrogate keys and row fingerprints for the Data Vault.

* ``norm``: text, NULL as ``UNKNOWN``, trimmed of spaces, upper-cased.
* ``hash_key``: lower-case hex SHA-256 of one normalised business key.
* ``hash_link``: SHA-256 of several normalised keys joined by ``||``.
* ``hash_diff``: SHA-256 of attribute texts concatenated with no separator,
  NULL as empty (values that concatenate alike collide, by design).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINK_SEPARATOR = "||"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    return F.upper(F.trim(F.coalesce(_col(c).cast("string"), F.lit("UNKNOWN"))))


def hash_key(c, algo: str = "sha256") -> Column:
    n = norm(c)
    return F.md5(n) if algo == "md5" else F.sha2(n, 256)


def hash_link(*cols, algo: str = "sha256") -> Column:
    s = F.concat_ws(LINK_SEPARATOR, *[norm(c) for c in cols])
    return F.md5(s) if algo == "md5" else F.sha2(s, 256)


def money_text(c) -> Column:
    """A number's text with exactly two decimals (1310 -> '1310.00')."""
    return _col(c).cast("decimal(38,2)").cast("string")


def exact_text(c) -> Column:
    """A number's shortest exact text without exponent and with at least one decimal (5.26, -13.0)."""
    return F.regexp_replace(_col(c).cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")


def attr_text(c, dtype: T.DataType | None = None) -> Column:
    """Text of an attribute for fingerprints: doubles with two decimals, others plain."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return money_text(c)
    return c.cast("string")


def hash_diff(*cols, separator: str = "") -> Column:
    """SHA-256 of the attribute texts in order; NULL contributes the empty string."""
    return F.sha2(F.concat_ws(separator, *[F.coalesce(_col(c), F.lit("")) for c in cols]), 256)


def hash_diff_of(df, cols, separator: str = "") -> Column:
    """``hash_diff`` over columns of ``df``, choosing each column's text form by its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_diff(*[attr_text(c, types[c]) for c in cols], separator=separator)
