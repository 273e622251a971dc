"""Column-building helpers: cleaning, hashing, rounding and rule ladders."""

from skyvault.functions.cleaning import (clean_amount, lenient_date, lenient_int, lenient_timestamp,
                                         strict_date, strict_int, trim_spaces, upper_trim)
from skyvault.functions.keys import hash_diff, hash_diff_of, hash_key, hash_link, money_text, norm
from skyvault.functions.rules import count_if, first_match, flag, ratio, rnd

__all__ = [
    "clean_amount", "lenient_date", "lenient_int", "lenient_timestamp", "strict_date", "strict_int",
    "trim_spaces", "upper_trim", "hash_diff", "hash_diff_of", "hash_key", "hash_link", "money_text", "norm",
    "count_if", "first_match", "flag", "ratio", "rnd",
]
