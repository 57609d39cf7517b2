"""Column-level functions shared by the operators."""

from sheaf.functions.ints import (
    format_ints,
    row_sum,
    row_sum_multiples,
    to_ints,
)
from sheaf.functions.keys import keyed_part, md5_bucket
from sheaf.functions.text import CHAR_BIGRAMS_SQL, char_bigrams, char_bigrams_sql, classic_split, field

__all__ = [
    "CHAR_BIGRAMS_SQL",
    "char_bigrams",
    "char_bigrams_sql",
    "classic_split",
    "field",
    "format_ints",
    "keyed_part",
    "md5_bucket",
    "row_sum",
    "row_sum_multiples",
    "to_ints",
]
