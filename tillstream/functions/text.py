"""Text tokenization and hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import array, rtrim, sha2, split, unhex, when


def tokens(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Other empty tokens are kept. An empty line yields one empty token; an all-space line has none.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array()).otherwise(split(trimmed, " "))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of long text in shuffles and state."""
    return unhex(sha2(text, 256))
