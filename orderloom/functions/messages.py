"""Column expressions for a message's binary content and log position."""

from pyspark.sql import Column
from pyspark.sql.functions import col, make_valid_utf8, sha2, struct, unhex


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string")).alias(column_name)


def digest(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, so values can be compared without shuffling them."""
    return unhex(sha2(content, 256))


def message_sort_key() -> Column:
    """Return a key that sorts messages oldest first, breaking ties by partition and offset."""
    return struct("timestamp", "partition", "offset")
