"""Hash expressions for composite keys."""

from collections.abc import Sequence


def tuple_hash(columns: Sequence[str]) -> str:
    """Return a 64-bit hash of the columns. Use only where rare collisions are acceptable.

    Spark's hash skips nulls, so each column's null flag is also hashed to distinguish
    (a, null, b) from (a, b, null).
    """
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
