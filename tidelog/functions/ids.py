"""Document IDs: `<collection>/<key>` for replicated documents, `_local/<key>` for local ones."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, startswith, substr, substring_index, when

LOCAL_PREFIX = "_local/"


def collection(document_id: Column | str) -> Column:
    """Return the collection name before the first slash, or the whole ID if there is no slash."""
    return substring_index(document_id, "/", 1)


def strip_prefix(text: Column | str, prefix: str) -> Column:
    """Remove `prefix` from a string, or return null if the string doesn't start with it."""
    return when(startswith(text, lit(prefix)), substr(text, lit(len(prefix) + 1)))


def local_id(document_id: Column | str) -> Column:
    """Return the stored ID of a local document, or null for a replicated document."""
    return strip_prefix(document_id, LOCAL_PREFIX)


def to_local_id(stored_id: Column | str) -> Column:
    """Convert a local document's stored ID to the prefixed ID used by replicas."""
    return concat(lit(LOCAL_PREFIX), stored_id)
