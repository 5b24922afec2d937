"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_NAME_BYTES = 255


def source_file_path() -> Column:
    """Return the URL-decoded path of the row's source file."""
    encoded = F.col("_metadata.file_path")
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory name; null if the path has fewer than two slashes."""
    tail = F.substring_index(path, "/", -2)
    return F.when(tail != path, F.substring_index(tail, "/", 1))


def is_safe_key(key: Column) -> Column:
    """Check whether a relative path can be created and does not escape its base directory."""
    segments_valid = F.forall(
        F.split(key, "/"),
        lambda seg: (seg != "..") & (F.octet_length(seg) <= _MAX_NAME_BYTES),
    )
    return segments_valid & ~key.contains("\0")
