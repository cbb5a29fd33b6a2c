"""Column functions for storage paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    rtrim,
    split,
    transform,
)


def normalize_path(*parts: Column) -> Column:
    """Join parts with slashes, collapse repeated slashes and strip leading and trailing ones."""
    return btrim(regexp_replace(concat_ws("/", *parts), "/+", "/"), lit("/"))


def strip_trailing_slashes(path: Column) -> Column:
    """Remove all trailing slashes from a path."""
    return rtrim(path, lit("/"))


def is_within_folder(path: Column, folder: Column) -> Column:
    """Return true if a normalized path is the folder itself or one of its descendants."""
    return (path == folder) | path.startswith(concat(folder, lit("/")))


def ancestor_paths(path: Column) -> Column:
    """Return a normalized path and its ancestors: ``a/b/c`` gives ``a``, ``a/b`` and ``a/b/c``."""
    parts = split(path, "/")
    return transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
    )
