"""Column expressions for relative, slash-separated paths. Case and spaces are always preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    octet_length,
    regexp_extract,
    split,
    substring,
    substring_index,
    when,
)


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def extension(path: Column | str) -> Column:
    """Return the part of the file name after the last dot, or an empty string if there is no dot."""
    name = file_name(path)
    return when(name.contains("."), substring_index(name, ".", -1)).otherwise("")


def is_png(path: Column | str) -> Column:
    """Check whether the path ends in ``.png`` (case-insensitive)."""
    return substring(path, -4, 4).rlike(r"(?i)\.png")


def is_safe_path(path: Column | str) -> Column:
    """Check that the path is valid on common file systems and does not allow directory traversal."""
    parts = split(path, "/")
    return forall(
        parts,
        lambda part: octet_length(part).between(1, 255)
        & ~part.rlike(r"\A\.\.?\z|\x00"),
    )


def image_path(
    root: str, id_code: Column | str, label: Column | str | None = None
) -> Column:
    """Build ``<root>/<id>.png``, or ``<root>/<label>/<id>.png`` for a folder-per-class layout."""
    class_folder = [] if label is None else [label, lit("/")]
    return concat(lit(root and f"{root}/"), *class_folder, id_code, lit(".png"))
