"""Label validation, class counts and class-balancing weights."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from lumagrade.runtime import collect_at_most
from lumagrade.settings import N_GRADES

log = logging.getLogger(__name__)

_MAX_CLASSES = 10_000


def valid_grade(column: str = "diagnosis") -> Column:
    """Return the grade if it is in the valid range, otherwise null."""
    return expr(f"if({column} BETWEEN 0 AND {N_GRADES - 1}, {column}, NULL)")


def is_valid_grade(column: str = "diagnosis") -> Column:
    """Check whether the grade is in the valid range."""
    return expr(f"{column} BETWEEN 0 AND {N_GRADES - 1}")


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Return one row per non-null id, labelled with its lowest valid grade, or null if it has none."""
    return (
        manifest.filter("id_code IS NOT NULL")
        .groupBy("id_code")
        .agg(F.min(valid_grade()).alias("diagnosis"))
    )


def manifest_labels(manifest: DataFrame) -> DataFrame:
    """Return one row per id that has a valid label."""
    return deduplicate_manifest(manifest.filter(is_valid_grade()))


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present, sorted by class."""
    counts_df = df.filter(isnotnull(label)).groupBy(label).count()
    return dict(sorted(collect_at_most(counts_df, _MAX_CLASSES, "classes")))


def lookup_class_value(class_values: Mapping[int, int], label: str) -> Column:
    """Look up each row's class in a small mapping without a join; null for unmapped classes."""
    branches = " ".join(
        f"WHEN {class_id} THEN {value}L" for class_id, value in class_values.items()
    )
    return expr(f"CASE {label} {branches} END" if class_values else "bigint(NULL)")


def class_weight(class_counts: Mapping[int, int], label: str) -> Column:
    """Return the inverse-frequency weight (total rows / class rows), giving every class the same total weight."""
    return sum(class_counts.values()) / lookup_class_value(class_counts, label)


def check_missing_classes(
    class_counts: Mapping[int, int],
    n_classes: int = N_GRADES,
    require_all: bool = False,
) -> list[int]:
    """Return the classes with no rows. If there are any, log a warning, or raise if ``require_all`` is set."""
    missing_classes = [
        class_id for class_id in range(n_classes) if class_id not in class_counts
    ]
    if missing_classes and require_all:
        raise ValueError(f"classes without a training image: {missing_classes}")
    if missing_classes:
        log.warning("classes without a training image: %s", missing_classes)
    return missing_classes
