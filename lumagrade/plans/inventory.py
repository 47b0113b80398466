"""Inventory the input files, parse the manifests and reconcile the two."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from lumagrade.functions.paths import extension, is_png, parent_folder
from lumagrade.functions.pixels import to_rgb
from lumagrade.functions.png import MAX_PIXELS
from lumagrade.operators.image_outputs import CHECKSUM, IMAGE
from lumagrade.operators.images import png_source, transform_images
from lumagrade.operators.joins import lookup_join
from lumagrade.operators.ordering import with_position
from lumagrade.operators.stores import (
    select_class_files,
    class_index,
    raise_if_quarantined,
)
from lumagrade.plans.inputs import read_train_test_manifests, read_train_test_stores
from lumagrade.runtime import resolve_output_folder, pack, ensure_parallelism
from lumagrade.sources.manifests import delivered_lines
from lumagrade.sources.outputs import publish, publish_with_quarantine
from lumagrade.sources.tables import read_table
from lumagrade.sources.trees import list_tree, read_folder

__all__ = [
    "list_input_files",
    "list_folder",
    "read_manifest_csv",
    "decode_png_files",
    "decode_folder",
    "index_class_folders",
    "manifest_file_audit",
]

_FILE_SIZE_EXPR = "bigint(coalesce(octet_length(file_bytes), 0)) AS n_bytes"


def list_input_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Count files and bytes by uploader, folder and extension, and write the full listing to ``<out>/listing``."""
    return _build_inventory(
        read_table(spark, tables, "input_files").selectExpr("*", _FILE_SIZE_EXPR),
        resolve_output_folder(spark, out),
    )


def list_folder(
    spark: SparkSession, root: str, target: str, pattern: str = "*"
) -> DataFrame:
    """Build an inventory of the files in a directory tree whose names match ``pattern``."""
    return _build_inventory(list_tree(spark, root, pattern), target)


def _build_inventory(files: DataFrame, out: str) -> DataFrame:
    listing = publish(
        pack(files.select("file_path", "uploader", "n_bytes")), f"{out}/listing"
    )
    return listing.groupBy(
        expr("coalesce(uploader, 'unknown') AS uploader"),
        parent_folder("file_path").alias("folder"),
        extension("file_path").alias("extension"),
    ).agg(
        count("*").alias("n_files"),
        expr("count_if(n_bytes = 0) AS n_empty"),
        F.sum("n_bytes").alias("total_bytes"),
        F.min("file_path").alias("first_path"),
    )


def read_manifest_csv(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Parse the input CSV manifests and assign each row a validation status.

    Valid rows are written to the typed table ``<out>/lines``. Invalid rows and files without a
    manifest header are quarantined with their file path, raw text and rejection reason.
    """
    manifest_rows = delivered_lines(read_table(spark, tables, "input_files"))
    published = publish_with_quarantine(
        manifest_rows,
        f"{resolve_output_folder(spark, out)}/lines",
        expr("status != 'ok'"),
    )
    return published.filter("status != 'bad_header'").select(
        "file_path", "labelled", "id_code", "diagnosis", "status"
    )


def decode_png_files(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    strict: bool = False,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Decode every PNG file into the RGB table ``<out>/images``.

    Unreadable files and images larger than ``max_pixels`` are quarantined with their bytes and the reason.
    With ``strict``, they fail the job instead and the existing table is left unchanged.
    """
    return _decode_files(
        read_table(spark, tables, "input_files"),
        resolve_output_folder(spark, out),
        strict,
        max_pixels,
    )


def decode_folder(
    spark: SparkSession,
    root: str,
    target: str,
    strict: bool = False,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Decode the PNG files in a directory tree into a table of RGB images. See ``decode_png_files``."""
    return _decode_files(
        read_folder(spark, root, "*.[pP][nN][gG]"), target, strict, max_pixels
    )


def _decode_files(
    files: DataFrame, out: str, strict: bool, max_pixels: int
) -> DataFrame:
    png_files = files.filter(is_png("file_path")).select("file_path", "file_bytes")
    decoded = transform_images(
        ensure_parallelism(png_files),
        png_source(max_pixels),
        [to_rgb],
        [*IMAGE, CHECKSUM],
    )
    check = partial(raise_if_quarantined, name="file_path") if strict else None
    published = publish_with_quarantine(
        decoded, f"{out}/images", isnotnull("fault"), check=check
    )
    return published.selectExpr(
        "file_path",
        "if(quarantined, 'unreadable', 'ok') AS status",
        "height",
        "width",
        "source_channels",
        "checksum",
    )


def index_class_folders(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Assign class and sample indices to the images in the class folders. Write the classes to ``<out>/classes``."""
    files = select_class_files(read_table(spark, tables, "input_files")).select(
        "file_path", "class_name"
    )
    samples = with_position(files, ["class_name", "file_path"], "sample_no")
    classes = publish(
        class_index(samples), f"{resolve_output_folder(spark, out)}/classes"
    )
    indexed = lookup_join(samples, classes, "class_name")
    return indexed.select(
        "file_path", "class_name", "class_index", "sample_no", "class_size"
    )


def manifest_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile files against the manifests to find missing, unlisted and empty files, without decoding them."""
    manifest_rows = (
        read_train_test_manifests(spark, tables)
        .filter("id_code IS NOT NULL")
        .select("dataset", "id_code", "row_no")
    )
    files = (
        read_train_test_stores(spark, tables)
        .filter("NOT contains(id_code, '/')")
        .selectExpr("dataset", "id_code", _FILE_SIZE_EXPR)
    )
    status = expr(
        "CASE WHEN n_lines = 0 THEN 'unlisted' WHEN n_bytes IS NULL THEN 'missing' "
        "WHEN n_bytes = 0 THEN 'empty' ELSE 'ok' END"
    )
    # Union and aggregate instead of a full outer join, so duplicate rows are combined before the shuffle.
    return (
        manifest_rows.unionByName(files, allowMissingColumns=True)
        .groupBy("dataset", "id_code")
        .agg(count("row_no").alias("n_lines"), F.max("n_bytes").alias("n_bytes"))
        .withColumn("status", status)
    )
