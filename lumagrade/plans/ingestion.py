"""Ingest raw files into datasets and photo stores for downstream jobs, and fetch or export the stored files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    sort_array,
    substring_index,
    when,
)

from lumagrade.functions.paths import image_path
from lumagrade.functions.pixels import to_rgb
from lumagrade.operators.image_files import decode_image_files, inspect_image_files
from lumagrade.operators.image_outputs import CHECKSUM, PNG, SIZE, per_image_output
from lumagrade.operators.stores import join_file_bytes, raise_if_quarantined
from lumagrade.sources.files import open_files
from lumagrade.sources.manifests import read_manifest
from lumagrade.sources.outputs import publish, publish_with_quarantine
from lumagrade.sources.photo_store import PhotoStore
from lumagrade.sources.trees import list_tree, write_tree

__all__ = ["ingest_class_folders", "pack_files", "fetch_photographs", "export_files"]

_CHANNEL_MEANS = per_image_output(
    "channel_means array<double>", lambda image: image.mean(axis=(0, 1))
)


def ingest_class_folders(
    spark: SparkSession, root: str, target: str, strict: bool = False
) -> DataFrame:
    """Ingest the mixed-format images under ``<root>/<class>/`` into one labelled RGB dataset.

    Files are selected by extension (jpg, jpeg, png, bmp, tif, tiff, ppm, pgm or webp, case-insensitive), but
    their format is detected from content. They are written to ``<target>/images`` as RGB files named
    ``<source path>.png``, which training jobs accept as ``images``. The source is not modified, and a rerun
    overwrites the dataset.

    ``<target>/files`` records the status of every file. Files that are empty, corrupt, outside a class folder
    or WebP (no decoder is available) are quarantined with a reason. With ``strict``, they fail the job before
    anything is overwritten.
    """
    files = inspect_image_files(spark, root)
    class_name = substring_index("file_path", "/", 1)
    has_class = col("file_path").contains("/")
    stat_columns = ["height", "width", "channel_means", "checksum"]
    decoded = decode_image_files(
        files, root, [to_rgb], [SIZE, _CHANNEL_MEANS, CHECKSUM, PNG]
    ).filter(has_class)
    path_columns = {
        "source_path": col("file_path"),
        "file_path": concat("file_path", lit(".png")),
    }

    def build_file_report(images: DataFrame) -> DataFrame:
        joined = files.join(
            images.select(col("source_path").alias("file_path"), *stat_columns),
            "file_path",
            "left",
        )
        failed = isnull("checksum")
        return joined.select(
            "file_path",
            when(has_class, class_name).alias("class_name"),
            when(~has_class, "no_class")
            .when(failed, "unreadable")
            .otherwise("ok")
            .alias("status"),
            when(~failed, col("format")).alias("format"),
            *stat_columns,
            when(
                failed & has_class, coalesce("fault", concat(lit("broken "), "format"))
            ).alias("fault"),
            failed.alias("quarantined"),
        )

    check = (
        (lambda images: raise_if_quarantined(build_file_report(images), "file_path"))
        if strict
        else None
    )
    images = publish(
        decoded.withColumns({"class_name": class_name} | path_columns),
        f"{target}/images",
        check=check,
    )
    return publish(build_file_report(images), f"{target}/files", ["quarantined"]).drop(
        "fault", "quarantined"
    )


def pack_files(
    spark: SparkSession,
    source: str,
    store: str,
    n_buckets: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Add files from a directory tree or table to a photo store, skipping existing ones, and list its contents.

    With ``compact``, also merge the store's ingested batches and rebucket it if ``n_buckets`` has changed.
    """
    photo_store = PhotoStore(spark, store, n_buckets)
    photo_store.add(open_files(spark, source, pattern="*"))
    if compact:
        photo_store.compact()
    return compute_file_digests(photo_store.read())


def fetch_photographs(
    spark: SparkSession,
    manifest: str,
    store: str,
    target: str,
    folder: str = "",
    labelled: bool = False,
) -> DataFrame:
    """Join each manifest row to the bytes of ``<folder>/<id_code>.png``, using only the photo store.

    The result is written to ``<target>/photographs``. Rows with no matching file are quarantined.
    """
    manifest_rows = read_manifest(spark, manifest, labelled).withColumn(
        "file_path", image_path(folder, "id_code")
    )
    joined = join_file_bytes(manifest_rows, PhotoStore(spark, store))
    published = publish_with_quarantine(
        joined, f"{target}/photographs", isnull("file_bytes")
    )
    return published.selectExpr(
        *manifest_rows.columns, "if(quarantined, 'missing', 'ok') AS status"
    )


def export_files(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Export a class layout, photo store or file table as individual files under a new ``root``, and list them."""
    write_tree(open_files(spark, source, pattern="*"), root)
    return list_tree(spark, root).select("file_path", "n_bytes")


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``n_bytes`` and ``sha256`` for each file."""
    return files.selectExpr(
        "file_path",
        "bigint(octet_length(file_bytes)) n_bytes",
        "sha2(file_bytes, 256) sha256",
    )


def compute_store_usage(stored_files: DataFrame, fetch_results: DataFrame) -> DataFrame:
    """Return each stored file's digest with the sorted ``row_nos`` of the manifest rows that fetched it."""
    row_nos = sort_array(collect_list("row_no")).alias("row_nos")
    row_nos_by_file = (
        fetch_results.filter("status = 'ok'").groupBy("file_path").agg(row_nos)
    )
    usage = compute_file_digests(stored_files).join(
        row_nos_by_file, "file_path", "left"
    )
    return usage.withColumn(
        "row_nos", coalesce("row_nos", array()).cast("array<bigint>")
    )
