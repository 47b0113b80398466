"""Build and maintain a layout of labelled images partitioned by class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lumagrade.functions.paths import is_safe_path
from lumagrade.functions.pixels import to_rgb
from lumagrade.operators.channel_stats import CHANNEL_SUMS, channel_stats
from lumagrade.operators.image_outputs import CHECKSUM, COMPACT_PNG
from lumagrade.operators.images import PNG_FILES, transform_images
from lumagrade.operators.joins import with_join_hint, filter_by_keys
from lumagrade.operators.labels import deduplicate_manifest, manifest_labels
from lumagrade.operators.steps import CropDark, Resize
from lumagrade.operators.stores import (
    TRAIN_STORE,
    select_flat_store,
    to_class_layout,
    photo_store_to_class_layout,
)
from lumagrade.plans.ingestion import compute_file_digests
from lumagrade.plans.inputs import read_image_store, read_training_labels
from lumagrade.runtime import (
    materialise,
    resolve_output_folder,
    pack,
    ensure_parallelism,
)
from lumagrade.settings import DARK_TOLERANCE, IMAGE_SIZE
from lumagrade.sources.files import open_files
from lumagrade.sources.layout import PHOTOGRAPHS_PER_PART, ClassLayout
from lumagrade.sources.manifests import delivered_lines, read_manifest
from lumagrade.sources.outputs import commit, get_next_version_folder, publish
from lumagrade.sources.photo_store import PhotoStore
from lumagrade.sources.tables import read_table, get_table_path
from lumagrade.sources.trees import read_folder, write_tree

__all__ = [
    "sort_images",
    "sort_images_by_class",
    "export_class_folders",
    "merge_regrades_into_layout",
    "compact_layout",
    "crop_resize_dataset",
]


def sort_images(
    spark: SparkSession, manifest: str, source: str, target: str, folder: str = ""
) -> DataFrame:
    """Copy the source files ``<folder>/<id_code>.png`` into a class layout and report each manifest id's status.

    The manifest is Parquet or CSV with a header. The source is a file table, a directory or a photo store.
    Only a photo store avoids shuffling the image bytes when the manifest is too large to broadcast.
    The source is not modified, and a rerun overwrites the entire layout.
    """
    manifest_rows = read_manifest(spark, manifest)
    layout = ClassLayout(spark, target)
    labels = manifest_labels(manifest_rows)
    if (store := PhotoStore(spark, source)).exists():
        layout.replace(photo_store_to_class_layout(store, folder, labels))
    else:
        layout.replace(
            to_class_layout(
                select_flat_store(open_files(spark, source, folder), folder), labels
            )
        )
    stored_files = layout.read().selectExpr(
        "id_code",
        "file_path AS target_path",
        "bigint(octet_length(file_bytes)) AS n_bytes",
        "sha2(file_bytes, 256) AS sha256",
    )
    status = "CASE WHEN diagnosis IS NULL THEN 'no_label' WHEN sha256 IS NULL THEN 'no_file' ELSE 'sorted' END"
    report = deduplicate_manifest(manifest_rows).join(stored_files, "id_code", "left")
    return report.selectExpr(
        "id_code",
        "diagnosis",
        f"{status} AS status",
        "target_path",
        "n_bytes",
        "sha256",
    )


def sort_images_by_class(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the labelled training images to ``<out>/class_folders``, partitioned by class."""
    target = f"{resolve_output_folder(spark, out)}/class_folders"
    manifest = get_table_path(tables, "train_manifest")
    source = get_table_path(tables, "input_files")
    return sort_images(spark, manifest, source, target, TRAIN_STORE)


def export_class_folders(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Export the labelled images as ``train/<class>/<id>.png`` files for trainers that cannot read Parquet.

    Each run creates a new version of ``<out>/folders`` and reads the files back to report their sizes and
    digests. Ids that are not valid file names are skipped and reported with the status ``bad_name``.
    """
    labelled = to_class_layout(
        read_image_store(spark, tables, TRAIN_STORE),
        read_training_labels(spark, tables),
    )
    root = get_next_version_folder(
        spark, f"{resolve_output_folder(spark, out)}/folders"
    )
    write_tree(ensure_parallelism(labelled.filter(is_safe_path("file_path"))), root)
    commit(spark, root, {"loose_files": True})
    report = labelled.drop("file_bytes").join(
        compute_file_digests(read_folder(spark, root, "*.png")), "file_path", "left"
    )
    status = "if(sha256 IS NULL, 'bad_name', 'exported') AS status"
    return report.selectExpr("id_code", "diagnosis", status, "n_bytes", "sha256")


def get_latest_regrades(files: DataFrame) -> DataFrame:
    """Return each regraded id's grade from the latest file that contains it, breaking ties by lowest grade."""
    regrades = delivered_lines(files).filter("labelled AND status = 'ok'")
    latest_grade = expr(
        "max_by(diagnosis, struct(modified_at, file_path, -diagnosis)) AS diagnosis"
    )
    return regrades.groupBy("id_code").agg(latest_grade)


def merge_regrades(layout: ClassLayout, store: DataFrame, regrades: DataFrame) -> None:
    """Apply new and reclassified images to the layout in a single upsert.

    Only parts containing reclassified images are read and rewritten. ``store`` is scanned only for inserts.
    """
    joined = regrades.join(
        layout.index().selectExpr("id_code", "diagnosis AS old_diagnosis"),
        "id_code",
        "left",
    )
    changes = materialise(joined.filter("NOT diagnosis <=> old_diagnosis"))
    updates, inserts = (
        changes.filter(f"old_diagnosis IS {null_check}").drop("old_diagnosis")
        for null_check in ("NOT NULL", "NULL")
    )
    images = to_class_layout(
        layout.read_around(updates).select("id_code", "file_bytes"), updates
    )
    if (
        not store.select("id_code")
        .join(with_join_hint(inserts), "id_code", "left_semi")
        .isEmpty()
    ):
        images = images.unionByName(to_class_layout(store, inserts))
    if not (images := materialise(pack(images))).isEmpty():
        layout.upsert(images)


def merge_regrades_into_layout(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    photographs_per_part: int = PHOTOGRAPHS_PER_PART,
) -> DataFrame:
    """Merge incoming regrades into ``<out>/class_folders``, first building it from the manifest if it is missing."""
    files = read_table(spark, tables, "input_files")
    labels = read_training_labels(spark, tables)
    store = select_flat_store(files, TRAIN_STORE)
    layout = ClassLayout(
        spark,
        f"{resolve_output_folder(spark, out)}/class_folders",
        photographs_per_part,
    )
    if not layout.exists():
        layout.replace(to_class_layout(store, labels))
    merge_regrades(layout, store, get_latest_regrades(files))
    action = "if(old_diagnosis IS NULL, 'inserted', if(old_diagnosis = diagnosis, 'kept', 'moved')) AS action"
    merged = layout.read().join(
        labels.withColumnRenamed("diagnosis", "old_diagnosis"), "id_code", "left"
    )
    return merged.selectExpr("id_code", "old_diagnosis", "diagnosis", action)


def compact_layout(
    spark: SparkSession, path: str, photographs_per_part: int = PHOTOGRAPHS_PER_PART
) -> DataFrame:
    """Compact the small parts that regrades leave in a class layout, and return image and part counts per class."""
    layout = ClassLayout(spark, path, photographs_per_part)
    if not layout.exists():
        raise FileNotFoundError(f"there is no class layout at {path}")
    layout.compact()
    part_sizes_by_class = (
        layout.index().groupBy("diagnosis", "part").count().groupBy("diagnosis")
    )
    return part_sizes_by_class.agg(
        F.sum("count").alias("n_photographs"), count("*").alias("n_parts")
    )


def crop_resize_dataset(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    size: int = IMAGE_SIZE,
    tolerance: int = DARK_TOLERANCE,
) -> DataFrame:
    """Crop the dark margins from the labelled images, resize them and write them partitioned by class.

    Images are written to ``<out>/images`` as PNG files, in the schema that training jobs expect. Channel
    statistics are written to ``<out>/channel_stats``, and missing or unreadable files are listed in ``<out>/unusable``.
    """
    out = resolve_output_folder(spark, out)
    store = read_image_store(spark, tables, TRAIN_STORE)
    labels = read_training_labels(spark, tables)
    steps = [to_rgb, CropDark(tolerance), Resize(size, size, antialias=False)]
    transformed = transform_images(
        ensure_parallelism(to_class_layout(store, labels)),
        PNG_FILES,
        steps,
        [COMPACT_PNG, CHANNEL_SUMS],
    )
    valid_images = transformed.filter("fault IS NULL").drop(
        "fault", "faulty_bytes", "source_channels"
    )
    published = publish(
        valid_images, f"{out}/images", ["diagnosis"], row_bytes=3 * size * size
    )

    publish(channel_stats(published), f"{out}/channel_stats")
    existing_files = store.selectExpr("id_code", "'unreadable' AS status")
    unusable = filter_by_keys(labels, published, "id_code", keep=False).join(
        existing_files, "id_code", "left"
    )
    publish(unusable.fillna({"status": "missing"}), f"{out}/unusable")

    columns = ["id_code", "diagnosis", "all_dark", "crop_height", "crop_width"]
    decoded = transform_images(
        published.select(*columns, "file_bytes"), PNG_FILES, [], [CHECKSUM]
    )
    return decoded.select(*columns, "checksum")
