"""Look up images in a table of files, in either a flat layout (named by id) or a folder-per-class layout.

Manifest rows are joined to images on ``id_code``, and also on ``dataset`` if the store has that column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from lumagrade.functions.paths import image_path, is_png
from lumagrade.operators.image_outputs import ImageOutput
from lumagrade.operators.images import PNG_FILES, transform_images
from lumagrade.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    with_join_hint,
    bloom_prefilter,
    salted_lookup_join,
)
from lumagrade.operators.ordering import with_position
from lumagrade.operators.steps import Steps
from lumagrade.runtime import rebalance, ensure_parallelism
from lumagrade.settings import GRADE_NAMES
from lumagrade.sources.photo_store import PhotoStore

# Input folders: the flat stores for the train and test manifests, and the root of the class folders.
TRAIN_STORE = "train_images"
TEST_STORE = "test_images"
CLASS_ROOT = "train"


class UnusableFilesError(RuntimeError):
    """Raised when files are missing or unreadable and the caller treats that as fatal."""


def filter_folder_files(
    files_df: DataFrame, folder: str, suffix: str = "", nested: bool = False
) -> DataFrame:
    """Filter to the files in ``folder`` ('' is the root) and add ``name``, the path without folder or suffix."""
    prefix = f"{folder}/" if folder else ""
    path = col("file_path")
    name = expr(
        f"substr(file_path, {len(prefix) + 1}, length(file_path) - {len(prefix) + len(suffix)})"
    )
    matched_df = files_df.filter(
        path.startswith(prefix) & path.endswith(suffix)
    ).withColumn("name", name)
    return matched_df if nested else matched_df.filter("NOT contains(name, '/')")


def select_flat_store(
    files_df: DataFrame, folder: str, nested: bool = True
) -> DataFrame:
    """Select ``id_code`` and ``file_bytes`` for files matching ``<folder>/<id_code>.png``.

    Manifest ids may contain a slash. Pass ``nested=False`` to exclude subfolders.
    """
    return filter_folder_files(files_df, folder, ".png", nested).selectExpr(
        "name AS id_code", "file_bytes"
    )


def select_class_files(files_df: DataFrame, root: str = CLASS_ROOT) -> DataFrame:
    """Select the PNG files at any depth under ``<root>/<class_name>/`` without opening them."""
    png_df = filter_folder_files(files_df, root, nested=True).filter(
        is_png("file_path") & col("name").contains("/")
    )
    return png_df.withColumn("class_name", substring_index("name", "/", 1))


def class_index(samples_df: DataFrame) -> DataFrame:
    """Return one row per ``class_name`` with its ``class_size`` and zero-based lexicographic ``class_index``."""
    classes_df = samples_df.groupBy("class_name").agg(count("*").alias("class_size"))
    indexed_df = with_position(classes_df, ["class_name"], "class_index")
    return indexed_df.selectExpr(
        "int(class_index) AS class_index", "class_name", "class_size"
    )


def label_images_by_folder(
    files_df: DataFrame,
    root: str = CLASS_ROOT,
    class_names: Sequence[str] = GRADE_NAMES,
) -> DataFrame:
    """Return ``file_path``, ``label`` and ``file_bytes`` for the PNG files in the given class folders.

    The label is the folder's index in ``class_names``.
    """
    label = (
        array_position(lit(list(class_names)).cast("array<string>"), col("class_name"))
        - 1
    )
    labelled_df = select_class_files(files_df, root).select(
        "file_path", label.cast("int").alias("label"), "file_bytes"
    )
    return labelled_df.filter("label >= 0")


def to_class_layout(store_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Assign a folder-per-class ``file_path`` to each labelled file in a flat store that has non-null bytes."""
    labelled_df = store_df.filter("file_bytes IS NOT NULL").join(
        with_join_hint(labels_df), "id_code"
    )
    return labelled_df.withColumn(
        "file_path", image_path(CLASS_ROOT, "id_code", "diagnosis")
    )


def join_file_bytes(
    manifest_df: DataFrame, store: PhotoStore, salt_by: str = "row_no"
) -> DataFrame:
    """Left join ``file_bytes`` on ``file_path``. Only the manifest side is shuffled, regardless of its size.

    Hot keys (images referenced by more than one task's share of the rows) are the exception. For those, only
    the image's bucket is read, the image is replicated to several tasks, and its rows are salted by ``salt_by``.
    """
    files_df = store.read().select("file_path", "file_bytes")

    def join_bucketed(df: DataFrame) -> DataFrame:
        return (
            df.repartition(store.n_buckets, "file_path")
            .hint("shuffle_hash")
            .join(files_df, "file_path", "left")
        )

    if not (hot_keys := find_hot_keys(manifest_df, col("file_path"))):
        return join_bucketed(manifest_df)
    is_hot = isnull("file_path") | col("file_path").isin(
        [path for path in hot_keys if path is not None]
    )
    skewed_df = salted_lookup_join(
        manifest_df.filter(is_hot),
        files_df.filter(is_hot),
        "file_path",
        salt_by,
        "left",
    )
    return join_bucketed(manifest_df.filter(~is_hot)).unionByName(skewed_df)


def photo_store_to_class_layout(
    store: PhotoStore, folder: str, labels_df: DataFrame
) -> DataFrame:
    """Like ``to_class_layout``, but for a photo store's ``<folder>/<id_code>.png`` files, without shuffling them."""
    labelled_df = join_file_bytes(
        labels_df.withColumn("file_path", image_path(folder, "id_code")),
        store,
        "id_code",
    )
    matched_df = labelled_df.filter("file_bytes IS NOT NULL")
    return matched_df.withColumn(
        "file_path", image_path(CLASS_ROOT, "id_code", "diagnosis")
    )


def prefilter_by_manifest(
    store_df: DataFrame, manifest_df: DataFrame, expensive: bool = False
) -> DataFrame:
    """Drop files that are not in the manifest, if its ids are small enough to broadcast.

    A larger manifest covers most of the store. Decoding the few unlisted files is then cheaper than
    shuffling every image, so the store is returned unfiltered. Before ``expensive`` processing even those
    few matter, so a Bloom filter on the ids removes nearly all of them.
    """
    ids_df = manifest_df.select(*_get_join_keys(store_df))
    if fits_broadcast(ids_df):
        return store_df.join(broadcast(ids_df), ids_df.columns, "left_semi")
    return bloom_prefilter(store_df, ids_df, "id_code") if expensive else store_df


def join_results_to_manifest(
    manifest_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Left join per-file results to the manifest and add a ``status``: ok, missing or unreadable."""
    status_df = results_df.withColumn(
        "status", expr("if(fault IS NULL, 'ok', 'unreadable')")
    ).drop("faulty_bytes")
    return lookup_join(
        manifest_df, status_df, _get_join_keys(results_df), "left"
    ).fillna({"status": "missing"})


def measure_manifest_images(
    manifest_df: DataFrame,
    store_df: DataFrame,
    steps: Steps,
    outputs: Sequence[ImageOutput],
    batch_size: int = 1,
    expensive: bool = False,
) -> DataFrame:
    """Add small image ``outputs`` to every manifest row, decoding each image once, before the join.

    For ``expensive`` outputs, such as deep network inference, the listed images are first rebalanced across all cores.
    """
    filtered_df = prefilter_by_manifest(store_df, manifest_df, expensive)
    files_df = rebalance(filtered_df) if expensive else ensure_parallelism(filtered_df)
    return join_results_to_manifest(
        manifest_df, transform_images(files_df, PNG_FILES, steps, outputs, batch_size)
    )


def build_image_dataset(
    manifest_df: DataFrame,
    store_df: DataFrame,
    steps: Steps,
    outputs: Sequence[ImageOutput],
) -> DataFrame:
    """Add large image ``outputs``, such as tensors, and a ``status`` to every manifest row.

    The join runs before decoding so that compressed files are shuffled instead of tensors.
    """
    flagged_df = store_df.withColumn("_found", lit(True))
    return _decode_with_status(
        salted_lookup_join(
            manifest_df,
            flagged_df,
            _get_join_keys(store_df),
            salt_by="row_no",
            how="left",
        ),
        steps,
        outputs,
    )


def build_stored_image_dataset(
    manifest_df: DataFrame,
    store: PhotoStore,
    steps: Steps,
    outputs: Sequence[ImageOutput],
) -> DataFrame:
    """Like ``build_image_dataset``, but look up each ``file_path`` in a photo store to avoid shuffling the files."""
    joined_df = join_file_bytes(manifest_df, store).withColumn(
        "_found", when(isnotnull("file_bytes"), True)
    )
    return _decode_with_status(joined_df, steps, outputs)


def _decode_with_status(
    df: DataFrame, steps: Steps, outputs: Sequence[ImageOutput]
) -> DataFrame:
    status = expr(
        "CASE WHEN _found IS NULL THEN 'missing' WHEN fault IS NULL THEN 'ok' ELSE 'unreadable' END"
    )
    return (
        transform_images(ensure_parallelism(df), PNG_FILES, steps, outputs)
        .withColumn("status", status)
        .drop("_found")
    )


def raise_if_quarantined(rows: DataFrame, name: str) -> None:
    """Raise if any row is ``quarantined``, reporting the count and the first few values of the column ``name``."""
    quarantined_df = rows.filter("quarantined")
    if examples := [
        row[0] for row in quarantined_df.select(name).orderBy(name).take(5)
    ]:
        raise UnusableFilesError(
            f"{quarantined_df.count()} files are missing or unreadable, such as {examples}"
        )


def _get_join_keys(store_df: DataFrame) -> list[str]:
    return [name for name in ("dataset", "id_code") if name in store_df.columns]
