"""Decode and transform a DataFrame of images and compute outputs in one Arrow pass, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lumagrade.functions.packing import pack_tensor
from lumagrade.functions.png import MAX_PIXELS, UnreadableImage, decode_png
from lumagrade.operators.image_outputs import ImageOutput, deserialise_tensor
from lumagrade.operators.steps import Compose, Steps
from lumagrade.runtime import reserve_heap, ship_package, task_count

_OUTPUT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ImageSource:
    """An image storage format: the input ``columns`` and a ``read`` function that decodes their values to an array.

    ``read`` also receives the output row so it can set the columns in ``reports``. It returns None if there is no image.
    """

    columns: tuple[str, ...]
    read: Callable[..., np.ndarray | None]
    reports: str = ""

    def values(self, batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
        """Iterate over each row's arguments for ``read``."""
        return zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in self.columns)
        )


def png_source(max_pixels: int = MAX_PIXELS) -> ImageSource:
    """Build a source for PNG files. Unreadable files keep their row, with the reason in ``fault`` and null outputs.

    An image exceeding ``max_pixels`` fails the job with ``ImageTooLarge`` before it can exhaust a worker's memory.
    """
    reports = "fault string, faulty_bytes binary, source_channels int"
    return ImageSource(("file_bytes",), partial(_read_png, max_pixels), reports)


def _read_png(max_pixels: int, row: dict, data: bytes | None) -> np.ndarray | None:
    try:
        image = decode_png(data, max_pixels)
    except UnreadableImage as error:
        row.update(fault=str(error), faulty_bytes=data)
        return None
    row["source_channels"] = image.shape[2]
    return image


def _read_image(
    row: dict, height: int, width: int, channels: int, data: bytes
) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(height, width, channels)


def _read_raster(
    row: dict, height: int, width: int, channels: int, data: bytes | None
) -> np.ndarray | None:
    return (
        None
        if data is None
        else _read_image(row, height, width, channels, data)[:, :, 2::-1]
    )


_IMAGE_COLUMNS = ("height", "width", "channels", "pixels")

PNG_FILES = png_source()
# Valid rasters as produced by image readers (greyscale, BGR or BGRA), converted to greyscale or RGB on read.
# Rows with null pixels are kept, with null outputs.
RASTERS = ImageSource(_IMAGE_COLUMNS, _read_raster)
# Sources that read back the IMAGE and TENSOR outputs.
IMAGES = ImageSource(_IMAGE_COLUMNS, _read_image)
TENSORS = ImageSource(
    ("shape", "values"), lambda row, shape, values: deserialise_tensor(shape, values)
)


def is_valid_raster() -> Column:
    """Check that a raster has positive dimensions, a supported channel count and a matching byte length."""
    return expr(
        "coalesce(height >= 1 AND width >= 1 AND channels IN (1, 3, 4) "
        "AND octet_length(pixels) = try_multiply(bigint(height) * width, channels), false)"
    )


def transform_images(
    df: DataFrame,
    source: ImageSource,
    steps: Steps,
    outputs: Sequence[ImageOutput],
    batch_size: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """Apply ``steps`` to each image and replace the image columns of ``df`` with ``outputs``.

    Other columns pass through, so select only those that are needed. Random steps take their
    parameters from columns (see ``with_random_params``). Outputs process ``batch_size`` images at a time.

    ``copies`` names an array-of-structs column. Each struct produces an output row with its fields,
    while decoding and the steps before the first random one run once per input row.
    """
    ship_package(df.sparkSession)
    transformer = _ImageBatchTransformer(
        df.schema, source, Compose(steps), outputs, batch_size, copies
    )
    return df.mapInArrow(transformer.run, transformer.schema)


def stack_tensors(batch: pa.Table, source: ImageSource, steps: Steps) -> np.ndarray:
    """Transform a mini-batch of readable images and stack them into one array. Runs inside a task."""
    transform = Compose(steps)
    param_rows = batch.select([param.name for param in transform.draws()]).to_pylist()
    return np.stack(
        [
            transform(source.read(row, *values), row)
            for row, values in zip(param_rows, source.values(batch))
        ]
    )


def build_tensor_batches(
    df: DataFrame,
    source: ImageSource,
    steps: Steps,
    label: str,
    order_by: str,
    summary: ImageOutput,
) -> DataFrame:
    """Build one row per ``batch_no`` with its ``labels``, tensor ``shape``, packed ``values`` and ``members``.

    Each member holds an input row's non-image columns and its tensor's ``summary``. Images are grouped
    before decoding to avoid shuffling tensors.
    """
    ship_package(df.sparkSession)
    summary_schema = StructType.fromDDL(summary.columns)
    member_schema = StructType(
        df.drop(*source.columns).schema.fields + summary_schema.fields
    )
    schema = StructType.fromDDL(
        "batch_no bigint, labels array<int>, shape array<int>, values binary"
    )
    arrow_schema = to_arrow_schema(
        schema.add("members", ArrayType(member_schema.toNullable()))
    )

    def collate(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(order_by)
        tensors = stack_tensors(batch, source, steps)
        row_summaries = zip(
            batch.drop_columns(list(source.columns)).to_pylist(),
            summary.compute(list(tensors)),
        )
        members = [
            row | dict(zip(summary_schema.names, values))
            for row, values in row_summaries
        ]
        values = [
            batch["batch_no"][0].as_py(),
            batch[label].to_pylist(),
            tensors.shape,
            pack_tensor(tensors),
            members,
        ]
        return pa.table([[value] for value in values], schema=arrow_schema)

    return (
        df.repartition(task_count(df.sparkSession), "batch_no")
        .groupBy("batch_no")
        .applyInArrow(collate, schema)
    )


class _ImageBatchTransformer:
    """The part of ``transform_images`` that runs in the Python workers.

    Passthrough columns remain Arrow arrays. New columns are collected in one dictionary per output row.
    """

    def __init__(
        self,
        schema: StructType,
        source: ImageSource,
        steps: Compose,
        outputs: Sequence[ImageOutput],
        batch_size: int,
        copies: str | None,
    ):
        self._source = source
        self._batch_size = batch_size
        self._copies = copies
        self._shared_steps, self._own_steps = steps.split_at_first_draw()
        self._outputs = [
            (StructType.fromDDL(output.columns).names, output.compute)
            for output in outputs
        ]
        self._parameters = [param.name for param in steps.draws()]
        self._kept = [
            name for name in schema.names if name not in (*source.columns, copies)
        ]

        passthrough_fields = [schema[name] for name in self._kept]
        if copies:
            passthrough_fields += schema[copies].dataType.elementType.fields
        ddl_fragments = [
            source.reports,
            steps.reports,
            *(output.columns for output in outputs),
        ]
        added_schema = StructType.fromDDL(", ".join(filter(None, ddl_fragments)))
        self._added_schema = to_arrow_schema(added_schema)
        self.schema = StructType(passthrough_fields + added_schema.fields)
        if missing_cols := [
            name for name in self._parameters if name not in self.schema.names
        ]:
            raise ValueError(
                f"call with_draws first; there is no column for {', '.join(missing_cols)}"
            )

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reserve_heap()
        for batch in batches:
            passthrough, copy_counts = self._carried(batch)
            offset = 0
            for rows in _chunk_by_bytes(
                self._measured(self._transformed(batch, passthrough, copy_counts))
            ):
                columns = [
                    column.slice(offset, len(rows)) for column in passthrough.values()
                ]
                columns += pa.RecordBatch.from_pylist(rows, self._added_schema).columns
                yield pa.record_batch(columns, self.schema.names)
                offset += len(rows)

    def _carried(self, batch: pa.RecordBatch) -> tuple[dict[str, pa.Array], list[int]]:
        """Return the passthrough columns (one entry per output row) and the number of output rows per input row."""
        if not self._copies:
            return {name: batch[name] for name in self._kept}, [1] * len(batch)
        copy_counts = batch[self._copies].value_lengths().fill_null(0).to_pylist()
        parent_indices = np.repeat(np.arange(len(batch)), copy_counts)
        passthrough = {name: batch[name].take(parent_indices) for name in self._kept}
        copies = batch[self._copies].flatten()
        return (
            passthrough | dict(zip(copies.type.names, copies.flatten(), strict=True)),
            copy_counts,
        )

    def _transformed(
        self,
        batch: pa.RecordBatch,
        passthrough: dict[str, pa.Array],
        copy_counts: list[int],
    ) -> Iterator[tuple[dict, np.ndarray | None]]:
        """Yield each partial output row with its transformed image."""
        param_iters = {
            name: iter(passthrough[name].to_pylist()) for name in self._parameters
        }
        for values, n_copies in zip(
            self._source.values(batch), copy_counts, strict=True
        ):
            base_row = {}
            image = self._source.read(base_row, *values)
            if image is not None:
                image = self._shared_steps(image, base_row)
            for _ in range(n_copies):
                row = base_row | {
                    name: next(param_iter) for name, param_iter in param_iters.items()
                }
                yield row, None if image is None else self._own_steps(image, row)

    def _measured(
        self, transformed: Iterator[tuple[dict, np.ndarray | None]]
    ) -> Iterator[dict]:
        """Yield every row, adding the computed outputs to those that have an image."""
        for batch in batched(transformed, self._batch_size):
            if readable := [(row, image) for row, image in batch if image is not None]:
                rows, images = zip(*readable, strict=True)
                for names, compute in self._outputs:
                    for row, values in zip(rows, compute(list(images)), strict=True):
                        row.update(zip(names, values, strict=True))
            yield from (row for row, _ in batch)


def _chunk_by_bytes(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Split rows into chunks of bounded byte size, because a small input batch can grow to gigabytes of tensors."""
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += sum(
            memoryview(value).nbytes
            for value in row.values()
            if isinstance(value, (bytes, np.ndarray))
        )
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
