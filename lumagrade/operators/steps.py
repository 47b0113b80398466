"""Image transform steps, which ``transform_images`` runs in one pass.

Random steps do not sample in Python. They declare their parameters, and ``with_random_params``
adds them as ordinary columns, so they can be inspected, filtered on and reproduced.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from lumagrade.functions import pixels
from lumagrade.functions.randomness import uniform
from lumagrade.settings import (
    DARK_TOLERANCE,
    DISPLAY_MEAN,
    DISPLAY_STD,
    IMAGE_SIZE,
    SEED,
    TRAINING_MEAN,
    TRAINING_STD,
)

Range = tuple[float, float]


@dataclass(frozen=True)
class Uniform:
    """A parameter sampled uniformly from ``bounds``, or set to ``idle`` when the flag named by ``gate`` is false."""

    name: str
    bounds: Range
    idle: float = 0.0
    gate: str | None = None

    def value(self, uniform_sample: Column) -> Column:
        return self.bounds[0] + uniform_sample * (self.bounds[1] - self.bounds[0])


@dataclass(frozen=True)
class Bernoulli:
    """A flag that is true with probability ``chance``."""

    name: str
    chance: float
    idle: bool = False
    gate: str | None = None

    def value(self, uniform_sample: Column) -> Column:
        return uniform_sample < self.chance


class Step:
    """Base class for image transforms. Subclass it, or pass a plain function, to define a custom step.

    ``row`` holds the sampled parameters. A step may add the output columns declared in ``reports`` to it.
    """

    reports = ""

    def draws(self) -> list[Uniform | Bernoulli]:
        """Return the random parameters that the step reads from ``row``."""
        return []

    def __call__(self, image: np.ndarray, row: dict) -> np.ndarray:
        raise NotImplementedError


Steps = Sequence[Step | Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class _FunctionStep(Step):
    function: Callable[[np.ndarray], np.ndarray]

    def __call__(self, image, row):
        return self.function(image)


class Compose(Step):
    """Apply steps in sequence."""

    def __init__(self, steps: Steps):
        self.steps = [
            step if isinstance(step, Step) else _FunctionStep(step) for step in steps
        ]
        self.reports = ", ".join(step.reports for step in self.steps if step.reports)

    def draws(self):
        return [param for step in self.steps for param in step.draws()]

    def __call__(self, image, row):
        for step in self.steps:
            image = step(image, row)
        return image

    def split_at_first_draw(self) -> tuple["Compose", "Compose"]:
        """Split into the deterministic prefix, shared by all copies of an image, and the remaining steps."""
        deterministic_steps = list(takewhile(lambda step: not step.draws(), self.steps))
        return Compose(deterministic_steps), Compose(
            self.steps[len(deterministic_steps) :]
        )


class RandomApply(Compose):
    """Apply all the steps with probability ``chance``; otherwise apply none."""

    def __init__(self, steps: Steps, chance: float = 0.5, name: str = "applied"):
        super().__init__(steps)
        self.coin = Bernoulli(name, chance)

    def draws(self):
        return [
            self.coin,
            *(
                replace(param, gate=param.gate or self.coin.name)
                for param in super().draws()
            ),
        ]

    def __call__(self, image, row):
        return super().__call__(image, row) if row[self.coin.name] else image


def with_random_params(
    rows: DataFrame, steps: Steps, key: str, seed: int = SEED, epoch: int | Column = 1
) -> DataFrame:
    """Add a column for every random parameter of ``steps``, sampled independently per key and epoch."""
    columns: dict[str, Column] = {}
    for param in Compose(steps).draws():
        if param.name in columns:
            raise ValueError(f"two steps draw a parameter named {param.name}")
        value = param.value(uniform(seed, param.name, lit(epoch), key))
        columns[param.name] = (
            when(columns[param.gate], value).otherwise(param.idle)
            if param.gate
            else value
        )
    return rows.withColumns(columns)


@dataclass(frozen=True)
class CropDark(Step):
    """Remove pixel rows and columns with no greyscale value above ``tolerance``, including interior ones.

    If every pixel is dark, a colour image is unchanged and a greyscale image becomes empty.
    """

    tolerance: int = DARK_TOLERANCE
    reports = "all_dark boolean, crop_height int, crop_width int"

    def __call__(self, image, row):
        bright_mask = pixels.to_grey(image)[:, :, 0] > self.tolerance
        all_dark = not bright_mask.any()
        if not all_dark or image.shape[2] == 1:
            image = image.compress(bright_mask.any(axis=1), axis=0).compress(
                bright_mask.any(axis=0), axis=1
            )
        row.update(
            all_dark=all_dark, crop_height=image.shape[0], crop_width=image.shape[1]
        )
        return image


@dataclass(frozen=True)
class Resize(Step):
    """Bilinear resize that ignores the aspect ratio. ``antialias`` applies only when downscaling.

    ``by_channel`` produces the same pixels in a memory layout that converts to a channel-first tensor faster.
    """

    height: int = IMAGE_SIZE
    width: int = IMAGE_SIZE
    antialias: bool = True
    by_channel: bool = False

    def __call__(self, image, row):
        return pixels.resize(
            image, self.height, self.width, self.antialias, self.by_channel
        )


@dataclass(frozen=True)
class RandomAffine(Step):
    """Rotate and shear by uniform angles, and shift by up to the (horizontal, vertical) ``translate`` fractions."""

    degrees: Range = (-360, 360)
    shear: Range = (-45, 45)
    translate: Range | None = None

    @property
    def reports(self):
        return "shift_x int, shift_y int" if self.translate else ""

    def draws(self):
        shifts = zip(("shift_x_fraction", "shift_y_fraction"), self.translate or ())
        return [
            Uniform("angle", self.degrees),
            Uniform("shear", self.shear),
            *(Uniform(name, (-max_shift, max_shift)) for name, max_shift in shifts),
        ]

    def motion(
        self, row: dict, height: int, width: int
    ) -> tuple[float, float, int, int]:
        """Return the row's angle, shear and pixel shifts for an image of the given size."""
        if self.translate:
            row["shift_x"] = round(row["shift_x_fraction"] * width)
            row["shift_y"] = round(row["shift_y_fraction"] * height)
        return row["angle"], row["shear"], row.get("shift_x", 0), row.get("shift_y", 0)

    def __call__(self, image, row):
        return pixels.warp(image, *self.motion(row, *image.shape[:2]))


class _TensorRandomAffine(Step):
    """The equivalent of ``RandomApply`` with a single ``RandomAffine``, applied to a border-padded tensor."""

    def __init__(self, random_apply: RandomApply):
        self._sometimes = random_apply
        self.reports = random_apply.reports

    @staticmethod
    def stands_for(steps: Steps) -> bool:
        return list(map(type, steps)) == [RandomApply] and list(
            map(type, steps[0].steps)
        ) == [RandomAffine]

    def draws(self):
        return self._sometimes.draws()

    def __call__(self, padded, row):
        unpadded = padded[:, 1:-1, 1:-1]
        if not row[self._sometimes.coin.name]:
            return unpadded.copy()
        return pixels.warp_padded(
            padded, *self._sometimes.steps[0].motion(row, *unpadded.shape[1:])
        )


@dataclass(frozen=True)
class RandomFlips(Step):
    """Flip horizontally and vertically, each with its own probability."""

    horizontal: float = 0.33
    vertical: float = 0.33

    def draws(self):
        return [
            Bernoulli("flip_h", self.horizontal),
            Bernoulli("flip_v", self.vertical),
        ]

    def __call__(self, image, row):
        return image[:: -1 if row["flip_v"] else 1, :: -1 if row["flip_h"] else 1]


@dataclass(frozen=True)
class ColourJitter(Step):
    """Adjust brightness, contrast and saturation, in that order, by uniformly sampled factors."""

    brightness: Range = (1, 3)
    contrast: Range = (1, 3)
    saturation: Range = (1, 2)

    def draws(self):
        return [
            Uniform(name, getattr(self, name), idle=1.0)
            for name in ("brightness", "contrast", "saturation")
        ]

    def __call__(self, image, row):
        return pixels.jitter(
            image, row["brightness"], row["contrast"], row["saturation"]
        )


@dataclass(frozen=True)
class RandomCrop(Step):
    """Crop at a random position within the image. The crop size is capped at the image size."""

    height: int
    width: int
    reports = "top_row int, left_column int"

    def draws(self):
        return [Uniform("top_fraction", (0, 1)), Uniform("left_fraction", (0, 1))]

    def __call__(self, image, row):
        top = row["top_row"] = int(
            row["top_fraction"] * max(1, image.shape[0] - self.height + 1)
        )
        left = row["left_column"] = int(
            row["left_fraction"] * max(1, image.shape[1] - self.width + 1)
        )
        return image[top : top + self.height, left : left + self.width]


@dataclass(frozen=True)
class ToTensor(Step):
    """Divide by 255 and, by default, transpose to channel-first (CHW) layout. Later steps compute in ``dtype``."""

    dtype: str = "float32"
    channel_first: bool = True

    def __call__(self, image, row):
        return np.divide(
            image.transpose(2, 0, 1) if self.channel_first else image,
            255,
            dtype=self.dtype,
            order="C",
        )


@dataclass(frozen=True)
class Normalise(Step):
    """Compute ``(value - mean) / std`` per channel of a channel-first tensor, or 0 where ``std`` is 0."""

    mean: Sequence[float] = TRAINING_MEAN
    std: Sequence[float] = TRAINING_STD

    def __call__(self, tensor, row):
        centred = tensor - np.array(self.mean, tensor.dtype)[:, None, None]
        centred *= np.array([1 / std if std else 0 for std in self.std], tensor.dtype)[
            :, None, None
        ]
        return centred


@dataclass(frozen=True)
class Denormalise(Step):
    """Undo normalisation for display, returning a channel-last array clipped to [0, 1]."""

    mean: Sequence[float] = DISPLAY_MEAN
    std: Sequence[float] = DISPLAY_STD
    reports = "n_clipped bigint"

    def __call__(self, tensor, row):
        values = np.ascontiguousarray(tensor.transpose(1, 2, 0)) * self.std + self.mean
        clipped = values.clip(0, 1)
        row["n_clipped"] = np.count_nonzero(clipped != values)
        return clipped


# The augmentation used in training: half of the images are rotated and sheared.
TRAINING_AUGMENTATION = RandomApply([RandomAffine()], chance=0.5)


def build_preprocessing_steps(
    augmentation: Steps = (),
    mean: Sequence[float] = TRAINING_MEAN,
    std: Sequence[float] = TRAINING_STD,
    size: int = IMAGE_SIZE,
) -> Steps:
    """Build the steps that convert a decoded image into a network input tensor."""
    resize_steps = [pixels.to_rgb, Resize(size, size, by_channel=True)]
    normalise_steps = [ToTensor(), Normalise(mean, std)]
    if _TensorRandomAffine.stands_for(augmentation):
        # Warping only moves pixel values, so it can run last and all copies of an image share one normalised tensor.
        return [
            *resize_steps,
            pixels.pad_border,
            *normalise_steps,
            _TensorRandomAffine(*augmentation),
        ]
    return [*resize_steps, *augmentation, *normalise_steps]
