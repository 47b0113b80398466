"""Network architectures: a stem with a linear head, a six-layer convolutional network and a deep residual network."""

from collections.abc import Sequence
from itertools import pairwise

from lumagrade.networks.layers import (
    Sequential,
    Convolution,
    Dense,
    Layer,
    MaxPool,
    GlobalAveragePool,
    Relu,
    Residual,
)
from lumagrade.settings import IMAGE_SIZE, N_GRADES

STEM_CHANNELS = 16
# Input and output channels of the six 5 x 5 convolutions, and the width of the dense layer after them.
CONVNET_CHANNELS = (3, 8, 16, 24, 32, 40, 48)
CONVNET_HIDDEN_UNITS = 1000
# Bottleneck blocks per stage and stem width of ResNet-101 (He et al., 2016).
RESIDUAL_101_BLOCKS = (3, 4, 23, 3)
RESIDUAL_STEM_CHANNELS = 64


def build_stem(n_channels: int = STEM_CHANNELS) -> Sequential:
    """Build the ResNet stem, which downsamples height and width by a factor of 4."""
    return Sequential(
        Convolution("conv1", 3, n_channels, 7, stride=2, padding=3, norm="bn1"),
        Relu(),
        MaxPool(3, 2, 1),
    )


STEM = build_stem()
STEM_FEATURES = Sequential(STEM, GlobalAveragePool())
GRADER_HEAD = Dense("fc", STEM_CHANNELS, N_GRADES)


def build_convnet_trunk(channels: Sequence[int] = CONVNET_CHANNELS) -> Sequential:
    """Build a stack of unpadded convolutions with ReLU, with 2 x 2 max pooling after every second convolution."""
    layers = []
    for layer_number, (n_in, n_out) in enumerate(pairwise(channels), 1):
        # Pooling before the ReLU gives the same result, and the ReLU runs on a quarter of the values.
        pooling = [] if layer_number % 2 else [MaxPool(2, 2)]
        layers += [Convolution(f"conv{layer_number}", n_in, n_out, 5), *pooling, Relu()]
    return Sequential(*layers)


def build_convnet(
    image_size: int = IMAGE_SIZE,
    channels: Sequence[int] = CONVNET_CHANNELS,
    hidden_units: int = CONVNET_HIDDEN_UNITS,
) -> Sequential:
    """Build the trunk and two dense layers: by default 52,272 features, 1,000 hidden units and five logits."""
    map_size = image_size
    for layer_number in range(1, len(channels)):
        map_size = map_size - 4 if layer_number % 2 else (map_size - 4) // 2
    head = [
        Dense("fc1", channels[-1] * map_size * map_size, hidden_units),
        Relu(),
        Dense("fc2", hidden_units, N_GRADES),
    ]
    return Sequential(build_convnet_trunk(channels), *head)


def build_residual_network(blocks: Sequence[int] = RESIDUAL_101_BLOCKS) -> Sequential:
    """Build a ResNet: a stem, stages of bottleneck blocks that start at the stem's width, and a five-class head."""
    n_in = RESIDUAL_STEM_CHANNELS
    layers = [build_stem(n_in)]
    for stage, n_blocks in enumerate(blocks):
        width = RESIDUAL_STEM_CHANNELS * 2**stage
        for block in range(n_blocks):
            stride = 2 if stage > 0 and block == 0 else 1
            layers += [
                _build_bottleneck(f"layer{stage + 1}.{block}", n_in, width, stride),
                Relu(),
            ]
            n_in = 4 * width
    return Sequential(*layers, GlobalAveragePool(), Dense("fc", n_in, N_GRADES))


def build_network(architecture: str, image_size: int = IMAGE_SIZE) -> Sequential:
    """Build a network by architecture name: ``convnet`` or ``residual``."""
    networks = {
        "convnet": build_convnet(image_size),
        "residual": build_residual_network(),
    }
    if architecture not in networks:
        raise ValueError(
            f"there is no architecture {architecture}; choose from {', '.join(networks)}"
        )
    return networks[architecture]


def _build_bottleneck(name: str, n_in: int, width: int, stride: int) -> Layer:
    branch = Sequential(
        Convolution(f"{name}.conv1", n_in, width, 1, norm=f"{name}.bn1"),
        Relu(),
        Convolution(
            f"{name}.conv2", width, width, 3, stride, padding=1, norm=f"{name}.bn2"
        ),
        Relu(),
        Convolution(f"{name}.conv3", width, 4 * width, 1, norm=f"{name}.bn3"),
    )
    projection = Convolution(
        f"{name}.downsample.0", n_in, 4 * width, 1, stride, norm=f"{name}.downsample.1"
    )
    return Residual(branch, Sequential() if n_in == 4 * width else projection)
