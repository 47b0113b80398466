"""A complete set of small synthetic input tables. Most of the data is intentionally malformed."""

import random
from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np

from lumagrade.networks.architectures import build_convnet_trunk
from lumagrade.operators.scoring import GRADER_SHAPES
from tests.support.builders import (
    NOON,
    make_checkpoint_rows,
    random_image,
    png,
    random_weights,
    write_table,
)

LONG_ID = "à revoir; " * 400
PLAIN_IDS = [f"id{i}" for i in range(12)]
EDGE_CASE_IDS = [
    "0012e4",
    "000123",
    "ID1",
    "id1 ",
    "",
    'a,"b"',
    "é %20",
    "retake/id1",
    "～",
    "\U0001f441",
    LONG_ID,
]
CORRUPT_FILES = {
    "null": None,
    "empty": b"",
    "cut": png(random_image(6, 6))[:-5],
    "page": b"<html>not found</html>",
}


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(5)
    ids = [*PLAIN_IDS, *EDGE_CASE_IDS, *CORRUPT_FILES, "no file", None]
    manifest_rows = [(id_code, i % 5) for i, id_code in enumerate(ids)]
    manifest_rows += [
        ("id3", 1),
        ("id3", 4),
        ("id4", None),
        ("id0", -1),
        ("ungraded", 7),
        ("ungraded", None),
        ("id5", 0),
    ]
    rng.shuffle(manifest_rows)
    train_sequences, test_sequences = _make_sequence_rows(rng)
    tables = {
        "input_files": _make_file_rows(),
        "train_manifest": [(3 * i - 5, *row) for i, row in enumerate(manifest_rows)],
        "test_manifest": [
            (100 - 7 * i, id_code)
            for i, id_code in enumerate([*ids, "id2", "id2", None])
        ],
        "rasters": _make_raster_rows(),
        "checkpoints": _make_checkpoints(),
        "deep_checkpoints": [],
        "train_sequences": train_sequences,
        "test_sequences": test_sequences,
        "token_vectors": [
            (token, [rng.gauss(0, token != 5) for _ in range(3)])
            for token in (*range(9), 5999, 7000)
        ],
        **_make_log_tables(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def _make_images() -> list[np.ndarray]:
    padded = np.pad(
        random_image(5, 6) | 64, ((2, 1), (1, 3), (0, 0)), constant_values=7
    )
    padded[4], padded[:, 3] = 3, 0
    edge_cases = [
        padded,
        padded[:, :, :1],
        random_image(4, 5, top=7),
        random_image(3, 3, 1, top=7),
        np.full((2, 3, 3), 255, np.uint8),
    ]
    shapes = [
        (1, 1, 3),
        (1, 9, 1),
        (7, 2, 4),
        (330, 3, 3),
        (2, 700, 1),
        (20, 28, 3),
        (17, 16, 4),
    ]
    return edge_cases + [
        random_image(*shape, seed=seed) for seed, shape in enumerate(shapes)
    ]


def _make_file_rows() -> list[tuple]:
    images = [png(image) for image in _make_images()]
    names = [*PLAIN_IDS, *EDGE_CASE_IDS, "ungraded", "unlisted"]
    bytes_by_name = {
        name: images[i % len(images)] for i, name in enumerate(names)
    } | CORRUPT_FILES
    files = {
        f"{folder}/{name}.png": data
        for folder in ("train_images", "test_images")
        for name, data in bytes_by_name.items()
    }
    files |= {f"train/{i % 3}/{i}.png": data for i, data in enumerate(images)}
    files |= {f"train/1/{name}.png": data for name, data in CORRUPT_FILES.items()}
    nonstandard_paths = [
        "train/10/a.png",
        "train/ungraded/a.png",
        "train/4/retake/a.png",
        "train/2/b.PNG",
        "train/a.png",
    ]
    nonstandard_paths += [
        "train_images/no file.PNG",
        "train/4/notes.txt",
        "README",
        "v1.2/list",
    ]
    files |= dict.fromkeys(nonstandard_paths, images[0])
    files |= {
        "manifests/a.csv": b'\xef\xbb\xbfid_code,diagnosis\r\nid1,4\r\n"id2","3"\r\nid2,1\r\n\r\nid_code,diagnosis\r\n',
        "manifests/b.csv": b'"id_code","diagnosis"\nid1,2\n"a,""b""",3\nunlisted,0\nnull,1\n,2\n"",2\nid6\nid7,1,\n',
        "manifests/c.csv": f'id_code,diagnosis\nid1,3\nid8,5\nid8, 1\nid8,\nid9,léger\nid5,0\n"{LONG_ID}",4'.encode(),
        "manifests/d.csv": b'id_code\n0012e4\n 000123 \n""\nid1,2\n0012e4\n',
        "manifests/other.csv": b"name,grade\nid1,0\n",
        "manifests/header.csv": b"id_code",
        "manifests/null.csv": None,
        "manifests/old/a.csv": b"id_code,diagnosis\nid1,0\n",
    }
    late_paths = {"manifests/a.csv", "manifests/b.csv"}
    return [
        (
            path,
            ("north", None, "unknown", "North")[i % 4],
            NOON + timedelta(days=path in late_paths),
            data,
        )
        for i, (path, data) in enumerate(files.items())
    ]


def _make_raster_rows() -> list[tuple]:
    images = [*_make_images(), _make_images()[0]]
    grades = (0, 1, 2, None, 0, 4, 9, 0)
    valid_rasters = [
        (grades[i % 8], *image.shape, image.tobytes()) for i, image in enumerate(images)
    ]
    invalid_rasters = [
        (0, -1, -1, -1, None),
        (1, 0, 4, 3, b""),
        (2, 2, 2, 3, bytes(11)),
        (3, 2, 2, 2, bytes(8)),
        (3, None, 2, 1, bytes(2)),
        (3, -1, -2, 1, bytes(2)),
        (4, 2**31 - 1, 2**31 - 1, 4, bytes(4)),
    ]
    return [
        (11 * i - 20, *raster)
        for i, raster in enumerate(valid_rasters + invalid_rasters)
    ]


def _make_checkpoints() -> list[tuple]:
    best_weights = random_weights(GRADER_SHAPES, 0)
    checkpoints = {
        f"fold_{fold}": best_weights | random_weights({"fc.weight": (5, 16)}, fold)
        for fold in range(1, 5)
    } | {
        "fold_5": random_weights(GRADER_SHAPES, 5),
        "best": best_weights,
        "pretrained": best_weights
        | random_weights({"fc.weight": (9, 16), "fc.bias": (9,)}, 6),
        "damaged": {
            name: values
            for name, values in best_weights.items()
            if name != "bn1.running_var"
        },
        "transposed": best_weights | {"fc.weight": best_weights["fc.weight"].T},
        "overfull": best_weights | {"fc.scale": best_weights["fc.bias"]},
        "convnet": random_weights(build_convnet_trunk().shapes(), 7),
    }
    return [
        row
        for name, weights in checkpoints.items()
        for row in make_checkpoint_rows(name, weights)
    ]


def _make_sequence_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    valid = [[rng.randrange(12) for _ in range(6)] + [0] * 34 for _ in range(30)] + [
        [0] * 40,
        [5999] * 40,
    ]
    invalid = [
        None,
        [],
        [1] * 39,
        [1] * 2000,
        [None] + [1] * 39,
        [None] * 40,
        [6000] * 40,
        [-1] + [0] * 39,
    ]
    labels = [float(i % 3 == 0) for i in range(40)] + [None, nan, 0.5, -1.0, 1.0, 0.0]
    sequences = valid + invalid + [valid[0]] * 6
    qids = [None, "q1", "q1", "", " q,2"] + [f"q{i}" for i in range(3, 44)]
    return list(zip(range(0, 92, 2), sequences, labels)), list(
        zip(range(92, 0, -2), qids, sequences)
    )


def _make_log_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_value(*candidates: float, invalid_rate: float = 0.1) -> float | None:
        return rng.choice(
            (None, nan, inf, -inf) if rng.random() < invalid_rate else candidates
        )

    def make_log_rows(
        keys: Iterable[tuple], make_values: Callable[[], tuple]
    ) -> list[tuple]:
        """Generate shuffled log rows that include missing records, updated records and duplicate deliveries."""
        versions = [
            (*key, *make_values())
            for key in keys
            for _ in range(rng.choices((0, 1, 2, 3), (1, 24, 4, 1))[0])
        ]
        rows = [(log_id, *version, NOON) for log_id, version in enumerate(versions)]
        rows += rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def sample_epoch_values() -> tuple:
        loss = sample_value(0.00015, 0.03125, 0.99995, -0.00001, 1e23)
        metric = sample_value(0.0, -0.1, 0.3, 0.5, 0.6, 0.7)
        return loss, metric, sample_value(0.5, 59.5, 62.5, 725.2, -1.0)

    def sample_image_logits() -> tuple:
        vectors = [
            [sample_value(0, 1, -2.5, 4000, invalid_rate=0.02) for _ in range(length)]
            for length in (4, 6, *[5] * 15)
        ]
        return (rng.choice([None, *vectors]),)

    def sample_fold_logit() -> tuple:
        return (sample_value(0, 0.5, -1.25, 3, 4000, -4000, invalid_rate=0.05),)

    epochs_by_run = {1: 12, 2: 12, 3: 5, 4: 1, 5: 1, 6: 1}
    epoch_keys = [
        (run, fold, epoch + 1, planned_epochs, phase)
        for (run, planned_epochs), fold, phase in product(
            epochs_by_run.items(), (0, 1, 2), ("train", "val", "Val")
        )
        for epoch in range(planned_epochs)
    ]
    batch_keys = [
        *product((1,), (0, 2), (1, 2), range(205)),
        *product((2, 3, 4), (0,), (1, 2, 3), (0,)),
    ]
    image_keys = [
        *product(
            (1, 2), (1, 2, 3), [*PLAIN_IDS, "ID1", "id1 ", "", "ungraded", "stranger"]
        ),
        *product(range(3, 9), (1, 2), ("id1",)),
        (9, 1, "stranger"),
    ]
    validation_keys = product(
        (1, 2),
        (1, 2, 3),
        ("val",),
        (1, 2, 3, None),
        (None, 1, *range(60, 92, 2)),
        (None, "q1"),
    )
    single_sample_keys = product(
        (3,), (1, 2, 3, 4), ("val", "VAL"), (1, 2), (2,), (None,)
    )
    test_keys = product(
        (1, 2),
        range(7),
        ("test",),
        (None,),
        (None,),
        (None, "", "q1", "Q1", "q1 ", 'q,"2"', "q3", "q4"),
    )
    return {
        "epoch_log": make_log_rows(epoch_keys, sample_epoch_values),
        "batch_log": make_log_rows(
            batch_keys,
            lambda: (
                rng.choice((16, 16, 2, 0, -3, None)),
                sample_value(0.25, 1.0, 4.0, 4096.0),
            ),
        ),
        "image_logits": make_log_rows(image_keys, sample_image_logits),
        "fold_logits": make_log_rows(
            [
                *validation_keys,
                *single_sample_keys,
                *test_keys,
                (4, 1, "val", 1, 1, None),
            ],
            sample_fold_logit,
        ),
    }
