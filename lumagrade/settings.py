"""Default sizes and constants. Operators take them as parameters."""

SEED = 42
N_GRADES = 5
GRADE_NAMES = tuple(map(str, range(N_GRADES)))
N_FOLDS = 5

BATCH_SIZE = 16
# Target number of batches per round. A round of up to this many batches runs as a single task.
STEPS_PER_SYNC = 256
# Maximum number of times per epoch that weights are averaged across tasks.
ROUNDS_PER_EPOCH = 10
# Learning rate for a linear head on whitened features.
LEARNING_RATE = 0.3
# Large enough to amortise reading a large dense layer, small enough to limit activation memory.
SCORING_BATCH_SIZE = 8

IMAGE_SIZE = 320
DARK_TOLERANCE = 7

# Per-channel mean and standard deviation on the 0..1 scale. TRAINING_* is the input
# normalisation that saved networks expect; DISPLAY_* denormalises tensors for display.
CHANNELS = ("R", "G", "B")
TRAINING_MEAN = (0.460, 0.247, 0.080)
TRAINING_STD = (0.249, 0.138, 0.081)
DISPLAY_MEAN = (0.457, 0.247, 0.082)
DISPLAY_STD = (0.251, 0.140, 0.083)

# Maximum size of the network weights sent to every task.
MAX_NETWORK_BYTES = 512 << 20

SEQUENCE_LENGTH = 40
VOCABULARY_SIZE = 6000

# Early stopping window: training stops when an epoch scores below each of the previous N epochs.
EARLY_STOP_LOOKBACK = 4
# Running-loss reporting interval, in batches, for regular runs and for cross-validation.
REPORT_EVERY = 20
FOLD_REPORT_EVERY = 100
