"""Train/test splitting, sampling and cross-validation fold assignment for loans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"

# The seed for all sampling and model fitting, and the fraction of loans used for training
SEED = 25896
TRAIN_FRACTION = 0.7

_N_HASH_BUCKETS = 2**32


def draw(seed: int = SEED) -> Column:
    """Return a seeded, uniformly distributed 32-bit hash of ``id``.

    Unlike a random number, the hash is deterministic across clusters, task retries and duplicate
    rows of a loan, so no loan leaks from the training set into the test set.
    """
    return F.expr(f"bigint(conv(left(md5(string(id) || ':{seed}'), 8), 16, 10))")


def is_in_sample(id_hash: Column, fraction: float) -> Column:
    """Return true for about ``fraction`` of all hashes. A smaller fraction selects a subset of a larger one."""
    return id_hash < int(fraction * _N_HASH_BUCKETS)


def is_id_in_sample(fraction: float, seed: int = SEED) -> Column:
    """Return true for about ``fraction`` of the ids."""
    return is_in_sample(draw(seed), fraction)


def split_by_id(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Assign ``train`` or ``test`` so that all rows with the same id are in the same split."""
    return F.when(is_id_in_sample(train_fraction, seed), TRAIN).otherwise(TEST)


def split_by_row(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Randomly assign ``train`` or ``test`` to each row independently.

    Apply this before any shuffle: a retried task reproduces its assignments only if it reads its rows
    in the same order.
    """
    return F.when(F.rand(seed) < train_fraction, TRAIN).otherwise(TEST)


def fold(n_folds: int, id_hash: Column | None = None) -> Column:
    """Return the zero-based cross-validation fold of an id. Pass ``id_hash`` to reuse a precomputed ``draw()``."""
    return ((draw() if id_hash is None else id_hash) % n_folds).cast("int")
