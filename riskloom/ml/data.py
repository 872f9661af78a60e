"""Training matrix handling: loading, a repeatable split, vector columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.logs import LogTables, load_training_matrix

VALIDATION_SHARE = 0.2
SPLIT_SEED = 0
_HASH_BUCKETS = 1_000_000
#: Parts of the training matrix.  Fitting passes over it hundreds of times, and each
#: part costs a task every time; a matrix of many millions of rows needs more.
TRAINING_PARTS = 8


def split_column(validation_share: float = VALIDATION_SHARE,
                 seed: int = SPLIT_SEED, id_col: str = "id"):
    """'train' or 'validation' from a seeded 64-bit hash of the id alone.

    The assignment does not depend on row order, partitioning or the other
    rows, so adding subscribers never moves an existing one."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(_HASH_BUCKETS)) / float(_HASH_BUCKETS)
    return F.when(u < validation_share, F.lit("validation")).otherwise(F.lit("train"))


def three_way_split_column(seed: int = SPLIT_SEED, id_col: str = "id"):
    """'train', 'validation' or 'test' in the proportion 8 to 1 to 1, from the id
    alone.  The train ids are those of :func:`split_column`; a second hash
    halves its validation ids."""
    half = F.pmod(F.xxhash64(F.lit(seed), F.lit("test"), F.col(id_col)), F.lit(2)) == 0
    two_way = split_column(seed=seed, id_col=id_col)
    return F.when((two_way == "validation") & half, F.lit("test")).otherwise(two_way)


def split_dataset(rows: DataFrame, validation_share: float = VALIDATION_SHARE,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """(id, split) for every row of the matrix."""
    return rows.select("id", split_column(validation_share, seed).alias("split"))


def with_split(rows: DataFrame, validation_share: float = VALIDATION_SHARE,
               seed: int = SPLIT_SEED) -> DataFrame:
    return rows.withColumn("split", split_column(validation_share, seed))


def with_vector(rows: DataFrame, array_col: str = "features",
                vector_col: str = "fv") -> DataFrame:
    """Adds the ML vector column built from the ordered feature array."""
    return rows.withColumn(vector_col, array_to_vector(F.col(array_col)))


def spread(rows: DataFrame, partitions: int = TRAINING_PARTS) -> DataFrame:
    """Hash-partitions rows by id, always into the same number of parts, so
    that a model fitted with a seed does not depend on the cluster's size or
    on how the matrix was written.

    Model fitting passes over the matrix many times, so giving every core a
    share once is worth one shuffle of the matrix - one row per subscriber,
    small beside the logs it was built from."""
    return rows.repartition(partitions, "id")


def training_rows(spark: SparkSession, data_dir: str, partitions: int = TRAINING_PARTS) -> DataFrame:
    """Labelled matrix rows (id, features, label) with split and vector."""
    rows = load_training_matrix(LogTables(spark, data_dir).risk_matrix())
    return with_vector(with_split(spread(rows, partitions)))


def select_indices(rows: DataFrame, indices: list[int], array_col: str = "features",
                   vector_col: str = "fv") -> DataFrame:
    """Keeps the listed feature positions (0-based) in both columns."""
    arr = F.array(*[F.coalesce(F.col(array_col)[i], F.lit(0.0)) for i in indices])
    return rows.withColumn(array_col, arr) \
               .withColumn(vector_col, array_to_vector(F.col(array_col)))
