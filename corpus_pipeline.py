"""A text corpus made ready for training: five filtering and ordering stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  :func:`run` applies them in turn and
writes each result below ``spark.checkpoint.dir`` before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import contamination, jobs, language, mixing, near_duplicates, sharding
from riskloom.llm.staging import staged

#: A cosine that unrelated vectors of the profiles' length reach by chance, and letters that say too little to judge by it.
CHANCE_SCORE, FEW_LETTERS = 2 / language.DIMENSIONS**0.5, 20


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without letters or like none of them go.

    The score asked for grows with the text from zero, so a few words are never too little.
    """
    prototypes = language.learn_prototypes(docs)
    found = docs.select(F.struct("*").alias("doc"), language.predict_language(prototypes, F.col("text")).alias("found"))
    letters = F.greatest(F.regexp_count("doc.text", F.lit(r"\p{L}")), F.lit(1))
    least = CHANCE_SCORE * F.greatest(1 - FEW_LETTERS / letters, F.lit(0.0))
    # letters are counted only where the full score is missed
    alike = (F.col("found.score") >= CHANCE_SCORE) | (F.col("found.score") >= least)
    return found.where((F.col("found.lang") != language.UNKNOWN) & alike).select("doc.*")


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest id.

    Of equal rows one stays; rows that share an id but not the text all do.
    """
    classes = staged(near_duplicates.group_near_duplicates(docs), "duplicate_classes")
    later = classes.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = classes.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of a mix by source weights, whole, as often as the mix takes them, and shuffled within its shards."""
    drawn = mixing.mix_sources(docs, jobs.WEIGHTS)[1]
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(drawn.select("doc_id", "shard", "place"), "doc_id")
    sixteenth = F.shiftright("place", 60)  # of a shard: what one task sorts
    return rows.repartition("shard", sixteenth).sortWithinPartitions("shard", "place").select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their ``shard`` and size, ``row_bytes``, in place of any columns so named."""
    return sharding.assign_shards(docs.drop("shard", "row_bytes"), ["doc_id"], F.octet_length("text"), jobs.SHARD_BYTES)


STAGES = [("language", identified), ("near duplicates", deduplicated), ("decontamination", decontaminated),
          ("mixing", mixed), ("sharding", sharded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
