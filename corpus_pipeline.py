"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the SparkSession, the previous stage's output, and the directory of the corpus tables.
Every stage except the last preserves its input schema. Nulls, empty texts, duplicate rows and empty tables are
handled as documented by the operators in ``tillhouse.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import train_quality_ranker, read_corpus
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_low_quality(docs, train_quality_ranker(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Rows with null text are left unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its subword ``ids``, their checksum, and its position in a sequence."""
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
