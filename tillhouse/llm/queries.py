"""Jobs that run the text operators on a directory of corpus tables, each returning a compact report.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import with_column_evaluated_once, literal_array, materialize
from tillhouse.llm.columns import to_hex64, in_fold, word_count
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_model import tokenize, train_language_model
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import sample_copies, plan_mix, join_mix_plan
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import (
    Ranker,
    preferences_from_grades,
    score_quality,
    train_ranker,
)
from tillhouse.llm.resampling import (
    rank_sample,
    fit_importance,
    with_importance_weights,
)
from tillhouse.llm.secret_scan import GENERIC_RULES, find_secrets
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.top_k import quantize, top_k_inner_products
from tillhouse.llm.toxicity import score_toxicity, train_severity_model
from tillhouse.llm.unigrams import compute_unigram_scores
from tillhouse.llm.whitening import (
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from tillhouse.operators.joins import lookup_join

# The fold (one fifth of the documents) that each model type holds out from training for evaluation.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
QUERY_SPACING = 100
WHITENING_SCALE = 256
WHITENED_COMPONENTS = 4


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_training_grades(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one column of ``labels`` as ``grade``, excluding the classifier test fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )
    return labels.select("doc_id", F.col(label_col).cast("int").alias("grade"))


def train_quality_ranker(documents: DataFrame, data_dir: str) -> Ranker:
    """Train a ranker to prefer documents labelled high quality over those labelled low quality."""
    grades = load_training_grades(documents.sparkSession, data_dir, "quality")
    return train_ranker(documents, preferences_from_grades(grades, documents))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention (``score``) and unigram (``base_score``) models."""
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD).alias("held_out")
    join_key = F.struct("doc_id", F.xxhash64("text")).alias("identity")
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", join_key, held_out, "text"
    )
    tokenized_df = tokenize(documents, tokenizer_path)
    model = train_language_model(
        tokenized_df.filter("NOT held_out"), tokenizer_path=tokenizer_path
    )
    model_scores_df = tokenized_df.select(
        "identity", model.score().alias("model")
    ).dropDuplicates(["identity"])
    scored_df = lookup_join(
        compute_unigram_scores(documents, documents.filter("NOT held_out")),
        model_scores_df,
        ["identity"],
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "model.*",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return, per document, the counts and a digest of the generic rules' findings, and the spans of all findings.

    A generic rule's span covers the whole match, so an assignment's span starts at the variable name.
    """

    def to_span(finding: Column) -> Column:
        start = F.when(
            finding.kind.isin(*generic_kinds), finding.match_start
        ).otherwise(finding.start)
        return F.struct(
            start.alias("start"),
            *(finding[name].alias(name) for name in ("rule", "kind", "end")),
        )

    def format_spans(findings: Column) -> Column:
        spans = F.array_sort(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus(spark, data_dir, "documents"), ledger_dir).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    sizes_df = materialize(
        documents.withColumn("row_key", F.monotonically_increasing_id())
    )
    plan = plan_mix(sizes_df, "size")
    copy_counts_df = (
        sample_copies(sizes_df, plan, identity=("doc_id", "size"))
        .groupBy("row_key")
        .agg(F.count("*").alias("copies"))
    )
    copies = F.coalesce("copies", F.lit(0))
    return join_mix_plan(
        sizes_df.join(copy_counts_df, "row_key", "left"), plan, "plan"
    ).select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 means harmless) and whether it is toxic."""
    documents = read_corpus(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents,
        train_severity_model(documents, load_training_grades(spark, data_dir, "toxic")),
    )
    return scored_df.select(
        "doc_id",
        "severity",
        "grade",
        "toxic_probability",
        (F.col("grade") > 0).alias("toxic"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, reject_share: float | None = None
) -> DataFrame:
    """Return each document's quality score from 0 to 1 and whether it is accepted (1) or rejected (0)."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        documents, train_quality_ranker(documents, data_dir), reject_share
    ).select(
        "doc_id",
        in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by quantized inner product for every hundredth id, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if in the 25% sample."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_importance(documents, read_corpus(spark, data_dir, "benchmark"))
    ranked_df = rank_sample(with_importance_weights(documents, model).drop("text"))
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id retained from it (the largest)."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Return each finite embedding's whitened coordinates on the top components of the distinct quantized vectors.

    ``deviation`` is null if it overflows 64 bits; use ``Whitening.deviation`` to get it as a decimal.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = with_column_evaluated_once(
        embeddings, "vector", quantize("embedding", WHITENING_SCALE)
    ).filter("vector IS NOT NULL")
    distinct_vectors = deduplicate_vectors(vectors)
    model = fit_whitening(distinct_vectors, n_components)
    deviation = model.deviation().try_cast("bigint").alias("deviation")
    whitened_df = whiten(vectors, model).select("vec_id", "whitened", deviation)
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(literal_array(model.explained(), "double"), "place").alias("explained"),
        F.lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )
