"""Reports that run each operator on the tables in a data directory with default settings.

The directory holds ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``benchmark``. Reports that train a model hold out one fold of the documents and flag it for
evaluation. The fold is the CRC-32 of the id modulo the fold count; null ids are always held out.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.llm.bpe.codec import Codec
from clipwise.llm.bpe.encoding import decode_documents, encode_documents
from clipwise.llm.decontamination.search import find_contamination
from clipwise.llm.exact_dedup import find_exact_duplicates
from clipwise.llm.jaccard.join import jaccard_join
from clipwise.llm.language_id.identify import fit_tagger, identify_languages
from clipwise.llm.language_model.scoring import score_texts
from clipwise.llm.language_model.training import fit_language_model
from clipwise.llm.licenses.scan import scan_licenses
from clipwise.llm.quality.scoring import score_quality_by_labels
from clipwise.llm.toxicity.model import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
)
from clipwise.llm.toxicity.training import fit_toxicity
from clipwise.operators.skew import ensure_min_parallelism
from clipwise.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# Each pair is (number of folds, held-out fold).
_LANGUAGE_FOLD = 4, 2
_LABEL_FOLD = 3, 1
_MODEL_FOLD = 10, 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def read_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Codec.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on a data directory, excluding the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licence texts and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = read_codec(tokenizer_dir)
    return decode_documents(
        encode_documents(read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), items)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its monolingual spans."""
    held_out = _is_held_out(*_LANGUAGE_FOLD)
    tagger = fit_tagger(read_table(spark, data_dir, "documents").filter(~held_out))
    return identify_languages(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        held_out,
        F.col("lang").alias("lang_pred"),
        F.col("share").alias("score"),
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and matched terms."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out(*_LABEL_FOLD),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.sort_array(F.array_distinct("matches.term")).alias("terms"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return score_quality_by_labels(read_documents(spark, data_dir), labels).select(
        "doc_id",
        _is_held_out(*_LABEL_FOLD),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and the language model."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(*_MODEL_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.counts.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*_LABEL_FOLD))
    return labels.select("doc_id", F.col(label_col).alias("label"))
