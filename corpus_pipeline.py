"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the data directory.
``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` saves the output table of every stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.llm.bpe.encoding import encode_documents
from clipwise.llm.decontamination.search import drop_contaminated
from clipwise.llm.exact_dedup import drop_exact_duplicates
from clipwise.llm.jaccard.join import drop_near_duplicates
from clipwise.llm.reports import read_codec, read_documents, train_toxicity_model
from clipwise.llm.stages import run_with_checkpoints
from clipwise.llm.toxicity.model import drop_toxic
from clipwise.session import build_session
from clipwise.sources.scratch import materialize, release
from clipwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded_df = encode_documents(docs, read_codec())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        output_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into token ids, going on where an earlier run stopped."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the table of each stage")
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_with_checkpoints(
        spark, STAGES, args.data_dir, args.output_dir
    ).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
