"""Spark jobs that fit a language tagger and apply it to every word of a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwise.llm.documents import doc_id, text_or_empty
from clipwise.llm.language_id.tagger import Tagger, tokenize_letters
from clipwise.llm.text.blocks import map_blocks, make_text_udf

MAX_LANGUAGES = 256
SAMPLE_PASSAGES = 4_000
PASSAGE_WORDS = 24

_MAX_PASSAGE_BYTES = 2048
_SPAN_TYPE = "struct<lang: string, start: int, end: int>"
_TAGS_TYPE = f"struct<lang: string, share: double, spans: array<{_SPAN_TYPE}>>"


def fit_tagger(
    labelled_docs: DataFrame, sample_passages: int = SAMPLE_PASSAGES
) -> Tagger:
    """Fit a tagger on a bounded sample of rows with ``text`` and ``lang`` columns.

    The sample has at most ``sample_passages`` distinct passages per language, each of
    ``PASSAGE_WORDS`` words from anywhere in a text. Sampling is hash-based, so duplicates count
    once and the result is independent of partitioning and row order. Rows with a null in either
    column are skipped. With no training rows, the tagger labels every text as undetermined.
    """
    texts = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    lang_counts = texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return Tagger(pa.array([], pa.string()), [])
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    sampled_texts = texts.filter(
        F.pmod(F.xxhash64("text"), count_by_lang[F.col("lang")]) < sample_passages
    )
    sampled_texts = sampled_texts.withColumn("text", F.make_valid_utf8("text"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample = (
        map_blocks(sampled_texts, _extract_passages, "lang string, text string")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_passages)
        .select("lang", "text", F.xxhash64("lang", "text").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    return Tagger(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``share`` and ``spans`` for every row, including duplicates.

    Forward-backward gives every word a probability for each language. ``lang`` is the language
    with the highest expected ``share`` of the words, with ties broken by name. A text that is null
    or has no letters gets 'und' with share 0. ``spans`` lists runs of words with the same most
    likely language as ``lang``, ``start`` and exclusive ``end``, in zero-based character offsets.
    No shuffle is required.
    """
    tag_udf = make_text_udf(docs.sparkSession, tagger.tag, _TAGS_TYPE)
    return docs.select(doc_id(), tag_udf(text_or_empty()).alias("tags")).select(
        "doc_id", "tags.*"
    )


def _extract_passages(block: pa.RecordBatch) -> dict:
    words = tokenize_letters(block["text"])
    is_start = (
        np.arange(len(words)) - words.offsets[words.owners]
    ) % PASSAGE_WORDS == 0
    starts = words.starts[is_start]
    ends = words.ends[np.roll(is_start, -1)]
    within_limit = ends - starts <= _MAX_PASSAGE_BYTES
    return {
        "lang": block["lang"].take(words.owners[is_start][within_limit]),
        "text": words.texts.strings(starts[within_limit], ends[within_limit]),
    }
