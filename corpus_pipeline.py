"""Five-stage pipeline that converts raw documents into token IDs for model training.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns, including extra columns with any name. Texts are never truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, size, when

from fundloom.llm import languages, mixing, passages, pieces
from fundloom.llm.frames import get_unused_column_name, with_file_order_index
from fundloom.llm.near_duplicates import drop_near_duplicates
from fundloom.llm.queries import CURRICULUM, read_corpus_table
from fundloom.session import build_session, materialize
from fundloom.sinks.tables import publish_table

# Minimum cosine similarity for a text to match a known language. Unrelated profiles score 0 +/- 0.02.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the language prototypes fitted on the input's `lang` labels.

    Null texts and texts with no letters are dropped. Unlabeled documents are scored like any other, and duplicate rows
    are all kept or all dropped. If no document is labeled, every text containing a letter is kept.
    """
    prototypes = languages.fit_language_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        languages.identify_language("text", prototypes)["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest ID in each cluster.

    Documents that share 80% of their five-word shingles are clustered transitively. Null or blank texts and rows with
    a null ID are never treated as near-duplicates. For duplicate IDs, the row with the maximum text value is kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and update `n_chars` for changed texts.

    Rows with a null text or ID pass through unchanged. For duplicate IDs, the row with the maximum text value is kept.
    """
    removed_col = get_unused_column_name(docs, "removed")
    cleaned_df = passages.remove_passages(
        docs, passages.repeated_passages(docs), removed_col
    )
    n_chars = when(size(removed_col) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(removed_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the curriculum.

    A null source is treated as a separate source, and ties in position are broken by ID. Documents with no words or a
    null ID are never sampled. For duplicate IDs, the row with the maximum text value is used.
    """
    position_col = get_unused_column_name(docs, "position")
    mix_plan = mixing.plan_mix(
        docs, mixing.build_round_robin_schedule(docs, CURRICULUM)
    )
    return mixing.arrange_in_training_order(docs, mix_plan, position_col).drop(
        position_col
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and return `sequence_no`, `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.

    `sequence_no` is the row's position in training order. Duplicate rows are encoded separately. An empty text yields
    no tokens, and a null text yields null `token_ids` and `n_tokens`.
    """
    indexed_df = with_file_order_index(
        docs.select("doc_id", "lang", "source", "text"), "sequence_no"
    )
    token_ids = pieces.encode("text", pieces.read_model()).alias("token_ids")
    encoded_df = indexed_df.select("sequence_no", "doc_id", "lang", "source", token_ids)
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), bulk=True)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus's documents into the token ids of a training run."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the Parquet folder to publish; one that it replaces is kept"
    )
    args = parser.parse_args()
    publish_table(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
