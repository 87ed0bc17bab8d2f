"""Queries that run each corpus operator with its production parameters on a full table in a corpus directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    crc32,
    get,
    lit,
    size,
    xxhash64,
)

from fundloom.llm import (
    languages,
    mixing,
    neighbours,
    passages,
    pieces,
    top_k,
    toxicity,
    warc,
)
from fundloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from fundloom.session import materialize_keys, new_scratch_path
from fundloom.sources.tables import table_path

# Weight curves assigned to sources round-robin. Their areas are 5, 2 and 1; the first ramps down as the third ramps up.
CURRICULUM = (
    ((0.0, 5.5), (0.5, 5.5), (1.0, 3.5)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.5), (0.5, 0.5), (1.0, 2.5)),
)
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus, name))


def piece_encoding(
    spark: SparkSession, corpus: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = pieces.read_model(model_path)
    documents = read_corpus_table(spark, corpus, "documents")
    return documents.select(
        "doc_id", pieces.encode_with_round_trip_check("text", model).alias("encoded")
    ).select(
        "doc_id",
        col("encoded.ids").alias("token_ids"),
        array_size("encoded.ids").cast("long").alias("n_tokens"),
        "encoded.round_trip",
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, corpus, "documents"), SimilarityConfig(percent=85)
    )


def archived_pages(
    spark: SparkSession, corpus: str, *, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, with revisit records for duplicate payloads, and read the records back."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, corpus, "pages"), output, datetime.now(UTC)
    )
    return warc.resolve_revisits(warc.read_archives(spark, output))


def curriculum_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count and positions in the curriculum, ordered by first position."""
    documents = read_corpus_table(spark, corpus, "documents")
    plan = mixing.plan_mix(
        documents, mixing.build_round_robin_schedule(documents, CURRICULUM)
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    mix = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return mix.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on three quarters of the documents."""
    documents = read_corpus_table(spark, corpus, "documents")
    is_held_out = _is_in_fold(2, of=4)
    prototypes = languages.fit_language_prototypes(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", languages.identify_language("text", prototypes).alias("guess")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity, training on the positive examples and class prior of two thirds of the labels."""
    documents = read_corpus_table(spark, corpus, "documents").select("doc_id", "text")
    is_held_out = _is_in_fold(1, of=3)
    labels = (
        read_corpus_table(spark, corpus, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    is_toxic = col("toxic") == 1
    # The classifier deduplicates texts, so the prior must be computed on deduplicated texts too.
    labelled_texts = (
        documents.select("doc_id", xxhash64("text"))
        .join(labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    prior = labelled_texts.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    positives = documents.join(
        materialize_keys(labels.filter(is_toxic).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    classifier = toxicity.train_classifier(
        positives, documents.filter(~is_held_out), prior
    )
    score = toxicity.score_toxicity("text", classifier).alias("score")
    scored = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report the removed spans."""
    documents = read_corpus_table(spark, corpus, "documents").select("doc_id", "text")
    cleaned = passages.remove_passages(documents, passages.repeated_passages(documents))
    removed_words = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.withColumns(
        {"removed_words": removed_words, "has_repeats": size("removed") > 0}
    )


def approximate_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th vector, with recall measured on a sample of the queries."""
    vectors = read_corpus_table(spark, corpus, "embeddings")
    index = neighbours.build_index(vectors)
    queries = _select_query_vectors(vectors)
    leaf_visits, recall = neighbours.calibrate_leaf_visits(
        index, queries, NUM_NEIGHBOURS
    )
    results = neighbours.find_nearest_neighbours(
        index, queries, NUM_NEIGHBOURS, leaf_visits
    )
    return results.withColumns(
        {"leaf_visits": lit(leaf_visits), "calibrated_recall": lit(recall)}
    )


def exact_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the exact top 20 inner products for every 20th vector, with components quantized to multiples of 1/64."""
    vectors = read_corpus_table(spark, corpus, "embeddings")
    return top_k.exact_top_k(
        vectors, _select_query_vectors(vectors), NUM_NEIGHBOURS, scale=64
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
