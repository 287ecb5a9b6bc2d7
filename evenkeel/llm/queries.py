"""Named queries that run each operator on a full table in `data_dir` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, size

from evenkeel.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    pseudonyms,
    quality,
    settings,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from evenkeel.llm.columns import in_fold
from evenkeel.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_documents,
)

# URL filter rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out a seventh of the documents."""
    documents = read_documents(spark, data_dir)
    scores, n_train_tokens = language_model.train_and_score(documents, ~in_fold(2, 7))
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a quarter of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = toxicity.fit(documents, LABELS.read(spark, data_dir).filter(~held_out))
    return _select_predictions(
        toxicity.score(documents, model), held_out, toxicity.THRESHOLD
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and kinds of replaced values."""
    documents = DOCUMENTS.read(spark, data_dir)
    pseudonymised = pseudonyms.pseudonymise(documents, settings.pseudonym_secret(spark))
    return pseudonymised.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, holding out a fifth of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    network = quality.fit(documents, LABELS.read(spark, data_dir).filter(~held_out))
    return _select_predictions(
        quality.score(documents, network), held_out, quality.THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = url_filter.classify_urls(PAGES.read(spark, data_dir), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents."""
    model = language_id.fit_text_model(read_documents(spark, data_dir))
    return language_id.identify_languages(PAGES.read(spark, data_dir), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum item coverage."""
    documents = read_documents(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    flagged = decontamination.flag_contaminated(documents, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "coverage")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count with checksums of the token ids and decoded output."""
    round_trip = bpe.round_trip(bpe.read_vocabulary(settings.rank_file_path()))
    with_checksums = read_documents(spark, data_dir).withColumn(
        "checksums", bpe.checksums(round_trip)
    )
    return with_checksums.select("doc_id", "checksums.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each `vec_id` divisible by 100."""
    vectors = top_k.quantise(EMBEDDINGS.read(spark, data_dir))
    return top_k.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
