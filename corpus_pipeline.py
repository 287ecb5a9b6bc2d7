"""Corpus pipeline: toxicity filtering, deduplication, decontamination, pseudonymisation, tokenisation.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve the document schema. Null, empty, long and duplicate rows are handled as documented by
each stage's operator, and extra columns pass through unchanged.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from evenkeel.execution import new_scratch_path
from evenkeel.llm import bpe, decontamination, pseudonyms, settings, simhash, toxicity
from evenkeel.llm.columns import text_or_empty, unused_column_name
from evenkeel.llm.frames import load_or_compute
from evenkeel.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    fingerprint_table_files,
    read_documents,
)
from evenkeel.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in `sf_dir`. No-op without labels."""
    model = toxicity.fit(DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with length-preserving pseudonyms, so `n_chars` remains valid."""
    return docs.withColumn(
        "text", pseudonyms.pseudonymise_text(settings.pseudonym_secret(spark))["text"]
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the tokens decode to the original text).

    Existing columns with these names are overwritten. Null text is encoded as an empty string.
    """
    temp_col = unused_column_name(docs)
    vocabulary = bpe.read_vocabulary(settings.rank_file_path())
    token_columns = {
        "token_ids": col(temp_col)["token_ids"],
        "n_tokens": size(col(temp_col)["token_ids"]).cast("bigint"),
        "lossless": col(temp_col)["decoded"] == text_or_empty().cast("binary"),
    }
    return (
        docs.withColumn(temp_col, bpe.round_trip(vocabulary))
        .withColumns(token_columns)
        .drop(temp_col)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Outputs go to `work_dir`, which defaults to a new path under the checkpoint directory. Reusing a
    `work_dir` with the same input files resumes after the last completed stage, so use a new one if
    the secret or vocabulary changes. Note that it contains text that is not yet pseudonymised.
    """
    fingerprint = fingerprint_table_files(spark, sf_dir, DOCUMENTS, LABELS, BENCHMARK)
    checkpoint_dir = f"{work_dir or new_scratch_path(spark, 'pipeline')}/{fingerprint}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, checkpoint_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--work", help="shared folder for the stages' results, to resume from"
    )
    args = parser.parse_args()
    run(get_session(), args.data, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
