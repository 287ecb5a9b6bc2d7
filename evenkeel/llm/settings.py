"""Spark config and environment settings for the named queries and the corpus pipeline."""

import os
import warnings

from pyspark.sql import SparkSession

SECRET_SETTING = "spark.evenkeel.pseudonyms.secret"
RANK_FILE = "byte_bpe_50k.tiktoken"

_TRIAL_SECRET = "public secret for trial runs"


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or warn and fall back to a public one."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set: anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return secret or _TRIAL_SECRET


def rank_file_path(tokenizer_dir: str | None = None) -> str:
    """Return the BPE rank file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
