"""Identify the language of web pages by Bayesian fusion of their text, markup, URL and host."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    exp,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from evenkeel.checks import require_columns
from evenkeel.llm import markup, urls
from evenkeel.llm.columns import apply_kernel, evaluate_once, text_or_empty
from evenkeel.llm.frames import look_up, materialize
from evenkeel.llm.kernels.blocks import make_block_mapper
from evenkeel.llm.kernels.byte_grams import BUCKETS, count_trigrams, log_likelihoods

MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Country-code top-level domains (TLDs) with one dominant language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# The registrable domain: one label followed by a TLD or a two-level suffix like `co.uk`.
_DOMAIN = r"(?:^|\.)([^.]*+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*+))$"


class TextModel(NamedTuple):
    """Sorted language codes, and each language's log probability for every trigram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(documents: DataFrame, smoothing: float = 0.5) -> TextModel:
    """Fit a byte trigram model per `lang`, for up to `MAX_LANGUAGES` languages.

    Unlabelled rows are ignored. If no row is labelled, the only language is `UNDETERMINED`.
    """
    require_columns(documents, "text", "lang")
    train = documents.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    codes = (
        train.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(codes) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages.")
    if not len(codes):
        return TextModel([UNDETERMINED], np.zeros((1, BUCKETS)))
    by_block = train.mapInArrow(
        make_block_mapper(count_trigrams), "lang string, bucket long, n long"
    )
    totals = by_block.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(codes), BUCKETS), smoothing)
    language_idx = pc.index_in(totals["lang"], codes["lang"].combine_chunks())
    counts[language_idx.to_numpy(), totals["bucket"].to_numpy()] += totals[
        "n"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    # Trigrams unseen in training carry no signal and must not favour the language with least data.
    log_probabilities[:, counts.max(axis=0) == smoothing] = 0
    return TextModel(codes["lang"].to_pylist(), log_probabilities)


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    declared_odds: float = 10.0,
    suffix_odds: float = 4.0,
    prior_pages: float = 5.0,
) -> DataFrame:
    """Return each row's `page_id`, most likely `lang`, its `probability`, and the evidence.

    The posterior is the product of the text's likelihood, `declared_odds` for the language declared
    in the markup, `suffix_odds` for the language of the TLD, and the host's prior. That prior is
    the language distribution of the host's other pages, smoothed with a pseudo-count of
    `prior_pages` towards its domain's distribution, which is smoothed in turn towards the TLD's and
    then the global one. The distributions are grouped sums of text posteriors, and large hosts and
    domains are salted in the joins.

    A null or empty `html` or `url` contributes no evidence, so the remaining signals decide. Long
    pages are not truncated. Ties are broken alphabetically by language code. Duplicate rows are all
    returned and counted. Other columns are ignored, and empty input gives an empty result.
    """
    require_columns(pages, "page_id", "url", "html")
    evidence = materialize(_extract_evidence(pages, model), "evidence")
    n_languages = len(model.languages)
    codes = lit(model.languages)
    with_totals = _with_vote_totals(evidence, n_languages)

    prior = array_repeat(lit(1 / n_languages), n_languages)
    for level in ("all", "suffix", "domain", "host"):
        other_votes = zip_with(
            coalesce(f"{level}_mix", "vote"), "vote", lambda n, own: n - own
        )
        prior = _normalize_weights(
            zip_with(other_votes, prior, lambda n, p: F.abs(n) + prior_pages * p)
        )

    tld_entries = [
        lit(x) for code in SUFFIXES for tld in SUFFIXES[code] for x in (tld, code)
    ]
    tld_language = try_element_at(create_map(tld_entries), col("suffix"))

    def apply_evidence(prior_prob: Column, i: Column) -> Column:
        declared_factor = when(codes[i] == col("declared"), declared_odds).otherwise(
            1.0
        )
        tld_factor = when(codes[i] == tld_language, suffix_odds).otherwise(1.0)
        return prior_prob * col("by_text")[i] * declared_factor * tld_factor

    def get_top_language(probs_col: str) -> Column:
        return codes[array_position(probs_col, array_max(probs_col)).cast("int") - 1]

    return with_totals.withColumn(
        "posterior", _normalize_weights(transform(prior, apply_evidence))
    ).select(
        "page_id",
        get_top_language("posterior").alias("lang"),
        array_max("posterior").alias("probability"),
        when(array_max("vote") > 0, get_top_language("by_text")).alias("text_lang"),
        nullif("declared", lit("")).alias("declared_lang"),
        "host",
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    return evaluate_once(weights, divide_by_sum)


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract a narrow row per page. `vote` is its text posterior, or zeros without usable text."""
    kernel = partial(log_likelihoods, log_probabilities=model.log_probabilities)
    features = pages.select(
        "page_id",
        regexp_replace(urls.host(), r"^.*@|\.?(:\d*+)?$", "").alias("host"),
        markup.declared_language().alias("declared"),
        apply_kernel(kernel, markup.visible_text(), "array<double>").alias("logs"),
    )
    text_posterior = _normalize_weights(
        transform("logs", lambda x: exp(x - array_max("logs")))
    )
    has_text = (array_min("logs") < 0).cast("double")
    vote = transform("by_text", lambda prob: prob * has_text)
    return (
        features.withColumn("by_text", text_posterior)
        .withColumn("vote", vote)
        .drop("logs")
    )


def _with_vote_totals(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Add the host, domain, TLD and global vote totals to each page."""

    def sum_votes(votes_col: str) -> Column:
        return array(*[F.sum(col(votes_col)[i]) for i in range(n_languages)])

    group_keys = {
        "domain": coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host"),
        "suffix": substring_index("host", ".", -1),
    }
    by_host = (
        evidence.filter("host != ''")
        .groupBy("host")
        .agg(sum_votes("vote").alias("host_mix"))
    )
    totals = hosts = materialize(by_host.withColumns(group_keys), "hosts")
    for level in group_keys:
        level_totals = hosts.groupBy(level).agg(
            sum_votes("host_mix").alias(f"{level}_mix")
        )
        totals = materialize(
            look_up(totals, level_totals, [level], spread_by=["host"]), "hosts"
        )
    global_totals = evidence.agg(sum_votes("vote")).first()[0]
    pages = look_up(evidence, totals, ["host"], spread_by=["page_id", "by_text"])
    return pages.withColumn("all_mix", lit(global_totals).cast("array<double>"))
