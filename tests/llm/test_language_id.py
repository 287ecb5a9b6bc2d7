import pytest

from evenkeel.llm import language_id, markup, queries
from evenkeel.llm.tables import PAGES
from tests.llm.support import collect_ordered_by_id, with_conflicting_columns
from tests.support import sample_data_dir

# Synthetic sentences.
TEXTS = {
    "de": "der kleine Hund läuft über die Straße und sucht nach seinem Knochen",
    "en": "the little dog walks through the street and looks for something to chew",
    "fr": "le petit chien traverse la rue et cherche quelque chose à ronger",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TEXTS.items()] * 300 + [(None, "no label"), ("en", None), ("en", "")]
    return language_id.fit_text_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


def make_pages(spark, *rows):
    pages_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], PAGES.schema
    )
    return with_conflicting_columns(
        pages_df.coalesce(2), "lang", "host", "vote", "probability"
    )


def test_falls_back_to_weaker_signals_when_stronger_are_missing(spark, model):
    hidden_html = f"<script>{TEXTS['en']}</script><!-- {TEXTS['en']} -->" * 3
    cases = [
        ("http://english.com/", f'<html lang="en">{hidden_html}<p>{TEXTS["fr"]}', "fr"),
        ("http://new.info/", '<html lang="FR-ca">', "fr"),
        ("http://new.fr/", "", "fr"),
        ("http://user@French.com:80/", None, "fr"),
        ("http://other.german.com/", "<p>123</p>", "de"),
        ("http://english.com/", " ".join([TEXTS["en"]] + [TEXTS["de"]] * 20_000), "de"),
        (None, None, "en"),
    ]
    hosts = {
        "english.com": ["en"] * 300,
        "french.com": ["fr"] * 200,
        "www.german.com": ["de"] * 40,
    }
    host_pages = [
        (f"http://{host}/", TEXTS[lang]) for host in hosts for lang in hosts[host]
    ]
    pages_df = make_pages(spark, *[case[:2] for case in cases], *host_pages)
    rows = sorted(language_id.identify_languages(pages_df, model).collect())
    assert [row.lang for row in rows] == [case[2] for case in cases] + sum(
        hosts.values(), []
    )
    assert all(1 / 3 < row.probability <= 1 for row in rows)
    assert [row[3:5] for row in rows[:3]] == [("fr", "en"), (None, "fr"), (None, None)]


def test_blank_page_posterior_matches_manual_calculation(spark, model):
    contents = ['<html lang="en">', *[TEXTS["fr"]] * 5]
    result_df = language_id.identify_languages(
        make_pages(spark, *[("://a.b.de/", html) for html in contents]), model
    )
    # Five French pages halve the other languages' 1/3 prior at each of the four hierarchy levels.
    other_prior = 1 / 3 / 2**4
    expected = (1 - 2 * other_prior) / (
        1 - 2 * other_prior + 4 * other_prior + 10 * other_prior
    )
    assert collect_ordered_by_id(result_df, "probability", "page_id")[
        0
    ] == pytest.approx(expected)


def test_handles_ties_duplicate_rows_and_empty_tables(spark, model):
    null_df = spark.createDataFrame([(None, None, None)] * 2, PAGES.schema)
    assert (
        language_id.identify_languages(null_df, model).collect()
        == [(None, "de", 1 / 3, None, None, "")] * 2
    )
    assert language_id.identify_languages(null_df.limit(0), model).collect() == []
    untrained = language_id.fit_text_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        language_id.identify_languages(make_pages(spark, ("://a/", "text")), untrained)
        .first()
        .lang
        == "und"
    )


def test_parses_malformed_html_in_linear_time(spark):
    meta = "<META content='de, en' http-equiv='Content-Language'>a&nbsp;b"
    pages_df = make_pages(
        spark,
        *[(None, html) for html in (meta, "<script " * 90_000, "<html " * 90_000)],
    )
    rows = pages_df.select(markup.declared_language(), markup.visible_text()).collect()
    assert [(lang, text[:4]) for lang, text in rows] == [
        ("de", " a b"),
        ("", " "),
        ("", "<htm"),
    ]


def test_text_only_prediction_matches_declared_language(spark):
    rows = queries.page_languages(spark, sample_data_dir("sf0.01")).collect()
    assert len(rows) == PAGES.read(spark, sample_data_dir("sf0.01")).count()
    assert sum(
        row.text_lang == row.lang == row.declared_lang for row in rows
    ) >= 0.98 * len(rows)
