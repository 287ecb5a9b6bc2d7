"""Tests for PII pseudonymisation. All personal data and secrets are synthetic."""

import datetime
import hashlib
import re

import pytest
from pyspark.sql.functions import expr, lit

from evenkeel.llm import feistel, queries, settings
from evenkeel.llm.pseudonyms import pseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

SECRET = "made-up secret"


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    digits = [int(char) for char in reversed(extract_digits(card))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def make_date_validator(date_format):
    return (
        lambda text: 1900 <= datetime.datetime.strptime(text, date_format).year <= 2099
    )


PII_CASES = [
    ("4111111111111111", "card", passes_luhn),
    ("4111 1111 1111 1111", "card", passes_luhn),
    ("3782-822463-10005", "card", passes_luhn),
    ("GB82 WEST 1234 5698 7654 32", "iban", passes_mod_97),
    ("DE89370400440532013000", "iban", passes_mod_97),
    ("+1 (202) 555-0143", "phone", lambda phone: phone.startswith("+1 ")),
    ("202.555.0143", "phone", bool),
    ("+44 20 7946 0958", "phone", lambda phone: phone.startswith("+44 ")),
    ("123-45-6789", "ssn", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    (
        "192.0.2.44",
        "ipv4",
        lambda ip: all(str(int(n) % 256) == n for n in ip.split(".")),
    ),
    ("2024-02-29", "date", make_date_validator("%Y-%m-%d")),
    ("29.02.2024", "date", make_date_validator("%d.%m.%Y")),
    ("02/29/2024", "date", make_date_validator("%m/%d/%Y")),
    ("29/02/2024", "date", make_date_validator("%d/%m/%Y")),
    ("Jo.Doe+42@mail.example.com", "email", lambda address: address.endswith(".com")),
]


def pseudonymise_texts(spark, texts, secret=SECRET):
    return collect_ordered_by_id(
        pseudonymise(make_documents(spark, texts), secret), "text"
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    texts = [f"see {value}, or ({value})." for value, _, _ in PII_CASES]
    combined_text = " ".join(value for value, _, _ in PII_CASES)
    *rows, combined_row = sorted(
        pseudonymise(make_documents(spark, [*texts, combined_text]), SECRET).collect()
    )
    pseudonyms = {}
    for row, (value, kind, is_valid) in zip(rows, PII_CASES, strict=True):
        pseudonyms[value] = row.text[4 : 4 + len(value)]
        assert (
            row.text == f"see {pseudonyms[value]}, or ({pseudonyms[value]})."
            and row.pii_kinds == [kind] * 2
        )
        assert (
            pseudonyms[value] != value
            and shape(pseudonyms[value]) == shape(value)
            and is_valid(pseudonyms[value])
        )
    assert (
        combined_row.text
        == " ".join(pseudonyms.values())
        != pseudonymise_texts(spark, [combined_text], "another")[0]
    )
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"])[1:] == extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert pseudonyms["29.02.2024"].split(".")[::-1] == pseudonyms["2024-02-29"].split(
        "-"
    )


def test_values_that_fail_validation_are_unchanged(spark):
    text = (
        "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 "
        "13/13/2020 1899-12-31 version 2.0, x4111111111111111 0.4111111111111111 +12 a@b 1234567"
    )
    assert pseudonymise(make_documents(spark, [text]), SECRET).collect() == [
        (0, text, [])
    ]


def test_feistel_network_permutes_domain_and_is_invertible(spark):
    radices = [5, 1, 7, 6]
    digits = expr("array(id % 5, 0, id div 5 % 7, id div 35)")
    permuted = feistel.permute(digits, lit(radices), lit("k"), lit("t"))
    rows = spark.range(210).select(digits, permuted).collect()
    assert sorted(output for _, output in rows) == sorted(
        original for original, _ in rows
    )
    assert sum(original == output for original, output in rows) < 6
    for original, state in rows:
        for round_num in range(feistel.PASSES, 0, -1):
            for i in range(round_num % 2, 4, 2):
                hash_input = (
                    f"k|t|{radices}|{round_num}|{i}|{state[1 - round_num % 2 :: 2]}"
                )
                shift = int(hashlib.sha256(hash_input.encode()).hexdigest()[:15], 16)
                state[i] = (state[i] - shift) % radices[i]
        assert state == original


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = [str(datetime.date(2020, 1, 1) + datetime.timedelta(n)) for n in range(600)]
    values = dates + [f"10.0.0.{n}" for n in range(256)]
    assert len(set(pseudonymise_texts(spark, [" ".join(values)])[0].split())) == len(
        values
    )


def test_day_first_and_month_first_dates_do_not_collide(spark):
    dates = [datetime.date(2016, 1, 1) + datetime.timedelta(n) for n in range(2000)]
    values = {date.strftime(fmt) for date in dates for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    assert len(set(pseudonymise_texts(spark, values))) == len(values)


@pytest.mark.parametrize(
    "day", ["1900-01-13", "1904-02-29", "2096-02-29", "2099-12-31"]
)
def test_date_pseudonym_is_consistent_across_formats(spark, day):
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"]
    pseudonyms = pseudonymise_texts(
        spark, map(datetime.date.fromisoformat(day).strftime, formats)
    )
    (parsed_date,) = set(map(datetime.datetime.strptime, pseudonyms, formats))
    assert pseudonyms[0] != day and 1900 <= parsed_date.year <= 2099


def test_handles_edge_case_inputs(spark):
    long_text = (
        generate_text(200_000, 1) + " " + "7" * 100_000 + " " + "a." * 50_000 + " "
    )
    texts = [*EDGE_CASE_TEXTS, "192.0.2.44", "192.0.2.44", long_text + "192.0.2.44"]
    df = with_conflicting_columns(make_documents(spark, texts), "pii_kinds", "value")
    result_df = pseudonymise(df, SECRET)
    *edge_cases, first_ip, second_ip, long_result = collect_ordered_by_id(
        result_df, "text"
    )
    assert (
        edge_cases == EDGE_CASE_TEXTS
        and first_ip == second_ip != "192.0.2.44"
        and long_result == long_text + first_ip
    )
    assert result_df.columns == df.columns and result_df.first()["_work"] == "own _work"
    assert pseudonymise(df.limit(0), SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(df, "")


def test_query_avoids_python_udfs_and_shuffles_and_warns_without_secret(spark):
    with pytest.warns(UserWarning, match=settings.SECRET_SETTING):
        result_df = queries.pseudonymised_documents(spark, sample_data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    kinds = {kind for row in result_df.collect() for kind in row.pii_kinds}
    assert kinds >= {"card", "email", "ipv4", "phone"}
