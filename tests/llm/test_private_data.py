"""Pseudonyms keep formats, link equal values and are never shared."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from moodlens.llm.private_data import KEY_SETTING, _date, permute_digits, pseudonymise, session_key


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def shape(text):
    return re.sub(r"\d", "9", text)


# All values are invented for the test.
PRIVATE = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "4929348385146306": r"\d{16}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "212-555-0187": r"\d{3}-\d{3}-\d{4}",
    "078-05-1120": r"\d{3}-\d{2}-\d{4}",
    "97.51.17.173": r"\d+\.\d+\.\d+\.\d+",
    "1984-02-29": r"\d{4}-\d{2}-\d{2}",
    "31/12/1999": r"\d{2}/\d{2}/\d{4}",
    "12/25/1984": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}",
    "06 12 34 56 78": r"\d{2} \d{2} \d{2} \d{2} \d{2}",
    "212 555 0187": r"\d{3} \d{3} \d{4}",
    "ana.34@mail7.example.com": r"[0-9a-f]{20}@example\.com",
}
CLEAN = ["4929348385146307", "1984-02-30", "13/31/1984", "300.1.1.1", "version 1.2.3", "a@b", "123456", "plain text", "é\n\t 日本", "", None]


def run(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, l string")
    return [r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]


def test_private_values(spark):
    texts = [f"Before {v}, after." for v in PRIVATE] + [f"{v} and {v}" for v in PRIVATE]
    got = run(spark, texts)
    for value, one, two in zip(PRIVATE, got, got[len(PRIVATE) :]):
        new = one.removeprefix("Before ").removesuffix(", after.")
        assert re.fullmatch(PRIVATE[value], new) and new != value, (value, new)
        assert two == f"{new} and {new}"
    assert luhn(got[0]) % 10 == 0
    assert all(int(o) < 256 for o in re.search(r"\d+\.\d+\.\d+\.\d+", got[5])[0].split("."))


# Invented numbers beside test card numbers: what must go, and what may stay.
BESIDE = {
    "4111 1111 1111 1111 12/27": ["4111 1111 1111 1111"],
    "4111 1111 1111 1111 123": ["4111 1111 1111 1111"],
    "4111-1111-1111-1111 0123": ["4111-1111-1111-1111"],
    "5 4111111111111111": ["4111111111111111"],
    "7536784127813050 4111111111111111": ["4111111111111111"],
    "1234 4111 1111 1111 1111": ["4111 1111 1111 1111"],
    "3782 822463 10005 1234": ["3782 822463 10005"],
    "4111111111111111 4929348385146306 77": ["4111111111111111", "4929348385146306"],
    "+1 212 555 0187 4111 1111 1111 1111": ["212 555 0187", "4111 1111 1111 1111"],
    "+1 (017) 555-7713 4111 1111 1111 1111": ["555-7713", "4111 1111 1111 1111"],
    "078-05-1120 4111 1111 1111 1111": ["078-05-1120", "4111 1111 1111 1111"],
    "12 078-05-1120 1234": ["078-05-1120"],
}


def test_numbers_beside_card_numbers(spark):
    alone = dict(zip(PRIVATE, run(spark, list(PRIVATE))))
    got = dict(zip(BESIDE, run(spark, list(BESIDE))))
    for text, private in BESIDE.items():
        assert shape(got[text]) == shape(text)
        for value in private:
            at = text.index(value)
            assert got[text][at : at + len(value)] != value, (text, got[text])
    assert got["4111 1111 1111 1111 12/27"] == alone["4111 1111 1111 1111"] + " 12/27"
    assert got["078-05-1120 4111 1111 1111 1111"] == f"{alone['078-05-1120']} {alone['4111 1111 1111 1111']}"


def test_long_rows_of_numbers_stay(spark):
    numbers = " ".join(str(i % 90 + 10) for i in range(5_000)) + " " + "7" * 100_000
    assert run(spark, [numbers]) == [numbers]


def test_credentials(spark):
    secret = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    got = run(spark, [f'x token = "{secret}" y', f"commit {secret}"])
    assert secret not in got[0] and len(got[0]) == len(f'x token = "{secret}" y') and got[1] == f"commit {secret}"


def test_whole_credentials(spark):
    # All values are made up for the test.
    long = "Ab3_" * 75
    cases = [
        ("token=", "eyJhbGciOiJI.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl", " x"),
        ('secret: "', "q83vEjRWeJCrze8SNFZ4+/kJq83vEjRWeA==", '" x'),
        ("api_key = '", long, "'"),
        ('{"token": "', "0123456789abcdef.01", '"}'),
        ("password: ", "hunter22", "\nx"),
        ('passwd="', "it's+me/7", '"'),
        ("password=", "me@home!", ""),
        ("apikey=", "1234567890123456", " x"),
    ]
    for (start, value, end), got in zip(cases, run(spark, ["".join(c) for c in cases])):
        new = got.removeprefix(start).removesuffix(end)
        assert got == start + new + end and re.fullmatch("[0-9a-f]+", new), got
        assert len(new) == len(value) and new != value
    stay = ["token = short", "password: no", "the secret of a-long-word-that-is-no-secret"]
    assert run(spark, stay) == stay


def test_clean_texts_stay(spark):
    assert run(spark, CLEAN) == CLEAN
    long = "word 12 " * 200_000
    assert run(spark, [long]) == [long]


@pytest.mark.parametrize("size", [2, 3])
def test_digits_are_permuted(spark, size):
    numbers = spark.range(10**size).select(F.lpad(F.col("id").cast("string"), size, "0").alias("n"))
    got = {r[0] for r in numbers.select(permute_digits("k", F.col("n"))).collect()}
    assert got == {f"{i:0{size}}" for i in range(10**size)}


def test_dates_are_permuted(spark):
    first = datetime.date(1900, 1, 1)
    days = spark.range(73_000).select(F.date_format(F.date_add(F.lit(first), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    assert days.select(_date("k", F.col("d"))).distinct().count() == 73_000
    both = days.select(F.explode(F.array(*[F.date_format("d", f) for f in ("dd/MM/yyyy", "MM/dd/yyyy")])).alias("d")).distinct()
    assert both.select(_date("k", F.col("d"))).distinct().count() == both.count() > 73_000


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = pseudonymise(docs, "k")
    assert out.count() == 0 and out.schema == docs.schema
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()


def test_a_key_is_drawn_where_none_is_set(spark):
    spark.conf.unset(KEY_SETTING)
    try:
        drawn = session_key(spark)
        assert len(drawn) == 64 and session_key(spark) == drawn
        spark.conf.unset(KEY_SETTING)
        assert session_key(spark) != drawn
        spark.conf.set(KEY_SETTING, "made up for this test")
        assert session_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(KEY_SETTING)
