"""Format-preserving pseudonyms for private values, with built-in functions only.

Numbers and dates are checked first (card numbers by their check digit, dates by
the calendar, addresses by their range) and then permuted inside their own
format by a keyed Feistel network.  Equal values get equal pseudonyms in every
document, different values get different ones, and lengths, separators and check
digits stay valid.  Mail addresses and credentials get keyed digests.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

ROUNDS = 8
#: Names the key of the pseudonyms.  Whoever has it can tell which pseudonym belongs
#: to a known value, so it is set to a secret, or drawn anew for a session.
KEY_SETTING = "spark.moodlens.pseudonym.key"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _secret(names: str, least: int) -> str:
    """A value of at least so many characters after one of the names, up to its
    closing quote or white space."""
    ends = (r'(?<=")[^\s"]', r"(?<=')[^\s']", r"[^\s\"']")
    value = "|".join(f"{end}{{{least},}}+" for end in ends)
    return rf"(?<=(?i:{names})[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?)(?:{value})"


_PHONE_START = r"(?:\+[0-9.]+(?:[ \-]?\([0-9]{2,4}\))?|\([0-9]{2,4}\))"
#: What a private value looks like, by kind.
PATTERNS = {
    # The first test is cheap and rules out most places.
    "credential": rf"(?<=[=:]\s{{0,3}}[\"']?)(?:{_secret('token|secret|api_key|apikey', 16)}|{_secret('password|passwd', 6)})",
    "mail": r"(?<![\w.%+\-@])[\w.%+\-]{1,64}+@(?:[A-Za-z0-9\-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w@])",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\w)",
    "date": r"(?<![\w.\-/])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2})(?![\w/\-])",
    # All digit groups in a row, whatever stands beside a card number, and the
    # start of a phone number before them.
    "card": rf"(?<![\w+\-]){_PHONE_START}?(?:[ .\-]?[0-9])(?:[ \-]?[0-9]){{12,}}+(?![\w\-])",
    "phone": r"(?<![\w+.])(?:\+[0-9]{1,3}[ .\-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .\-]?[0-9]{2,4}){2,3}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .\-][0-9]{4}|[0-9]{3}[ .\-][0-9]{3}[ .\-][0-9]{4}"
    r"|0[1-9](?:[ .\-][0-9]{2}){4})(?![\w\-])",
    "social": r"(?<![\w\-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w\-])",
}
#: No private value starts inside a word, which rules out most places at once.
ANY = r"(?<!\w)(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
#: What can stand beside a card number in the same row of digit groups.
BESIDE_CARDS = "|".join(f"(?:{PATTERNS[kind]})" for kind in ("date", "phone", "social"))
#: How card numbers are grouped, and the most groups of one.  Among other numbers
#: only these count: with any grouping, most lists of numbers would hold some
#: stretch whose check digit is right by chance.
GROUPED = (
    r"^[ \-]?(?:[0-9]{13,19}|[0-9]{4}(?:[ \-][0-9]{4}){3}(?:[ \-][0-9]{1,3})?|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5}"
    r"|[0-9]{4}(?:[ \-][0-9]{3}){3}|[0-9]{8}[ \-][0-9]{8}|[0-9]{6}[ \-][0-9]{13})$"
)
MOST_GROUPS = 5
#: More characters than the name before a credential and what joins them can have.
CONTEXT = 24
#: First day of the range in which dates are permuted, and its two factors.
FIRST_DAY, DAYS = "1900-01-01", (250, 292)
#: More moves than a date needs until its day is above 12 again.
MOST_MOVES = 64


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)


def _feistel(key: str, left: Column, right: Column, sizes: tuple[Column, Column]) -> Column:
    """Permutes the pairs of numbers below ``sizes``: each round adds a keyed
    digest of one half to the other, modulo its size."""
    number = lambda half, turn, size: F.conv(F.substring(_digest(key, turn, half, *sizes), 1, 14), 16, 10).cast("long") % size
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")),
        lambda x, turn: F.when(
            turn % 2 == 1, F.struct(((x.l + number(x.r, turn, sizes[0])) % sizes[0]).alias("l"), x.r.alias("r"))
        ).otherwise(F.struct(x.l.alias("l"), ((x.r + number(x.l, turn, sizes[1])) % sizes[1]).alias("r"))),
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permute_digits(key: str, digits: Column) -> Column:
    """A keyed permutation of the digit strings of each length from 2 to 36."""
    first = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - first
    sizes = tuple(F.pow(F.lit(10), n).cast("long") for n in (first, rest))
    halves = _feistel(key, F.substr(digits, F.lit(1), first), F.substr(digits, first + 1), sizes)
    return _let(halves, lambda x: F.concat(F.lpad(x.l.cast("string"), first, "0"), F.lpad(x.r.cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits with every second one from the right doubled."""
    size = F.length(digits)
    digit = lambda i: F.substr(digits, size - i, F.lit(1)).cast("int")
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(
        F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + F.when(i % 2 == 1, twice(digit(i))).otherwise(digit(i))
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(
        F.split(value, ""),
        start,
        lambda x, c: F.when(
            c.rlike("^[0-9]$"),
            F.struct(F.concat(x.text, F.substr(digits, x.next, F.lit(1))).alias("text"), (x.next + 1).alias("next")),
        ).otherwise(F.struct(F.concat(x.text, c).alias("text"), x.next.alias("next"))),
        lambda x: x.text,
    )


def _card(key: str, value: Column) -> Column:
    """Keeps the first digit, permutes the others and corrects the check digit."""
    digits, size = _digits(value), F.length(_digits(value))
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permute_digits(key, F.substr(digits, F.lit(2), size - 2)))
    whole = _let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return _fill(value, whole)


def _is_card(value: Column, form: str) -> Column:
    return F.when(value.rlike(form), luhn_sum(_digits(value)) % 10 == 0).otherwise(False)


def _numbers(key: str, value: Column) -> Column:
    """Replaces the card numbers in a row of digit groups, then what else is
    private between them."""
    text = lambda groups, start, n: F.array_join(F.slice(groups, start, n), "")

    def other(rest: Column) -> Column:
        whole = _is_card(rest, r"^[ \-]?[0-9](?:[ \-]?[0-9]){12,18}$")
        return F.when(whole, _card(key, rest)).otherwise(_replace(rest, BESIDE_CARDS, lambda _, v: _plain(key, v)))

    def cards(groups: Column) -> Column:
        """Where each card number starts, its groups, and where the text before it starts."""
        size = lambda i: F.filter(
            F.sequence(F.lit(MOST_GROUPS), F.lit(1), F.lit(-1)),
            lambda n: (i + n <= F.size(groups) + 1) & _is_card(text(groups, i, n), GROUPED),
        )
        none = F.array().cast("array<struct<after:int,start:int,n:int>>")
        add = lambda x, i, n: F.struct(
            (i + n).alias("next"),
            F.concat(x.found, F.array(F.struct(x.next.alias("after"), i.alias("start"), n.alias("n")))).alias("found"),
        )
        found = F.aggregate(
            F.sequence(F.lit(1), F.size(groups)),
            F.struct(F.lit(1).alias("next"), none.alias("found")),
            lambda x, i: F.when(i < x.next, x).otherwise(
                _let(size(i), lambda n: F.when(F.size(n) > 0, add(x, i, F.get(n, F.lit(0)))).otherwise(x))
            ),
        )
        # The text after the last card number counts as one before an empty one.
        return _let(found, lambda x: add(x, F.size(groups) + 1, F.lit(0)).found)

    replaced = lambda groups: F.transform(
        cards(groups),
        lambda c: F.concat(
            other(text(groups, c.after, c.start - c.after)),
            F.when(c.n > 0, _card(key, text(groups, c.start, c.n))).otherwise(""),
        ),
    )
    groups = F.regexp_extract_all(value, F.lit(rf"^{_PHONE_START}|[ .\-]?[0-9]++"), F.lit(0))
    return _let(groups, lambda g: F.array_join(replaced(g), ""))


def _last_digits(key: str, value: Column, most: int) -> Column:
    """Permutes up to ``most`` digits at the end and keeps those before them."""
    digits = _digits(value)
    kept = F.greatest(F.length(digits) - most, F.lit(0))
    return _fill(value, F.concat(F.substr(digits, F.lit(1), kept), permute_digits(key, F.substr(digits, kept + 1))))


def _address(key: str, value: Column) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    halves = _feistel(key, part(0) * 256 + part(1), part(2) * 256 + part(3), (F.lit(1 << 16), F.lit(1 << 16)))
    octets = lambda n: [F.floor(n / 256).cast("string"), (n % 256).cast("string")]
    return _let(halves, lambda x: F.concat_ws(".", *octets(x.l), *octets(x.r)))


def _date(key: str, value: Column) -> Column:
    """Permutes dates.  With slashes, the month comes first only where the other
    order is no date; such dates are permuted among themselves."""
    date = lambda day: F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def move(day: Column) -> Column:
        halves = _feistel(key, F.floor(day / DAYS[1]), day % DAYS[1], tuple(map(F.lit, DAYS)))
        return _let(halves, lambda x: x.l * DAYS[1] + x.r)

    def moved(form: str, use=move) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit(FIRST_DAY).cast("date"))
        inside = lambda d: (d >= 0) & (d < DAYS[0] * DAYS[1])
        return _let(day, lambda d: F.when(inside(d), F.date_format(date(use(d)), form)))

    # Moving on until the day is above 12 again keeps different dates different.
    among_themselves = lambda day: F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_MOVES)),
        move(day),
        lambda d, _: F.when(F.dayofmonth(date(d)) > 12, d).otherwise(move(d)),
    )
    new = (
        F.when(value.contains("-"), moved("yyyy-MM-dd"))
        .when(F.substring(value, 4, 2) > "12", moved("MM/dd/yyyy", among_themselves))
        .otherwise(moved("dd/MM/yyyy"))
    )
    return F.coalesce(new, value)


def _is_a(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _plain(key: str, value: Column) -> Column:
    """The pseudonym of a date, a phone number or a social security number."""
    return F.when(_is_a(value, "date"), _date(key, value)).otherwise(_last_digits(key, value, 10))


def pseudonym(key: str, before: Column, value: Column) -> Column:
    """The pseudonym of one private value; invalid numbers and dates stay, unless
    the text before them marks them as a credential."""
    digest = _digest(key, value)
    marked = F.concat(F.right(before, F.lit(CONTEXT)), value).rlike(rf"(?:{PATTERNS['credential']})\z")
    repeats = F.ceil(F.length(value) / F.length(digest)).cast("int")
    return (
        F.when(marked, F.substr(F.repeat(digest, repeats), F.lit(1), F.length(value)))
        .when(value.contains("@"), F.concat(F.substring(digest, 1, 20), F.lit("@example.com")))
        .when(_is_a(value, "address"), _address(key, value))
        .when(_is_a(value, "card"), _numbers(key, value))
        .otherwise(_plain(key, value))
    )


def _replace(text: Column, pattern: str, new) -> Column:
    """``text`` with ``new(text before it, value)`` for every value that matches."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # The last text has no value after it.
    replaced = F.zip_with(between, values, lambda t, v: F.when(v.isNull(), t).otherwise(F.concat(t, new(t, v))))
    return F.when(text.rlike(pattern), F.array_join(replaced, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every private value in ``text`` replaced by its pseudonym.

    All columns and rows stay.  Texts without private values, null and empty
    ones among them, stay as they are.  Whoever holds ``key`` can link a known
    value to its pseudonym, so keep it secret.
    """
    return docs.withColumn("text", _replace(F.col("text"), ANY, lambda before, v: pseudonym(key, before, v)))


def session_key(spark: SparkSession) -> str:
    """The session's key.  Only with a key that is set do pseudonyms stay the same
    from one session to the next."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms for private values."""
    return pseudonymise(tables.documents(spark, data_dir).select("doc_id", "text"), session_key(spark))
