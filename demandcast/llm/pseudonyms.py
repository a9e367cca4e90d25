"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Valid values are replaced by other valid values of the same format.  The replacement is a
keyed permutation (a Feistel network): one value gets one pseudonym in every document, and
two values never share one, so records stay linked.  Each round shifts the characters in
odd or even places by a keyed hash of the others, digits within digits and letters within
letters; whatever stands between them stays.

* Card numbers must pass the Luhn check; the pseudonym passes it too.
* Phone numbers keep their country code.
* IPv4 addresses must have parts up to 255 and are permuted as 32-bit numbers.
* Dates must exist, between 1800 and 2199; they are permuted within these 146,097 days.
* Mail addresses keep their domain.

Numbers that fail their check are left alone.  A null text stays null, a text without such
values stays as it is, repeated rows get the same result, an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.tables import read_table

ROUNDS = 8
FIRST_DAY = "1800-01-01"
#: 400 years have 189 * 773 days, so a date is a pair of numbers and no date falls outside.
DAY_SIDES = (189, 773)

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?![\w-])"
PHONE = r"\+\d{1,3}[ -]?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\+\d{9,15}(?!\d)"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
ISO_DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
DAY_FIRST = r"(?<![\w./])\d{2}([./])\d{2}\2\d{4}(?![\w/])"
ANY = "|".join([MAIL, CARD, PHONE, IPV4, ISO_DATE, DAY_FIRST])


def keyed(key: str, *parts: Column) -> Column:
    """64 hex digits that depend on the key and every part."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def number(digest: Column, place: Column | int = 1, size: int = 4) -> Column:
    """A number from ``size`` hex digits of ``digest``."""
    return F.conv(F.substring(digest, place, size) if isinstance(place, int) else F.substr(digest, place, F.lit(size)), 16, 10).cast("long")


def shifted(char: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """The character ``by`` places further in its alphabet; others stay."""
    out = char
    for alphabet in alphabets:
        at = F.instr(F.lit(alphabet), char)
        out = F.when(at > 0, F.substr(F.lit(alphabet), (at - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(out)
    return out


LETTERS_AND_DIGITS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_DIGITS = ("0123456789ABCDEF",)


def permuted(value: Column, key: str, alphabets: tuple[str, ...] = LETTERS_AND_DIGITS) -> Column:
    """The keyed permutation of ``value`` among strings of its format."""
    def one_round(state: Column, turn: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(state))
        moves = lambda i: i % 2 == turn % 2
        char = lambda i: F.substr(state, i, F.lit(1))
        others = F.array_join(F.transform(places, lambda i: F.when(moves(i), "").otherwise(char(i))), "")
        digest = keyed(key, turn, F.length(state), others)
        return F.array_join(F.transform(places, lambda i: F.when(moves(i), shifted(char(i), number(digest, i % 60 + 1), alphabets))
                                        .otherwise(char(i))), "")

    return F.when(F.length(value) == 0, value).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), value, one_round))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits, the last one not doubled."""
    def weighed(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        double = (F.length(digits) - i) % 2 == 1
        return F.when(double, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b)


def card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key + "card")
    full = F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    grouped = F.regexp_replace(full, r"(\d{4})(?=\d)", F.concat(F.lit("$1"), F.substring(value, 5, 1)))
    return F.when(luhn_sum(digits) % 10 != 0, value).when(value == digits, full).otherwise(grouped)


def phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    return F.concat(code, permuted(F.substr(value, F.length(code) + 1, F.length(value)), key + "phone"))


def ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    coded = permuted(F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p), 2, "0")), ""), key + "ip", HEX_DIGITS)
    new = F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.conv(F.substr(coded, i, F.lit(2)), 16, 10))
    return F.when(F.array_max(parts) > 255, value).otherwise(F.array_join(new, "."))


def date(value: Column, key: str, pattern: str) -> Column:
    small, large = DAY_SIDES
    parsed = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    day = F.datediff(parsed, F.lit(FIRST_DAY).cast("date"))

    def one_round(state: Column, turn: Column) -> Column:
        a, b = F.floor(state / large), state % large
        return F.when(turn % 2 == 0, (a + number(keyed(key + "date", turn, b), 1, 12)) % small * large + b) \
            .otherwise(a * large + (b + number(keyed(key + "date", turn, a), 1, 12)) % large)

    new = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), day.cast("long"), one_round)
    return F.when(day.between(0, small * large - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), pattern)) \
        .otherwise(value)


def mail(value: Column, key: str) -> Column:
    return F.concat(permuted(F.substring_index(value, "@", 1), key + "mail"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by its format."""
    return (F.when(value.contains("@"), mail(value, key)).when(value.startswith("+"), phone(value, key))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), ipv4(value, key))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date(value, key, "yyyy-MM-dd"))
            .when(value.rlike(r"^\d\d/"), date(value, key, "dd/MM/yyyy"))
            .when(value.rlike(r"^\d\d\."), date(value, key, "dd.MM.yyyy")).otherwise(card(value, key)))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every valid personal value in ``text`` replaced.

    ``values_found`` counts the values of a known format, those that failed their check too.
    """
    names = [c for c in docs.columns if c != "values_found"]
    found = docs.select(*names, F.when(F.col("text").rlike(ANY), F.regexp_extract_all("text", F.lit(ANY), 0)).alias("_found"))
    between = F.split("text", ANY, -1)
    new = F.zip_with(between, F.transform("_found", lambda v: pseudonym(v, key)), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.array_join(new, ""))
    return found.select(*[text.alias("text") if c == "text" else c for c in names],
                        F.coalesce(F.size("_found"), F.lit(0)).alias("values_found")) \
        .withColumn("values_found", F.greatest("values_found", F.lit(0)))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with its valid personal values replaced."""
    return with_pseudonyms(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
