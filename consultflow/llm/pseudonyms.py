"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Card numbers, phone numbers, IP addresses, dates and e-mail addresses are found
by pattern and checked (Luhn digit, octet range, calendar). A valid value is
permuted within its own format by a keyed Feistel network: it is seen as a list
of symbols, each with its own range, and in every round one half of them is
shifted by a keyed hash of the other half. Equal values therefore get equal
pseudonyms in every document, different ones stay different, a card number
stays a valid card number and a date a date of the same century.

Everything is built from SQL expressions; values are few, and texts without a
digit or an @ are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# An address has at most 64 characters before the @ and 127 labels after it. The bounds keep long look-alikes harmless.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}"
DATE = r"(?<![\w/.-])\d{4}-\d{2}-\d{2}(?![\w/-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
PHONE = r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w])"
ANY = "|".join([EMAIL, DATE, ADDRESS, PHONE, CARD])


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(symbols: Column, sizes: Column, secret: str) -> Column:
    """Keyed permutation of a list of numbers, each below the size at its place.

    Size 1 leaves a place alone. The permutation depends on ``secret`` and on the sizes.
    """
    half = F.floor((F.size(sizes) + 1) / 2)

    def turn(now: Column, count: Column) -> Column:
        odd = count % 2 == 1
        kept = F.filter(now, lambda x, i: (i < half) != odd)
        seed = F.concat_ws(",", F.lit(secret), count.cast("string"), F.array_join(sizes, "."), F.array_join(kept.cast("array<string>"), "."))

        def shifted(seed: Column) -> Column:
            def one(x: Column, i: Column) -> Column:
                digest = F.substring(F.sha2(F.concat_ws("/", seed, i.cast("string")), 256), 1, 12)
                moved = F.pmod(x + F.conv(digest, 16, 10).cast("bigint"), F.element_at(sizes, i + 1))
                return F.when((i < half) == odd, moved).otherwise(x).cast("bigint")

            return F.transform(now, one)

        return _bound(seed, shifted)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols.cast("array<bigint>"), turn)


def permuted_characters(value: Column, secret: str) -> Column:
    """Digits become other digits, letters other letters of the same case; the rest stays."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))

    def base(code: Column) -> Column:
        return (
            F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)
        )

    def size(code: Column) -> Column:
        return F.when(code.between(48, 57), 10).when(code.between(65, 90) | code.between(97, 122), 26).otherwise(1)

    def build(codes: Column) -> Column:
        moved = permuted(F.transform(codes, lambda c: c - base(c)), F.transform(codes, size), secret)
        return F.array_join(F.zip_with(codes, moved, lambda c, m: F.char(base(c) + m)), "")

    return _bound(codes, build)


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is not doubled."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10
    ))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x)


def _laid_out(value: Column, digits: Column) -> Column:
    """``digits`` in the layout of ``value``: its other characters stay where they are."""
    def place(c: Column, i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(digits, seen, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def _card(value: Column, secret: str) -> Column:
    """Everything but the first and the last digit is permuted; the last is the new check digit."""
    def build(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), permuted_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), secret))

        def checked(body: Column) -> Column:
            last = F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
            return _laid_out(value, F.concat(body, last.cast("string")))

        return _bound(body, checked)

    return _bound(F.regexp_replace(value, r"\D", ""), build)


def _date(value: Column, secret: str) -> Column:
    """The day is permuted among the days of its century.

    36,525 days are 75 times 487, 36,524 days (the last year of the century is no
    leap year) are 92 times 397: two symbols that reach every day.
    """
    def build(first: Column) -> Column:
        day = F.datediff(F.to_date(value), first)
        days = F.datediff(F.add_months(first, 1200), first)
        low = F.when(days == 36525, 487).otherwise(397)
        moved = permuted(F.array(F.floor(day / low), day % low), F.array((days / low).cast("int"), low), secret)
        return _bound(moved, lambda m: F.date_format(F.date_add(first, (m[0] * low + m[1]).cast("int")), "yyyy-MM-dd"))

    return _bound(F.to_date(F.concat(F.substring(value, 1, 2), F.lit("00-01-01"))), build)


def _address(value: Column, secret: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permuted(parts, F.transform(parts, lambda _: F.lit(256)), secret).cast("array<string>"), ".")


def pseudonym(value: Column, secret: str) -> Column:
    """Pseudonym of one found value; a value that fails its check stays as it is."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(value, r"\D", "")
    octets = F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("int"), F.lit(999)) <= 255)
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(value.contains("@"), F.concat(permuted_characters(name, secret), F.lit("@"), domain))
        .when(whole(r"\d{4}-\d{2}-\d{2}"), F.when(value.try_cast("date").isNotNull() & (F.substring(value, 1, 2) != "00"), _date(value, secret)).otherwise(value))
        .when(whole(r"\d+(?:\.\d+){3}") & whole(ADDRESS), F.when(octets, _address(value, secret)).otherwise(value))
        .when(whole(CARD), F.when(_luhn_sum(digits) % 10 == 0, _card(value, secret)).otherwise(value))
        .otherwise(_laid_out(value, permuted_characters(digits, secret)))
    )


def with_pseudonyms(docs: DataFrame, secret: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number in ``count``.

    ``secret`` decides all pseudonyms: with it they can be undone, and another one gives others.
    Null texts stay null with a count of 0; empty texts and texts without such
    values stay as they are. Repeated rows get equal results. An earlier column
    called ``count`` is replaced.
    """
    value = F.col(text)
    searched = F.when(value.rlike("[0-9@]"), value)
    found = F.coalesce(F.regexp_extract_all(searched, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    # Pattern matches and the pieces between them alternate.
    marked = docs.drop(count).withColumn("_found", found).withColumn("_new", F.transform("_found", lambda v: pseudonym(v, secret)))
    changed = F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda x: x)
    woven = F.zip_with(F.split(value, ANY), F.col("_new"), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    return marked.withColumn(count, F.size(changed)).withColumn(
        text, F.when(F.col(count) > 0, F.array_join(woven, "")).otherwise(value)
    ).drop("_found", "_new")
