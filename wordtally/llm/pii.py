"""Personal data replaced by pseudonyms that keep its form.

Card, phone and other numbers, network addresses and dates are checked for validity and then
permuted within their format by a keyed Feistel network. The permutation is one to one, so a
value gets the same pseudonym in every document, different values stay different, and a valid
card number stays valid. Everything is made of Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents

#: An example key; a deployment passes its own secret.
KEY = "example key"
ROUNDS = 8

# Runs are possessive and start at a boundary, so that no text makes the search go back.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# four numbers after these words are a version
ADDRESS = r"(?<![0-9.A-Za-z])(?<!(?:[Vv]ersion|[Rr]elease) )[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
# Day and month in either order, then the year.
DAY = "(?<![0-9A-Za-z./-])(?:" + "|".join(f"[0-9]{{1,2}}{sign}[0-9]{{1,2}}{sign}" for sign in (r"\.", "/", "-")) + r")[0-9]{4}(?![0-9A-Za-z/-]|\.[0-9])"
# A plus sign and 8 to 15 digits, grouped in any way.
ABROAD = r"(?<![0-9A-Za-z+])\+[1-9](?:[ ./()-]{0,3}[0-9]){7,14}(?![0-9])"
OTHERS = "|".join([EMAIL, ADDRESS, DATE, DAY, SOCIAL, PHONE, ABROAD])
#: The digits of a country code.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Card numbers are written without a break or in the groups printed on cards, which start with
# the digits of an issuer. Groups of four that go on in the same way are a row of numbers.
_ISSUED = "(?:2[2-7]|3[5-9]|4[0-9]|5[0-8]|6[0-9]|8[12])[0-9]{2}"
_GROUPS = [
    group.format(sign=sign, issued=_ISSUED)
    for sign in (" ", "-")
    for group in (
        "(?<![0-9]{{4}}{sign}){issued}(?:{sign}[0-9]{{4}}){{3}}(?!{sign}[0-9]{{4}}(?![0-9]))",
        "3[47][0-9]{{2}}{sign}[0-9]{{6}}{sign}[0-9]{{5}}",
        "3[0689][0-9]{{2}}{sign}[0-9]{{6}}{sign}[0-9]{{4}}",
    )
]
CARD = f"(?<![0-9A-Za-z-])(?:[0-9]{{13,19}}|{'|'.join(_GROUPS)})(?![0-9A-Za-z-])"
FOUND = f"{OTHERS}|{CARD}"
#: The lengths that go with how a card number starts. Any number of 16 digits may be one.
ISSUER = (
    "^(?:4[0-9]{12}|3(?:0[0-5]|[689][0-9])[0-9]{11}|3[47][0-9]{13}|[0-9]{16}"
    "|(?:5[0678]|6[0-9])[0-9]{15,16}|(?:4[0-9]|5[0678]|6[0-9])[0-9]{17})$"
)

#: Dates from 1900-01-01 on that are permuted among each other: 256 * 286 days.
_DAYS = (256, 286)
#: Years whose days are permuted when the year is written last.
_YEARS = (1900, 2100)
#: The days of a year as month * 100 + day: those that can be read in either order, and the others.
_EITHER = [m * 100 + d for m in range(1, 13) for d in range(1, 13)]
_CLEAR = [m * 100 + d for m in range(1, 13) for d in range(13, 1 + (28 if m == 2 else 30 if m in (4, 6, 9, 11) else 31))]


def _permuted(left: Column, right: Column, sizes: tuple, kind: str, key: str) -> Column:
    """A keyed permutation of the pairs (left, right) below ``sizes``, as a struct."""

    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *(s.cast("string") if isinstance(s, Column) else F.lit(str(s)) for s in sizes), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    a, b = (s if isinstance(s, Column) else F.lit(s).cast("long") for s in sizes)

    def one_round(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(state["l"] + noise(i, state["r"]), a)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(F.pmod(state["r"] + noise(i, state["l"]), b)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _with(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _padded(number: Column, size: Column) -> Column:
    return F.lpad(number.cast("string"), size, F.lit("0"))


def _permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"))
    pair = _permuted(F.left(digits, half), F.right(digits, rest), sizes, kind, key)
    return _with(pair, lambda p: F.concat(_padded(p["l"], half), _padded(p["r"], rest)))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by others."""
    place = lambda i: F.length(_digits(F.left(form, i + 1)))
    signs = F.transform(F.split(form, ""), lambda c, i: F.when(c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c))
    return F.array_join(signs, "")


def _card(found: Column, key: str) -> Column:
    """A number with the same first digit and a check digit that fits; null if ``found`` is no
    card number."""

    def changed(digits: Column) -> Column:
        inner = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), "card", key)
        body = F.concat(F.left(digits, F.lit(1)), inner)
        return _with(body, lambda b: F.concat(b, F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(b, d)))[0]))

    return _with(_digits(found), lambda d: F.when(d.rlike(ISSUER) & F.call_function("luhn_check", d), _refilled(found, changed(d))))


def _abroad(found: Column, key: str) -> Column:
    """All digits after the country code change."""

    def changed(digits: Column) -> Column:
        code = F.regexp_extract(digits, COUNTRY, 0)
        return _refilled(found, F.concat(code, _permuted_digits(F.right(digits, F.length(digits) - F.length(code)), "phone", key)))

    return _with(_digits(found), changed)


def _phone(found: Column, key: str) -> Column:
    """The last ten digits change; a country code stays."""
    return _with(
        _digits(found),
        lambda d: _refilled(found, F.concat(F.left(d, F.length(d) - 10), _permuted_digits(F.right(d, F.lit(10)), "phone", key))),
    )


def _address(found: Column, key: str) -> Column:
    def changed(parts: Column) -> Column:
        part = [parts[i].cast("long") for i in range(4)]
        pair = _permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), "address", key)
        dotted = _with(pair, lambda p: F.concat_ws(".", *(x.cast("string") for half in (p["l"], p["r"]) for x in (F.floor(half / 256), half % 256))))
        return F.when(F.forall(parts, lambda p: p.cast("int") < 256), dotted)

    return _with(F.split(found, r"\."), changed)


def _date(found: Column, key: str) -> Column:
    start = F.lit("1900-01-01").cast("date")

    def changed(day: Column) -> Column:
        pair = _permuted(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, "date", key)
        other = _with(pair, lambda p: F.date_add(start, (p["l"] * _DAYS[1] + p["r"]).cast("int")).cast("string"))
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), other)

    return _with(F.datediff(F.try_to_date(found, "yyyy-MM-dd"), start), changed)


def _day(found: Column, key: str) -> Column:
    """Another date, written in the same order and with the same signs.

    Dates that can be read in either order change among each other, and so do the others, so
    the order needn't be known. 29 February changes to that of another leap year.
    """

    def changed(parts: Column) -> Column:
        a, b, year = (parts[i].cast("int") for i in range(3))
        day_first = a > 12
        date = F.when(day_first, b * 100 + a).otherwise(a * 100 + b)
        padded = F.least(F.length(parts[0]), F.length(parts[1])) == 2

        def written(month_day: Column, other_year: Column) -> Column:
            month, day = (F.when(padded, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string")) for n in (F.floor(month_day / 100), month_day % 100))
            first, second = F.when(day_first, day).otherwise(month), F.when(day_first, month).otherwise(day)
            sign = F.regexp_extract(found, "[./-]", 0)
            return F.concat(first, sign, second, sign, other_year.cast("string"))

        def among(days: list[int]) -> Column:
            listed = F.array(*map(F.lit, days))
            pair = _permuted(year - _YEARS[0], F.array_position(listed, date) - 1, (_YEARS[1] - _YEARS[0], len(days)), "day", key)
            return F.when(F.array_contains(listed, date), _with(pair, lambda p: written(F.get(listed, p["r"].cast("int")), p["l"] + _YEARS[0])))

        # 1904 to 2096 are 49 leap years
        leap = _permuted(F.lit(0), F.floor((year - 1904) / 4), (1, 49), "leap day", key)
        leap_day = F.when((date == 229) & (year % 4 == 0) & (year > 1900), _with(leap, lambda p: written(F.lit(229), p["r"] * 4 + 1904)))
        return F.when(year.between(_YEARS[0], _YEARS[1] - 1), F.coalesce(among(_EITHER), among(_CLEAR), leap_day))

    return _with(F.split(found, "[./-]"), changed)


def _email(found: Column, key: str) -> Column:
    """A keyed digest: names have no fixed format to permute within."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("user-"), F.left(digest, F.lit(16)), F.lit("@example.com"))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def pseudonym(found: Column, key: str = KEY) -> Column:
    """A find's pseudonym (itself if it isn't valid), and 1 if it was replaced."""
    other = (
        F.when(F.contains(found, F.lit("@")), _email(found, key))
        .when(found.rlike(_whole(ADDRESS)), _address(found, key))
        .when(found.rlike(_whole(DATE)), _date(found, key))
        .when(found.rlike(_whole(DAY)), _day(found, key))
        .when(found.rlike(_whole(SOCIAL)), _refilled(found, _permuted_digits(_digits(found), "social", key)))
        .when(found.rlike(_whole(PHONE)), _phone(found, key))
        .when(found.rlike(_whole(ABROAD)), _abroad(found, key))
        .otherwise(_card(found, key))
    )
    return _with(F.coalesce(other, found), lambda o: F.struct(o.alias("text"), (o != found).cast("int").alias("n")))


def pseudonymised(text: Column, key: str = KEY) -> Column:
    """A struct of the text with all personal data replaced, and how many values were."""
    finds = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))

    def joined(others: Column) -> Column:
        pairs = F.zip_with(F.split(text, FOUND, -1), others, lambda before, other: F.concat(before, F.coalesce(other["text"], F.lit(""))))
        count = F.aggregate(others, F.lit(0).cast("long"), lambda n, other: n + other["n"])
        return F.struct(F.array_join(pairs, "").alias("text"), count.alias("n_replaced"))

    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    return F.when(text.rlike(FOUND), _with(F.transform(finds, lambda f: pseudonym(f, key)), joined)).otherwise(unchanged)


def pseudonymise(docs: DataFrame, key: str = KEY, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced`` added.

    A null text stays null and an empty one empty, with 0 replaced. Rows are handled one by
    one, so repeated rows and null keys do no harm. A column named n_replaced is overwritten.
    """
    done = docs.withColumn("n_replaced", pseudonymised(F.col(text), key))
    return done.withColumn(text, F.col("n_replaced.text")).withColumn("n_replaced", F.col("n_replaced.n_replaced"))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms: doc_id, text, n_replaced."""
    return pseudonymise(documents(spark, tables_dir).select("doc_id", "text"))
