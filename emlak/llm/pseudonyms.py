"""PII pseudonyms: replace personal numbers and dates in texts by others of the same format.

Card, account, social security and phone numbers, IP addresses and dates are found by
pattern and validated. A keyed Feistel network then permutes each one within the values of its
format: a card number stays a valid card number with the same separators, a date a
date. The same value gets the same pseudonym in every document, different values get
different ones, and only the key can undo it. E-mail addresses, whose names have no
such format, get a keyed name at the same domain, and IPv6 addresses keyed digits.

Everything is a DataFrame expression over one row's text: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column, free_name

ROUNDS = 8

_NOT_INSIDE = r"(?<![\p{L}\p{N}_.@+/-])"
_ENDS = r"(?![\p{L}\p{N}_@]|[.,/-]\p{N})"

#: Card numbers as they are printed: in fours, as 4-6-4 or 4-6-5, or unbroken.
_FOURS = r"(?:\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4})"
_PRINTED = rf"(?:{_FOURS}|\d{{4}} \d{{6}} \d{{4,5}}|\d{{4}}-\d{{6}}-\d{{4,5}}|\d{{13,19}})(?!\d)"
#: A short number behind four fours may belong to the card, which `_card` finds out.
_FIFTH = r"(?:[ -]\d{1,4}(?![ -]?\d|[./]\d|[\p{L}_@]))?"

#: What each kind of value looks like.
PATTERNS = {
    "email": r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ipv6": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9A-Fa-f]{3,4}:(?:[0-9A-Fa-f]{1,4}:){0,5}(?::[0-9A-Fa-f]{1,4}){1,6}",
    "date": r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}",
    "security": r"\d{3}-\d{2}-\d{4}",
    "ip": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}",
    # Digits in other groups are a card only if no printed one begins among them.
    "card": rf"{_FOURS}(?!\d){_FIFTH}|{_PRINTED}|(?!(?:\d{{1,18}}[ -]){{1,6}}{_PRINTED})\d(?:[ -]?\d){{12,18}}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}",
}
#: What may not stand before and after a value, where a kind has its own rules.
GUARDS = {
    # A number behind a hyphen, slash or comma may be a security code or a date of expiry.
    # An address may stand in a URL or have a prefix length, a date may have a time.
    "ip": (r"(?<![\p{L}\p{N}_.+-])", r"(?![\p{L}\p{N}_@]|[.,-]\p{N})"),
    "date": (_NOT_INSIDE, rf"(?:(?=T\d{{2}})|{_ENDS})"),
    "card": (r"(?<![\p{L}\p{N}_.@+/])", r"(?![\p{L}\p{N}_@]|\.\p{N})"),
}
ANY = "|".join(f"(?:{p})".join(GUARDS.get(kind, (_NOT_INSIDE, _ENDS))) for kind, p in PATTERNS.items())

#: Days of the Gregorian cycle of 400 years, as the product of the two halves' ranges, and the day the cycle starts at.
DATE_HALVES = (189, 773)
FIRST_DAY = "1800-01-01"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _round_value(key: str, kind: str, i: Column, half: Column) -> Column:
    """A keyed pseudorandom number of 60 bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), half.cast("string")), 256)
    return F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")


def feistel(a: Column, b: Column, range_a: Column, range_b: Column, key: str, kind: str) -> Column:
    """Permute the pairs (a, b) with 0 <= a < range_a and 0 <= b < range_b: struct(a, b)."""

    def one_round(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(
            i % 2 == 0, F.struct(F.pmod(a + _round_value(key, kind, i, b), range_a).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), F.pmod(b + _round_value(key, kind, i, a), range_b).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """f(value), with `value` worked out once however often f uses it."""
    return F.transform(F.array(value), f)[0]


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another text of as many digits, different for different texts; for 2 to 36 digits."""

    def permute(d: Column) -> Column:
        right = F.floor(F.length(d) / 2).cast("int")
        left = F.length(d) - right
        a, b = F.left(d, left).cast("long"), F.right(d, right).cast("long")
        mixed = feistel(a, b, _power_of_ten(left), _power_of_ten(right), key, kind)
        return _with(mixed, lambda x: F.concat(*(F.lpad(x[h].cast("string"), n, "0") for h, n in (("a", left), ("b", right)))))

    return _with(digits, permute)


def _put_digits(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced by `digits` in order."""

    def put(sign: Column, i: Column) -> Column:
        nth = F.length(_digits(F.left(value, i + 1)))
        return F.when(sign.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(sign)

    return F.array_join(F.transform(F.split(value, ""), put), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum; every other digit is doubled, from the last (0) or the last but one (1) on."""

    def add(total: Column, i: Column) -> Column:
        x = F.substring(digits, -i - 1, F.lit(1)).cast("int") * F.when(i % 2 == doubled, 2).otherwise(1)
        return total + x - F.when(x > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _is_card(value: Column) -> Column:
    return _with(_digits(value), lambda d: (luhn_sum(d, 1) % 10 == 0) & d.rlike("[1-9]"))


def _card(value: Column, key: str) -> Column:
    """Of five groups the first four are the card, or the last four, or all."""

    def permute(d: Column) -> Column:
        payload = permute_digits(F.left(d, F.length(d) - 1), key, "card")
        return _with(payload, lambda p: F.concat(p, F.pmod(-luhn_sum(p, 0), F.lit(10)).cast("string")))

    def replace(span: Column) -> Column:
        start, length = span["start"], span["length"]
        card = F.substring(value, start, length)
        new = _put_digits(card, _with(_digits(card), permute))
        return F.concat(F.left(value, start - 1), new, F.substring(value, start + length, F.length(value)))

    def span(start: int, length: Column) -> Column:
        return F.struct(F.lit(start).alias("start"), length.cast("int").alias("length"))

    fours = F.lit(19)  # characters
    five = value.rlike(f"^{_FOURS}[ -]")
    spans = (
        F.when(five & _is_card(F.left(value, fours)), span(1, fours))
        .when(five & value.rlike(f"^.{{5}}{_FOURS}$") & _is_card(F.right(value, fours)), span(6, fours))
        .when(_is_card(value), span(1, F.length(value)))
    )
    return F.coalesce(_with(spans, replace), value)


def _phone(value: Column, key: str) -> Column:
    """A country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    valid = F.length(_digits(value)).between(8, 15)
    return F.when(valid, F.concat(code, _put_digits(rest, permute_digits(_digits(rest), key, "phone")))).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    def permute(n: Column) -> Column:
        size = F.lit(1 << 16)
        mixed = feistel(n[0] * 256 + n[1], n[2] * 256 + n[3], size, size, key, "ip")
        parts = lambda x: [f(x[h]) for h in ("a", "b") for f in (lambda v: F.floor(v / 256), lambda v: v % 256)]
        new = _with(mixed, lambda x: F.concat_ws(".", *(v.cast("string") for v in parts(x))))
        return F.when(F.array_max(n) < 256, new).otherwise(value)

    return _with(F.split(value, r"\.").cast("array<long>"), permute)


def _day(value: Column, form: str, otherwise: Column, key: str) -> Column:
    """The pseudonym of a day written in this form; `otherwise` if it isn't one of the years 1800 to 2199."""
    first, (size_a, size_b) = F.lit(FIRST_DAY).cast("date"), DATE_HALVES

    def permute(n: Column) -> Column:
        mixed = feistel(F.floor(n / size_b), n % size_b, F.lit(size_a), F.lit(size_b), key, "date")
        new = _with(mixed, lambda x: F.date_add(first, (x["a"] * size_b + x["b"]).cast("int")))
        return F.when(n.between(0, size_a * size_b - 1), F.date_format(new, form)).otherwise(otherwise)

    return _with(F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first), permute)


def _date(value: Column, key: str) -> Column:
    """A day stays a day, written as before; of two readings the one with the day first counts."""
    out = value
    for form in ("M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd", "yyyy-MM-dd"):
        out = _day(value, form, out, key)
    return out


def _security(value: Column, key: str) -> Column:
    """Social security numbers: the area is 001 to 899 but not 666, and no part is all zeros."""

    def permute(n: Column) -> Column:
        valid = n[0].between(1, 899) & (n[0] != 666) & (n[1] > 0) & (n[2] > 0)
        area = n[0] - F.when(n[0] > 666, 2).otherwise(1)
        mixed = feistel(area * 99 + n[1] - 1, n[2] - 1, F.lit(898 * 99), F.lit(9999), key, "security")

        def written(x: Column) -> Column:
            area = F.floor(x["a"] / 99) + 1
            parts = (area + F.when(area >= 666, 1).otherwise(0), 3), (x["a"] % 99 + 1, 2), (x["b"] + 1, 4)
            return F.concat_ws("-", *(F.lpad(part.cast("string"), size, "0") for part, size in parts))

        return F.when(valid, _with(mixed, written)).otherwise(value)

    return _with(F.split(value, "-").cast("array<long>"), permute)


def _iban_rest(account: Column) -> Column:
    """What an account number leaves when divided by 97; letters count as 10 to 35."""

    def add(rest: Column, sign: Column) -> Column:
        letter = sign.between("A", "Z")
        return F.when(letter, rest * 100 + F.ascii(sign) - 55).otherwise(rest * 10 + F.when(letter, "0").otherwise(sign).cast("int")) % 97

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    """The account's digits are permuted; its country, letters and a matching check number stay."""

    def replace(plain: Column) -> Column:
        country, account = F.left(plain, F.lit(2)), F.substring(plain, F.lit(5), F.length(plain))
        valid = _iban_rest(F.concat(account, F.left(plain, F.lit(4)))) == 1

        def checked(new: Column) -> Column:
            check = 98 - _iban_rest(F.concat(new, country, F.lit("00")))
            return _put_digits(value, F.concat(F.lpad(check.cast("string"), 2, "0"), _digits(new)))

        digits = _digits(account)
        permuted = _with(_put_digits(account, permute_digits(digits, key, "iban")), checked)
        return F.when(valid & (F.length(digits) > 1), permuted).otherwise(value)

    return _with(F.replace(value, F.lit(" "), F.lit("")), replace)


def _ipv6(value: Column, key: str) -> Column:
    """Keyed digits in the place of the address's own, as long as it was."""
    digits = F.sha2(F.concat(F.lit(f"{key}|ipv6|"), F.lower(value)), 256)

    def put(group: Column, i: Column) -> Column:
        return F.when(group == "", group).otherwise(F.substring(digits, i * 4 + 1, F.length(group)))

    return F.array_join(F.transform(F.split(value, ":"), put), ":")


def _email(value: Column, key: str) -> Column:
    name = F.translate(F.left(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), F.lit(12)), "0123456789", "ghijklmnop")
    return F.concat(name, F.regexp_extract(value, "@.*$", 0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ANY has found; the value itself if it isn't valid."""
    kinds = {"email": _email, "iban": _iban, "ipv6": _ipv6, "date": _date, "security": _security, "ip": _ip, "card": _card, "phone": _phone}
    out = value
    for kind, make in reversed(kinds.items()):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), make(value, key)).otherwise(out)
    return out


def with_pseudonyms(docs: DataFrame, key: str, out: str, text_col: str = "text") -> DataFrame:
    """`docs` with a column `out`: struct(text, n_replaced), the text with its personal values replaced.

    Numbers that aren't valid stay: card numbers with a wrong check digit, IP addresses
    with parts above 255, days that don't exist. A missing text stays missing.
    """
    text = column(docs, text_col).cast("string")
    found, new = (free_name(docs, f"{out}_{c}") for c in ("found", "new"))
    values = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    replaced = F.transform(F.col(found), lambda v: pseudonym(v, key))
    between = F.split(text, ANY)
    joined = F.array_join(F.zip_with(between, F.col(new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    n_replaced = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda changed: changed))
    any_found = F.coalesce(F.size(found), F.lit(0)) > 0
    return (
        docs.withColumn(found, values)
        .withColumn(new, F.when(any_found, replaced))
        .withColumn(
            out,
            F.struct(
                F.when(any_found, joined).otherwise(text).alias("text"),
                F.when(any_found, n_replaced).otherwise(0).alias("n_replaced"),
            ),
        )
        .drop(found, new)
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with the personal values in its texts replaced; see `with_pseudonyms`."""
    out = free_name(docs, "pseudonyms")
    return with_pseudonyms(docs, key, out, text_col).withColumn(text_col, F.col(out)["text"]).drop(out)
