"""Pseudonyms that keep the format of personal numbers, dates and addresses.

A keyed Feistel network permutes each value within the values of its format: a
card number becomes another valid card number with the same first digit and
separators, a date another date. A permutation maps equal values to equal
pseudonyms in every document and different values to different ones. Only SQL
functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import read_table, unseen
from stancelens.llm.matches import cut, restore

ROUNDS = 8

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What each kind of value looks like, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])"
    r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "date": r"(?<![0-9./-])(?:1[89][0-9]{2}|2[01][0-9]{2})-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
}

#: Every number above has four digits this close together.
_SOME_DIGITS = r"[0-9](?:[ .()-]{0,2}[0-9]){3}"

#: Days in a hundred years; dates are permuted within such spans.
_CENTURY = (75, 487)


def _feistel(value: str, left: str, right: str, kind: str, key: str) -> str:
    """SQL that permutes 0 <= value < left * right; ``key`` is SQL as well."""
    half = lambda x: f"cast(conv(substr(sha2(concat({key}, '{kind}', i, ':', {x}, {key}), 256), 1, 15), 16, 10) as bigint)"
    start = f"struct(cast({value} as bigint) div ({right}) as l, cast({value} as bigint) % ({right}) as r)"
    step = f"if(i % 2 = 0, struct((s.l + {half('s.r')} % ({left})) % ({left}) as l, s.r as r), struct(s.l as l, (s.r + {half('s.l')} % ({right})) % ({right}) as r))"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> {step}, s -> s.l * ({right}) + s.r)"


def _permuted_digits(digits: str, kind: str, key: str) -> str:
    """SQL that permutes the strings of as many digits (18 at most)."""
    power = lambda n: f"cast(rpad('1', cast({n} as int) + 1, '0') as bigint)"
    size = f"length({digits})"
    return f"lpad({_feistel(digits, power(f'ceil({size} / 2)'), power(f'floor({size} / 2)'), kind, key)}, {size}, '0')"


def _with_digits(piece: str, digits: str) -> str:
    """SQL that writes new digits over those of a piece, between its separators."""
    step = "if(c between '0' and '9', struct(concat(s.t, substr(s.d, 1, 1)) as t, substr(s.d, 2) as d), struct(concat(s.t, c) as t, s.d as d))"
    return f"aggregate(split({piece}, ''), struct('' as t, {digits} as d), (s, c) -> {step}, s -> s.t)"


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of a matched piece ``p``."""
    only = "regexp_replace(p, '[^0-9]', '')"
    is_kind = lambda kind: f"p rlike r'^(?:{PATTERNS[kind]})$'"

    hashed = lambda x, n: f"substr(sha2(concat({key}, 'email', {x}, {key}), 256), 1, {n})"
    email = f"concat('u', {hashed('lower(p)', 16)}, '@d', {hashed("lower(substring_index(p, '@', -1))", 10)}, '.', substring_index(p, '.', -1))"

    whole_ip = "aggregate(split(p, '[.]'), 0L, (s, o) -> s * 256 + cast(o as bigint))"
    ip = f"aggregate(array({_feistel(whole_ip, '65536', '65536', 'ip', key)}), '', (s, v) -> concat_ws('.', v div 16777216, v div 65536 % 256, v div 256 % 256, v % 256))"

    # The country code stays: the digits before the first separator.
    code = "if(p like '+%', regexp_extract(p, '^[+][0-9]{1,3}(?=[^0-9])|^[+][0-9]{2}', 0), '')"
    rest = f"substr(p, length({code}) + 1)"
    phone = f"concat({code}, {_with_digits(rest, _permuted_digits(f"regexp_replace({rest}, '[^0-9]', '')", 'phone', key))})"

    day = "datediff(to_date(p), date'1900-01-01')"
    days = _CENTURY[0] * _CENTURY[1]
    date = f"cast(date_add(date'1900-01-01', cast(floor({day} / {days}) * {days} + {_feistel(f'pmod({day}, {days})', str(_CENTURY[0]), str(_CENTURY[1]), 'date', key)} as int)) as string)"

    # First digit and check digit follow from the format; the others are free.
    inner = f"concat(substr({only}, 1, 1), {_permuted_digits(f'substr({only}, 2, length({only}) - 2)', 'card', key)})"
    card = f"aggregate(array({inner}), '', (s, d) -> concat(d, filter(sequence(0, 9), c -> luhn_check(concat(d, c)))[0]))"

    return f"""case
        when p like '%@%' then {email}
        when {is_kind('ip')} then {ip}
        when {is_kind('ssn')} then {_with_digits('p', _permuted_digits(only, 'ssn', key))}
        when {is_kind('date')} then coalesce(if(try_to_date(p) is null, null, {date}), p)
        when {is_kind('card')} then if(luhn_check({only}), {_with_digits('p', card)}, p)
        else {phone} end"""


def session_key(spark: SparkSession) -> str:
    """The key that the session's ``spark.stancelens.pseudonymKey`` names.

    Runs with the same key give the same pseudonyms. Without the setting each
    call makes up a new key, which nobody can use to undo the pseudonyms.
    """
    return spark.conf.get("spark.stancelens.pseudonymKey", None) or secrets.token_hex(16)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in ``text``; ``n_replaced`` counts them.

    Covers e-mail addresses, IPv4 addresses, telephone numbers with a country or
    area code, social security numbers, dates as year-month-day, and payment
    card numbers with a valid check digit. An e-mail address becomes a keyed hash
    that keeps its top-level domain. Numbers that fail their check stay as they
    are, and so does all other text. Null stays null, with no replacement.

    ``key`` is a secret: who has it can undo the permutations; other keys give
    unrelated pseudonyms. Query plans don't show it.
    """
    if not key:
        raise ValueError("key must not be empty")
    # Most texts have no such value, and a search for few signs shows it.
    numbers = "(?=[0-9+(])(?:" + "|".join(p for kind, p in PATTERNS.items() if kind != "email") + ")"
    source = F.col(text)
    pieces = F.when(source.contains("@"), cut(source, f"{PATTERNS['email']}|{numbers}")).when(source.rlike(_SOME_DIGITS), cut(source, numbers))
    done = docs.withColumns({"__pieces": pieces, "__key": unseen(docs.sparkSession, key)}).withColumn(
        "__new", F.expr(f"transform(__pieces, (p, n) -> if(n % 2 = 0, p, {_pseudonym('__key')}))")
    )
    changed = F.expr("aggregate(zip_with(__pieces, __new, (a, b) -> int(a != b)), 0, (s, x) -> s + x)")
    return done.withColumns({text: F.coalesce(restore(F.array_join("__new", "")), source), "n_replaced": F.coalesce(changed, F.lit(0))}).drop("__pieces", "__key", "__new")


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced, and their number."""
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), session_key(spark))
