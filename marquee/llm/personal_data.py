"""Personal data in texts: an automaton finds anchors, and small parsers grow them into spans.

One Aho-Corasick pass over a text stops only at at-signs, plus signs, digits, address schemes and words
that announce an account.  From there a parser for each kind finds the span's ends and checks it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds found wherever they stand, in the order in which equal starts are listed.
BASE = ("email", "ip", "card", "phone")
#: Kinds that need the boundaries or cues around them: a card or phone number run together with other
#: digits, a login inside an address, a bank account behind a word that announces it.
FURTHER = ("account", "number", "login", "iban")
RANK = {kind: rank for rank, kind in enumerate(BASE + FURTHER)}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ONE_CARD = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_ONE_PHONE = re.compile(r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
#: Words that announce a bank account, and what may stand between them and its number.
ACCOUNT_WORDS = ("iban", "account", "acct", "a/c", "konto", "compte", "cuenta", "conto", "conta", "rekening")
_NUMBER_WORD = re.compile(r"(?:nummer|\s?(?:number|num|no|nr|n°)\b)?[\s:=#.]{0,4}", re.I)
_COUNTRY = re.compile(r"[A-Z]{2}(?=[0-9]{2})")
#: Characters of an international account number, by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


@functools.lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, "digit")
    for word, kind in {"@": "at", "+": "plus", "://": "scheme"}.items():
        anchors.add_word(word, kind)
    for word in ACCOUNT_WORDS:
        for form in (word, word.capitalize(), word.upper()):
            anchors.add_word(form, "iban")
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(d) for d in digits[::-2]) % 10 == -sum(int(doubled[int(d)]) for d in digits[-2::-2]) % 10


def _iban(text: str, start: int) -> int | None:
    """Where an account number from ``start`` ends, if its check digits are right; other countries' may have any length."""
    country = _COUNTRY.match(text, start)
    if not country:
        return None
    size = IBAN_SIZES.get(country[0])
    for length in [size] if size else range(34, 14, -1):
        match = re.compile(rf"[A-Z0-9](?:\x20?[A-Z0-9]){{{length - 1}}}(?![A-Za-z0-9])").match(text, start)
        if match:
            code = match[0].replace(" ", "")
            if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return match.end()
    return None


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def find(text: str) -> list[tuple[int, int, int, str]]:
    """All spans of a text, in order: (start, rank of the kind, end, kind), in characters, the end exclusive."""
    found: list[tuple[int, int, int, str]] = []
    free = dict.fromkeys((*BASE, "login", "iban"), 0)  # where the next match of each kind may start

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, RANK[kind], end, kind))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                if match := _IP.match(text, last):
                    free["ip"] = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                        add("ip", last, match.end())
                else:
                    free["ip"] = _DIGITS.match(text, last).end()
            if last >= free["card"] and (match := _CARD.match(text, last)):
                free["card"] = match.end()
                digits = _digits(match[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    add("card", last, match.end())
                elif len(digits) > 14:
                    for part in _ONE_CARD.finditer(text, last, match.end()):
                        if luhn(_digits(part[0])):
                            add("account", part.start(), part.end())
        elif anchor == "plus":
            if last >= free["phone"] and (match := _PHONE.match(text, last)):
                free["phone"] = match.end()
                if 10 <= len(_digits(match[0])) <= 15:
                    add("phone", last, match.end())
                elif (part := _ONE_PHONE.match(text, last)) and 10 <= len(_digits(part[0])) <= 15:
                    add("number", last, part.end())
        elif anchor == "at":
            start = last
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                add("email", start, match.end())
                free["email"] = match.end()
        elif anchor == "scheme":
            if last >= free["login"] and (match := _LOGIN.match(text, last + 1)):
                add("login", match.start(), match.end())
                free["login"] = match.end()
        elif last >= free["iban"]:
            start = _NUMBER_WORD.match(text, last + 1).end()
            if end := _iban(text, start):
                add("iban", start, end)
                free["iban"] = end
    return sorted(found)


def personal_data(text: Column) -> Column:
    """Array of spans (start, rank, end, kind) in each whole text, in order; null and empty texts have none."""
    fields = [("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]
    kind = pa.list_(pa.struct(fields))

    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("start", "rank", "end", "kind"), s)) for s in find(t.as_py() or "")] for t in batch], kind)

    spans.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(spans, "array<struct<start:bigint,rank:int,end:bigint,kind:string>>")(text)
