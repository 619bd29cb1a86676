"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans of each kind. Validators then confirm them:
the Luhn checksum for payment cards, mod 97 for bank account numbers (IBAN), value
ranges and digit counts for addresses and phone numbers. A span's score starts
at its kind's own certainty and rises when a word that belongs to the kind
stands nearby. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.columns import text_or_empty
from sparkrec.llm.spans import match_spans

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.25


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _is_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Whether the number is 1 modulo 97 with its first four characters last and letters as 10 to 35."""
    packed = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(packed, 5, 40), F.substring(packed, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        digit = F.when(char.between("0", "9"), rest * 10 + char.cast("int"))
        return digit.otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), add) == 1


# Characters of a bank account number (IBAN) by country, as registered.
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28
LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25
QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
"""


def _iban_forms() -> str:
    """A pattern for each length: the countries, and the characters behind the country, spaced or not."""
    countries: dict[int, list[str]] = {}
    for entry in IBAN_LENGTHS.split():
        countries.setdefault(int(entry[2:]), []).append(entry[:2])
    return "|".join(f"(?:{'|'.join(names)})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in countries.items())


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    certainty: float
    context: str


# Possessive quantifiers and the look-behinds keep the search linear: where a run
# of characters does not match from its start, it does not match from its middle.
# (\G lets a match begin right behind the one before it.)
KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.7,
        r"mail|contact|write to|@",
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", _is_ip, 0.5, r"\bip\b|address|host|server|login"),
    # Shorter runs of digits fail the check anyway, and none of their parts is longer.
    Kind("card", r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9]){11,}+", _is_card, 0.7, r"card|visa|credit|payment|paid"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.5, r"phone|call|mobile|tel\b|fax"),
    # At its country's length, so that no word or number behind it is taken in.
    Kind(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{_iban_forms()})(?![A-Za-z0-9])",
        _is_iban,
        0.7,
        r"iban|account|bank|transfer",
    ),
]


def personal_spans(text: str = "text", kinds: list[Kind] = KINDS) -> Column:
    """array<struct<kind, start, stop, score>> of the confirmed spans of a text.

    Positions count code points; the end is exclusive. Matches of one kind do not
    overlap, those of different kinds may. A match that its validator rejects is
    dropped as a whole. Null and empty texts have no spans.
    """
    whole = text_or_empty(text)

    def scored(kind: Kind) -> Column:
        found = match_spans(whole, kind.pattern)
        if kind.confirm:
            found = F.filter(found, lambda s: kind.confirm(s["value"]))

        def score(span: Column) -> Column:
            before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
            near = F.concat_ws(
                " ",
                F.substring(whole, before + 1, span["start"] - before),
                F.substring(whole, span["stop"] + 1, F.lit(CONTEXT_CHARS)),
            )
            bonus = F.when(F.lower(near).rlike(kind.context), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
            return F.struct(
                F.lit(kind.name).alias("kind"),
                span["start"].alias("start"),
                span["stop"].alias("stop"),
                (F.lit(kind.certainty) + bonus).alias("score"),
            )

        return F.transform(found, score)

    return F.concat(*[scored(kind) for kind in kinds])


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", kinds: list[Kind] = KINDS
) -> DataFrame:
    """(key, spans) for every document, those without personal data included."""
    return docs.select(F.col(key), personal_spans(text, kinds).alias("spans"))
