"""Definitions of each PII kind: its candidate pattern and the rules used by the labelers."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from deskhouse.llm.personal_data import gazetteers


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. All strings except ``name`` are regular expressions.

    Attributes:
        pattern: high-recall pattern that extracts candidates.
        needs: prefilter that a text must match before it is searched.
        is_valid: checksum or strict format check with few false positives.
        usual_form: typical format, which many non-PII values also match.
        is_base: if true, valid matches are PII regardless of the votes and invalid ones are dropped.
        cue: context keywords that precede a value.
        listed: up to two gazetteer patterns that produce a positive vote.
        blocked: blocklist pattern that produces a negative vote.
    """

    name: str
    pattern: str
    cue: str
    needs: str | None = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    usual_form: str | None = None
    is_base: bool = False
    listed: tuple[str, ...] = ()
    blocked: str | None = None


def _regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ]\p{Ll}{1,24}+"
_MAIL_CUE = "e-?mail|mail|contact|write to|reach|courriel|correo"
_PHONE_CUE = "phone|tel|telephone|call|mobile|cell|fax|téléphone|teléfono|telefone?"
_KNOWN_DOMAIN = rf"\W{_regex_alternation(gazetteers.TOP_LEVEL_DOMAINS)}$"

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue=_MAIL_CUE,
        needs="@",
        is_valid=lambda value: lit(True),
        is_base=True,
        listed=(_KNOWN_DOMAIN, rf"^{_regex_alternation(gazetteers.GIVEN_NAMES)}[^a-z]"),
        blocked=f"^{_regex_alternation(gazetteers.ROLE_MAILBOXES)}@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cue="ip|address|host|client|login|adresse|dirección",
        is_valid=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        is_base=True,
        blocked=f"^{_regex_alternation(gazetteers.RESERVED_NETWORKS)}",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cue="card|visa|mastercard|credit|debit|carte|tarjeta|karte|cartão",
        is_valid=_is_card_number,
        is_base=True,
        listed=(f"^{_regex_alternation(gazetteers.CARD_PREFIXES)}",),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue=_PHONE_CUE,
        is_valid=lambda value: length(_extract_digits(value)).between(8, 15),
        is_base=True,
        listed=(rf"^\+{_regex_alternation(gazetteers.DIALLING_CODES)}",),
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}",
        cue=_PHONE_CUE,
        usual_form=r"^(?:\D*+\d){10,11}$",
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})",
        cue="ssn|social security|tax|id|cpf",
        usual_form="^(?!000|666|9..-|...-00|.*-0000)",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cue="iban|account|transfer|konto|compte|cuenta|conta",
        is_valid=_is_iban,
        listed=(f"^{_regex_alternation(gazetteers.IBAN_COUNTRIES)}",),
    ),
    PiiKind(
        "street_address",
        rf"[0-9]{{1,5}} (?:{_CAPITALISED_WORD} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b"
        rf"|[0-9]{{1,4}},? (?:rue|avenue|boulevard)(?: de| du| la)*+(?: {_CAPITALISED_WORD}){{1,3}}"
        rf"|(?:Calle|Avenida|Rua)(?: {_CAPITALISED_WORD}){{1,3}},? [0-9]{{1,5}}"
        rf"|{_CAPITALISED_WORD}(?<=straße|weg) [0-9]{{1,4}}",
        cue="address|lives?|living|ship|deliver|adresse|habite|dirección|vive|wohnt|endereço",
        listed=(rf"{_regex_alternation(gazetteers.STREET_WORDS)}\b",),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        cue=_MAIL_CUE,
        needs=r"[\[(]at[\])]",
        usual_form=r"\W[A-Za-z]{2,24}$",
        listed=(_KNOWN_DOMAIN, rf"^{_regex_alternation(gazetteers.GIVEN_NAMES)}[^a-z]"),
    ),
    PiiKind(
        "name",
        # Match the last two words of a capitalised run to skip prefixes like "Dear" and "Doctor".
        rf"{_CAPITALISED_WORD} {_CAPITALISED_WORD}(?! {_CAPITALISED_WORD})",
        cue="mr|mrs|ms|dr|prof|dear|name|named|signed|regards|herr|frau|madame|monsieur|señora?",
        needs=None,
        listed=(
            f"^{_regex_alternation(gazetteers.GIVEN_NAMES)} ",
            f" {_regex_alternation(gazetteers.FAMILY_NAMES)}$",
        ),
        blocked=f"(?:^| ){_regex_alternation(gazetteers.NAME_STOPWORDS)}(?: |$)",
    ),
)
KIND_NAMES = tuple(kind.name for kind in KINDS)
BASE_KIND_NAMES = tuple(kind.name for kind in KINDS if kind.is_base)
