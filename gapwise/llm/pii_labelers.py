"""PII type definitions: candidate patterns and the labelers that vote on their matches.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). All patterns run in linear time without recursion,
so they are safe on inputs such as a megabyte of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    exists,
    forall,
    left,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from gapwise.llm.arrays import total

LABELERS = ("form", "checksum", "gazetteer", "context")

# Gazetteers, in lower case.
GIVEN_NAMES = """
    ahmed ali ana andrea anna antonio barbara carlos carmen charles chen daniel david elena
    elizabeth emily emma fatima françois hans isabel ivan james jane jean jennifer john jorge josé
    joseph juan julia jürgen karen laura linda luis maria marie martin mary maría michael michel
    mohammed nicolas olga patricia paul peter pierre priya richard robert sarah sofia sophie stefan
    susan thomas ursula wei william wolfgang yuki
""".split()
FAMILY_NAMES = """
    anderson bernard brown davis doe dubois fernández fischer garcia garcía gonzález johnson jones
    khan kim kumar lee li lópez martínez meyer miller moreau müller nguyen patel rodríguez rossi
    sato schmidt schneider silva singh smith taylor wang weber williams wilson zhang
""".split()
NON_PERSON_WORDS = """
    airport avenue bank church city college commons company corporation county foundation general
    hospital hotel institute international island lake licence license museum national new north
    park public river road san school software south states street the united university
""".split()
STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd street st way".split()
)
MAIL_DOMAINS = """
    aol.com gmail.com gmx.de hotmail.com icloud.com orange.fr outlook.com proton.me web.de yahoo.com
""".split()
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
IBAN_COUNTRIES = (
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se".split()
)
# Issuer prefixes of the major card networks.
CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6[025])"
# IP ranges that do not identify a person: unspecified, private, loopback and link-local.
NON_ROUTABLE_IP_PATTERN = (
    r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\."
)
# Access key prefixes of well-known services.
KEY_PREFIXES = "AKIA|AIza|ghp_|xox[bp]-|sk_live_"

# Context words indicating that the following value is not PII.
_NEGATIVE_CUES = (
    "version|build|order|invoice|isbn|serial|section|sha[0-9]*|md5|hash|commit|checksum"
)
# Allowed between a cue and a candidate: short runs of punctuation and up to two filler words.
_CUE_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{0,5}(?:(?:is|at|on|me|no|number|address)[^\p{L}\p{N}\n]{1,5}){0,2}\z"

Test = Callable[[Column], Column]


def _never(_: Column) -> Column:
    return lit(False)


def _always(_: Column) -> Column:
    return lit(True)


def _matches_regex(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class Labeler:
    """A labeling function built from two predicates; ``objects`` overrides ``supports``."""

    supports: Test = _never
    objects: Test = _never

    @classmethod
    def deciding(cls, predicate: Test) -> Labeler:
        """Create a labeler that never abstains: 1 if ``predicate`` is true, -1 if it is false."""
        return cls(_always, lambda value: ~predicate(value))

    def vote(self, value: Column) -> Column:
        """Return 1 (PII), -1 (not PII) or 0 (abstain)."""
        return when(self.objects(value), -1).when(self.supports(value), 1).otherwise(0)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Attributes:
        pattern: regex whose leftmost, non-overlapping matches are the potential candidates.
        plausible: predicate that a match must satisfy to become a candidate.
        hint: cheap prefilter regex; texts that do not match it cannot match ``pattern``.
        cues: lower-case context words that typically precede this type.
        certain: deterministic rule that marks a value as PII regardless of the labelers' votes.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    form: Labeler = Labeler()
    checksum: Labeler = Labeler()
    gazetteer: Labeler = Labeler()
    plausible: Test = _always
    certain: Test = _never

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the votes on a candidate in ``LABELERS`` order, given the text preceding it."""
        context_labeler = Labeler(
            *(
                _matches_regex(rf"\b(?:{cues}){_CUE_SEPARATOR_PATTERN}")
                for cues in (self.cues, _NEGATIVE_CUES)
            )
        )
        value_votes = (
            labeler.vote(value)
            for labeler in (self.form, self.checksum, self.gazetteer)
        )
        return array(*value_votes, context_labeler.vote(lower(left_context)))


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: size(_extract_digits(value)).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _in_gazetteer(token_pattern: str, gazetteer: list[str]) -> Test:
    """Build a predicate that checks whether any match of ``token_pattern`` is in the gazetteer."""

    def predicate(value: Column) -> Column:
        tokens = regexp_extract_all(lower(value), lit(token_pattern), 0)
        return exists(tokens, lambda token: token.rlike(rf"\A(?:{alternatives})\z"))

    alternatives = "|".join(rf"\Q{entry}\E" for entry in gazetteer)
    return predicate


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_NAME = r"\p{Lu}\p{Ll}++"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="e-?mail|mail|mailto|contact|write to|correo|courriel",
        form=Labeler.deciding(_matches_regex(r"\.[A-Za-z]{2,}+\z")),
        gazetteer=Labeler(
            _in_gazetteer("(?<=@).+", MAIL_DOMAINS),
            _in_gazetteer("^[^@]+", ROLE_MAILBOXES),
        ),
        certain=_always,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=_DIGIT,
        cues="ip|host|client|logged in from",
        checksum=Labeler.deciding(_has_valid_octets),
        gazetteer=Labeler(objects=_matches_regex(NON_ROUTABLE_IP_PATTERN)),
        certain=_has_valid_octets,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=_DIGIT,
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        form=Labeler(
            _matches_regex(r"^\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?\z"),
            _matches_regex(r"^\d{13,14}\z"),
        ),
        checksum=Labeler.deciding(_passes_luhn),
        gazetteer=Labeler(
            _passes_luhn, lambda value: ~value.rlike(CARD_ISSUER_PATTERN)
        ),
        plausible=_has_digit_count(13, 19),
        certain=lambda value: _has_digit_count(16, 19)(value) & _passes_luhn(value),
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=_DIGIT,
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        form=Labeler.deciding(_has_digit_count(8, 15)),
        certain=_has_digit_count(8, 15),
    ),
    PiiType(
        "local_phone",
        r"(?<![0-9.-])(?:\(\d{2,5}\) ?|\d{3,5}[ ./-])\d{3,4}[ .-]?\d{4}(?![ .-]?[0-9])",
        hint=_DIGIT,
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        form=Labeler(
            _matches_regex(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}\z")
        ),
    ),
    PiiType(
        "ssn",
        r"(?<![0-9-])\d{3}([ -]?)\d{2}\1\d{4}(?![0-9-])",
        hint=_DIGIT,
        cues="ssn|social security",
        form=Labeler(_matches_regex("-")),
        checksum=Labeler(objects=_matches_regex(r"^(?:000|666|9|\d{3}\D?00)|0000\z")),
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=_DIGIT,
        cues="iban|account|konto|compte|cuenta",
        checksum=Labeler.deciding(_passes_mod_97),
        gazetteer=Labeler(
            _passes_mod_97, lambda value: ~_in_gazetteer("^..", IBAN_COUNTRIES)(value)
        ),
    ),
    PiiType(
        "birth_date",
        r"(?<![0-9.])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![0-9])",
        hint=_DIGIT,
        cues="born|birth|birthday|dob|geboren am|née? le|nacid[oa] el",
    ),
    PiiType(
        "address",
        rf"(?<![0-9.-])\d{{1,5}}(?: {_NAME}){{2,4}}",
        hint=_DIGIT,
        cues="address|lives|living|resides|ship to",
        gazetteer=Labeler(_in_gazetteer(r"\p{L}+", STREET_TYPES)),
    ),
    PiiType(
        "secret",
        rf"""(?:{KEY_PREFIXES})[\w-]{{12,}}+|(?<=[=:]|[=:][ "']|[=:] ["'])[\w+!#$%*-]{{8,}}+""",
        hint=f"[=:]|{KEY_PREFIXES}",
        cues=r"\w{0,20}(?:password|passwd|pwd|passwort|secret|token|api[_ -]?key)",
        form=Labeler(objects=_matches_regex(r"^\p{L}\p{Ll}*+\z")),
        gazetteer=Labeler(_matches_regex(f"^(?:{KEY_PREFIXES})")),
    ),
    PiiType(
        "person",
        rf"(?!(?:Mrs?|Ms|Dr|Prof|Dear|Herr|Frau|Madame|Monsieur) ){_NAME}(?: {_NAME}){{1,2}}\b",
        hint=rf"{_NAME} \p{{Lu}}",
        cues="mrs?|ms|dr|prof|dear|name|signed|regards|herr|frau|madame|monsieur|señora?",
        gazetteer=Labeler(
            _in_gazetteer(r"\p{L}+", GIVEN_NAMES + FAMILY_NAMES),
            _in_gazetteer(r"\p{L}+", NON_PERSON_WORDS),
        ),
    ),
)
