"""Detect personal data (PII) in a text, with each mention's span and a canonical value shared by its variants."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"

# Common given names, by gender and script.
GIVEN_NAMES = {
    (
        FEMALE,
        "LATIN",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel
        Jane Jennifer Julia Laura Linda Lucía Maria Marie María Mary Monika Olivia Priya Sarah Sophie Susan""".split(),
    (
        MALE,
        "LATIN",
    ): """Ahmed Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John José Joseph
        Juan Klaus Luis Michael Miguel Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        FEMALE,
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        MALE,
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (FEMALE, "GREEK"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        MALE,
        "GREEK",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra Doña Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(),
    GIVEN: "Dr Prof".split(),
}

# Self-introduction phrases, and context keywords that precede a phone or card number.
INTRODUCTIONS = "my name is|mein Name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|меня зовут"
PHONE_CUES = "tel|telephone|phone|mobile|fax|call|telefon|handy|tél|téléphone|teléfono|móvil|тел|телефон"
CARD_CUES = "card|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta"

# Family name particles, which are excluded from the mention.
PARTICLES = "van der|van den|van|von|de la|del|de|du|da|di|bin"

# Gender and case suffixes of Slavic and Greek family names. The mention covers only the stem.
GENDERED_ENDING = re.compile(
    r"(?<=..)(?:(?:ов|ев|ин)(?:а|у|е|ым|ой)?|ск(?:ий|ого|ому|им|ом|ая|ой|ую)|ος|ης|ας|ου|η)$",
    re.IGNORECASE,
)

KIND_BY_NAME = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names
}
_KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]++)?"
_UPPERCASE_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Lu}++(?:-\p{Lu}++)?\b"
_FAMILY_NAME = rf"(?:(?:{PARTICLES}) )?(?P<family>{_NAME})"
_AFTER_GIVEN_NAME = rf"(?:\p{{Lu}}\. ){{0,2}}{_FAMILY_NAME}(?: (?!(?:\L<titles>|\L<names>)\b)(?P<family>{_NAME}))?"
_PERSON = regex.compile(
    rf"\b(?P<title>\L<titles>)\.? (?:(?:Dr|Prof)\.? ){{0,3}}(?:(?P<given>{_NAME}) )?{_AFTER_GIVEN_NAME}"
    rf"|\b(?:(?P<given>\L<names>) ){{1,4}}{_AFTER_GIVEN_NAME}"
    rf"|\b(?i:{INTRODUCTIONS}) (?!\L<titles>\b)(?P<given>{_NAME})(?: {_AFTER_GIVEN_NAME})?"
    r"|(?P<family>\p{Han})(?=先生|女士|小姐)",
    titles=list(_KIND_BY_TITLE),
    names=list(KIND_BY_NAME),
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|{_UPPERCASE_NAME})")

# RE2 prefilters that match every text containing such an entity. Non-matching texts skip the slower search.
IDENTIFIER_PREFILTER = (
    r"@|[0-9][0-9 \xa0()./-]{4}|[0-9a-fA-F]:[0-9a-fA-F]*:|[A-Z]{2}[0-9]{2}"
)
NAME_PREFILTER = (
    rf"(?:{'|'.join([*KIND_BY_NAME, *_KIND_BY_TITLE])}|(?i:{INTRODUCTIONS}))\.? (?:(?:{PARTICLES}) )?\p{{Lu}}"
    "|先生|女士|小姐"
).replace(" ", r"[ \xa0]")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTETS = r"[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4})"
_IPV6 = rf"{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}}|[0-9a-fA-F]{{4}}::{_HEXTETS}{{1,5}}"
_CARD_DIGITS = (
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_SUBSCRIBER = r"\(?[0-9](?:[ .()-]{0,2}[0-9]){6,11}"
_AFTER_TRUNK = (
    r"[1-9][0-9]{0,3}\)?[ /.-][0-9]{2,8}(?:([ .-])[0-9]{2,4}(?:\2[0-9]{2,4}){0,2})?"
)
_AFTER_CUE = r"(?i: number| no|nummer)?[ .:#]{1,3}"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}\b|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}\b"

# Group 1 of each pattern captures the entity. If matches overlap, the earlier pattern takes precedence.
# Phone numbers exclude the country code or trunk prefix 0, so both formats map to the same entity.
# Capturing in a lookahead lets a candidate match even if it overlaps one that failed validation.
_IDENTIFIER_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[^\W_][\w-]*+\.)+[^\W\d_]{2,})",
        ),
        (
            "iban",
            r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)",
        ),
        ("card", rf"(?<![\w+])(?<![0-9]\.)(?=(?=[3-6])({_CARD_DIGITS})\b)"),
        ("card", rf"(?<![\w+])(?<![0-9]\.)({_CARD_DIGITS})\b"),
        ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        ("ipv4", rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])"),
        ("ipv6", rf"(?<![\w:])({_IPV6})(?![\w:])"),
        (
            "phone",
            r"(?<!\w)(\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\2[0-9]{4})(?!\w|-[0-9])",
        ),
        (
            "phone",
            rf"(?<![\w+])\+(?:[17]|[0-9]{{2,3}}(?=[ .(-])|[0-9]{{2}})[ .-]?(?:\(0\) ?)?({_SUBSCRIBER})\b",
        ),
        (
            "phone",
            rf"0(?<![\w.,/:+-]0)(?=(?:[ )./-]{{0,2}}[0-9]){{9}})({_AFTER_TRUNK})(?![\w:]|[ .,/-][0-9])",
        ),
    ]
]

# Numbers after a context keyword skip strict format and checksum validation: a mistyped number can still identify someone.
_CUE_PATTERNS = [
    ("card", re.compile(rf"\b(?i:{CARD_CUES}){_AFTER_CUE}({_CARD_DIGITS})\b")),
    (
        "phone",
        re.compile(
            rf"\b(?i:{PHONE_CUES}){_AFTER_CUE}(?!{_DATE})(?:\(?0)?({_SUBSCRIBER})\b"
        ),
    ),
]

# Entity kinds whose separators are only formatting and are stripped from the canonical value.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")

MIN_IBAN_LENGTH = 15


class Mention(NamedTuple):
    """An entity mention spanning the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(
    text: str, include_identifiers: bool = True, include_names: bool = True
) -> list[Mention]:
    """Return the non-overlapping mentions in ``text``, sorted by position."""
    text, covered_mask, mentions = (
        text.replace("\N{NO-BREAK SPACE}", " "),
        bytearray(len(text)),
        [],
    )
    for mention in [
        *(_find_identifiers(text) if include_identifiers else ()),
        *(_find_names(text) if include_names else ()),
    ]:
        if covered_mask.find(1, mention.start, mention.end) < 0:
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    def build_mention(kind: str, start: int, raw_value: str) -> Mention:
        value = (
            "".join(filter(str.isalnum, raw_value))
            if kind in GROUPED_KINDS
            else raw_value
        )
        return Mention(start, start + len(raw_value), kind, value.lower())

    for kind, pattern in _IDENTIFIER_PATTERNS:
        for match in pattern.finditer(text):
            candidate = build_mention(
                kind,
                match.start(1),
                _longest_valid_iban(match[1]) if kind == "iban" else match[1],
            )
            if candidate.value and not (
                kind == "card" and luhn_remainder(candidate.value)
            ):
                yield candidate
    for kind, pattern in _CUE_PATTERNS:
        yield from (
            build_mention(kind, match.start(1), match[1])
            for match in pattern.finditer(text)
        )


def _longest_valid_iban(candidate: str) -> str:
    """Return the longest valid IBAN prefix of ``candidate``, which may end in other text such as a currency code."""
    while len(iban := candidate.replace(" ", "")) >= MIN_IBAN_LENGTH:
        if iban_remainder(iban) == 1:
            return candidate
        candidate = candidate.rpartition(" ")[0]
    return ""


def _find_names(text: str) -> Iterator[Mention]:
    """Yield names detected by a title, introduction or known given name, then all occurrences of their parts."""

    def build_mention(start: int, word: str, kind: str) -> Mention:
        stem = GENDERED_ENDING.sub("", word) if kind == FAMILY else word
        return Mention(start, start + len(stem), kind, stem.lower())

    given_name_kinds: dict[str, str] = {}
    family_stems: set[str] = set()
    for person_match in _PERSON.finditer(text):
        default_kind = _KIND_BY_TITLE.get(person_match["title"], GIVEN)
        for start, word in zip(
            person_match.starts("given"), person_match.captures("given")
        ):
            yield build_mention(
                start,
                word,
                given_name_kinds.setdefault(
                    word.lower(), KIND_BY_NAME.get(word, default_kind)
                ),
            )
        for start, word in zip(
            person_match.starts("family"), person_match.captures("family")
        ):
            yield (family_mention := build_mention(start, word, FAMILY))
            family_stems.add(family_mention.value)
    for word in _CAPITALISED.finditer(text) if given_name_kinds or family_stems else ():
        candidate = build_mention(
            word.start(), word[0], given_name_kinds.get(word[0].lower(), FAMILY)
        )
        if candidate.kind != FAMILY or candidate.value in family_stems:
            yield candidate
