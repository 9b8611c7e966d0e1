"""Keyed surrogate generation that preserves an entity's kind, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import chain, count, repeat
from typing import Any

from laurelmart.llm.entities import (
    FAMILY,
    FEMALE,
    GIVEN_NAMES,
    GROUPED_KINDS,
    KIND_BY_NAME,
    MALE,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions the format's value space is treated as saturated, and each retry may yield a longer value.
STRICT_ATTEMPTS = 6

# Consonants and vowels, by script. Other scripts use letters with code points near the original.
LETTERS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτ", "αειο"),
}

# Typical endings of given names, by gender and script.
ENDINGS = {
    (FEMALE, "LATIN"): "a",
    (MALE, "LATIN"): "o",
    (FEMALE, "CYRILLIC"): "а",
    (MALE, "CYRILLIC"): "ий",
    (FEMALE, "GREEK"): "α",
    (MALE, "GREEK"): "ος",
}

ChoiceFunction = Callable[[Sequence], Any]


def generate_surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """Return the canonical surrogate for this ``attempt``. Without ``key``, it reveals only the format of ``value``.

    Card and account numbers get valid check digits and keep their network or country. Email addresses
    keep their top-level domain. Known given names are permuted within their gender and script. If an
    email's local part is a full name, the first attempt uses that name's surrogate.
    """
    choose = _make_chooser(
        hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256")
    )
    extra_length = max(attempt - STRICT_ATTEMPTS + 1, 0)
    match kind:
        case "email":
            address, tld = value.rsplit(".", 1)
            mailbox, host = _randomise_characters(
                address + tld[0] * extra_length, choose
            ).split("@")
            pseudonym = (
                _pseudonymise_mailbox(address.split("@")[0], key, choose)
                if attempt == 0
                else None
            )
            return f"{pseudonym or mailbox}@{host}.{tld}"
        case "card":
            body = value[0] + _randomise_characters(value[1:-1], choose)
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            body = _randomise_characters(value[4:], choose)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + body):02}{body}"
        case "ipv4":
            octet_ranges = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
            return ".".join(
                str(choose(range(256) if extra_length else octet_ranges[len(octet)]))
                for octet in value.split(".")
            )
        case "ipv6":
            if extra_length:
                return re.sub("[^:]+", lambda _: f"{choose(range(2**16)):x}", value)
            return re.sub(
                "[^:]",
                lambda m: choose(string.digits if m[0].isdigit() else "abcdef"),
                value,
            )
        case "phone":
            return choose(
                "0" if value[0] == "0" else "23456789"
            ) + _randomise_characters(value[1:] + "0" * extra_length, choose)
        case "ssn":
            return _randomise_characters(value + "0" * extra_length, choose)
    gender_and_script = (kind, _get_unicode_script(value[0]))
    known_names = [name.lower() for name in GIVEN_NAMES.get(gender_and_script, ())]
    if attempt == 0 and value in known_names:
        known_names.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        return known_names[known_names.index(value) - 1]
    if gender_and_script in ENDINGS:
        return (
            _randomise_characters(
                value[0] * (max(len(value) - 2, 3) + 2 * extra_length | 1), choose
            )
            + ENDINGS[gender_and_script]
        )
    return _randomise_characters(value + value[0] * extra_length, choose)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalisation of ``mention`` to the canonical ``surrogate``."""
    if kind in GROUPED_KINDS:
        characters = iter(surrogate.upper())
        return "".join(
            next(characters) if original.isalnum() else original for original in mention
        ) + "".join(characters)
    upper_flags = (
        repeat(True)
        if mention.isupper()
        else chain(map(str.isupper, mention), repeat(False))
    )
    return "".join(
        char.upper() if is_upper else char
        for char, is_upper in zip(surrogate, upper_flags)
    )


def _pseudonymise_mailbox(
    mailbox: str, key: bytes, choose: ChoiceFunction
) -> str | None:
    """Replace the words in ``mailbox`` with name surrogates. Return None if it has fewer than two words or no known name."""
    parts = re.split(r"([^\W\d_]{2,})", mailbox)
    kinds = [KIND_BY_NAME.get(part.title(), FAMILY) for part in parts]
    if len(parts[1::2]) < 2 or set(kinds) == {FAMILY}:
        return None
    pseudonym = "".join(
        (
            generate_surrogate(kind, part, 0, key)
            if index % 2
            else _randomise_characters(part, choose)
        )
        for index, (kind, part) in enumerate(zip(kinds, parts))
    )
    return (
        unicodedata.normalize("NFKD", pseudonym).encode("ascii", "ignore").decode()
        if mailbox.isascii()
        else pseudonym
    )


def _make_chooser(seed: bytes) -> ChoiceFunction:
    digests = (
        hashlib.blake2b(counter.to_bytes(8), key=seed, digest_size=8).digest()
        for counter in count()
    )
    return lambda options: options[int.from_bytes(next(digests)) % len(options)]


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "UNKNOWN").split()[0]


def _randomise_characters(text: str, choose: ChoiceFunction) -> str:
    """Replace digits with random digits and letters with a pronounceable sequence in the same script. Keep the rest."""

    def get_candidates(index: int, char: str) -> Sequence[str]:
        if char in string.digits:
            return string.digits
        if not char.isalnum():
            return char
        if _get_unicode_script(char) in LETTERS:
            return LETTERS[_get_unicode_script(char)][index % 2]
        nearby = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
        return [
            other
            for other in nearby
            if (_get_unicode_script(other), other.isalpha())
            == (_get_unicode_script(char), char.isalpha())
        ]

    return "".join(
        choose(get_candidates(index, char)) for index, char in enumerate(text)
    )
