"""All names, addresses and numbers in these tests are synthetic or are test values published by their issuers."""

from __future__ import annotations

import re
import time

import pytest

from laurelmart.llm import jobs
from laurelmart.llm.entities import FEMALE, GIVEN_NAMES, MALE, find_mentions
from laurelmart.llm.pseudonyms import with_surrogates
from tests.llm.corpora import collect_and_check_passthrough, collect_by_id, documents
from tests.support import create_df, rows

KEY = b"a key for the tests"

IDENTIFIERS = {
    "Write to Jo.Doe+news@mail7.example.com.": "email",
    "иван@пример.рф": "email",
    "+1 (504) 555-2652": "phone",
    "call 504.555.2653, please": "phone",
    "+49 30 1234567": "phone",
    "020 7946 0958": "phone",
    "au 01.99.00.12.34.": "phone",
    "Phone: 504 555 2654": "phone",
    "+33 1 99 00 56 78".replace(" ", "\N{NO-BREAK SPACE}"): "phone",
    "4111 1111 1111 1111": "card",
    "mistyped card number: 4111 1111 1111 1112": "card",
    "card 378282246310005!": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
    "from 192.0.2.17.": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "fe80::1ff:fe23:4567:890a": "ipv6",
}
NON_PII_TEXT = """Version 3.10.2 of 2024-01-15 at 12:30:45, order 4111111111111112, 999.1.1.1, std::add, The Apache License.
    On 01.02.2024 12:30 or 01/02/2024 1230 we call 2024-01-15 a day. ISBN 0-306-40615-2, 1.0123456789,
    and my name is long."""


def pseudonymize_texts(spark, texts, key=KEY) -> list[str]:
    return [
        text
        for _, text in rows(
            with_surrogates(documents(spark, texts), key), "doc_id", "text"
        )
    ]


def shape(text: str) -> str:
    for pattern, placeholder in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[0-9]", "0"),
        ("[а-я]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


def test_surrogates_preserve_identifier_type_and_format_and_depend_on_key(spark):
    *new_texts, non_pii_text = pseudonymize_texts(spark, [*IDENTIFIERS, NON_PII_TEXT])
    assert non_pii_text == NON_PII_TEXT and not set(new_texts) & {
        *IDENTIFIERS,
        *pseudonymize_texts(spark, IDENTIFIERS, b"another"),
    }
    for (old, kind), new in zip(IDENTIFIERS.items(), new_texts):
        assert shape(new) == shape(old) and [
            mention.kind for mention in find_mentions(new)
        ] == [kind]


def test_surrogates_preserve_gender_and_script_and_are_consistent_across_variants(
    spark,
):
    narrative, with_title, russian, unlisted, chinese, variants = pseudonymize_texts(
        spark,
        [
            "Mary Quill met John Quill. Later Quill left, and Mary stayed.",
            "Dr. Quill",
            "Ольга Смирнова Иван Смирнов",
            "Frau Wiebke Nord",
            "王先生",
            "a.b@example.org A.B@EXAMPLE.ORG +1 (504) 555-2652 504-555-2652",
        ],
    )
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later \2 left, and \1 stayed\.", narrative
    ).groups()
    assert female_name in set(GIVEN_NAMES[FEMALE, "LATIN"]) - {
        "Mary"
    } and male_name in set(GIVEN_NAMES[MALE, "LATIN"]) - {"John"}
    assert surname != "Quill" and with_title == f"Dr. {surname}"
    female_name, stem, male_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ова (\w+) \2ов", russian
    ).groups()
    assert (
        female_name in GIVEN_NAMES[FEMALE, "CYRILLIC"]
        and male_name in GIVEN_NAMES[MALE, "CYRILLIC"]
        and stem != "Смирн"
    )
    assert re.fullmatch(
        r"Frau [A-Z][a-z]+a (?!Nord)[A-Z][a-z]{3}", unlisted
    ) and re.fullmatch("(?!王)[一-鿿]先生", chinese)
    assert re.fullmatch(r"(?i)(?!a\.b@)(\S+) \1 \+1 \((\d+)\) (\S+) \2-\3", variants)
    assert variants.split()[1].isupper()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("BE68 5390 0754 7034 BIC GEBA", ["BE68 5390 0754 7034"]),
        (
            "BE68 5390 0754 7034 BE71 0961 2345 6769 EUR",
            ["BE68 5390 0754 7034", "BE71 0961 2345 6769"],
        ),
        ("paid in 2024 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
        (
            "Mr. Ludwig van Quill, or QUILL, LUDWIG, but no quill",
            ["Ludwig", "Quill", "QUILL", "LUDWIG"],
        ),
        ("Señor Juan Orvalo Tebra", ["Juan", "Orvalo", "Tebra"]),
        (
            "Mary\N{NO-BREAK SPACE}Ann Quill Mr. J. Nord",
            ["Mary", "Ann", "Quill", "Nord"],
        ),
        ("My name is Wiebke Nord. Je m’appelle Odile.", ["Wiebke", "Nord", "Odile"]),
        ("Иван Смирнов написал Смирновой", ["Иван", "Смирн", "Смирн"]),
    ],
)
def test_detects_full_entity_spans_regardless_of_adjacent_text(text, expected):
    assert [
        text[mention.start : mention.end] for mention in find_mentions(text)
    ] == expected


@pytest.mark.parametrize(
    "piece",
    ["Dr. ", "Mary ", "A", "A-", "4111 ", "DE89 ", "a.", "a@", "01 ", "tel ", "ab:"],
)
def test_detection_runs_in_linear_time_on_adversarial_input(piece):
    start = time.process_time()
    find_mentions(piece * 30_000)
    assert time.process_time() - start < 5


def test_email_surrogate_matches_owner_name_and_phone_formats_share_surrogate(spark):
    texts = [
        "Mary Quill <mary.quill7@example.org> QUILL",
        "+49 30 1234567, +49 (0)30 1234567, 030/1234567",
    ]
    signature, phone_numbers, introduction = pseudonymize_texts(
        spark, [*texts, "Ich heiße Wiebke von Nord"]
    )
    surname = re.fullmatch(
        r"(?i)(\w{3})\w* (\w+) <\1\w*\.\2[0-9]@\w+\.org> \2", signature
    )[2]
    assert (
        surname != "Quill"
        and signature.endswith(surname.upper())
        and "mary" not in signature.lower()
    )
    assert re.fullmatch(
        r"\+49 (\d\d) (?!1234567)(\d{7}), \+49 \(0\)\1 \2, 0\1/\2", phone_numbers
    )
    assert re.fullmatch(r"Ich heiße (?!Wiebke)\w+ von (?!Nord)\w+", introduction)


def test_surrogates_do_not_collide_with_each_other_or_originals_in_dense_value_space(
    spark, as_if_large
):
    addresses = [".".join(f"{number:04}") for number in range(0, 10_000, 8)]
    new_texts = pseudonymize_texts(
        spark, [f"{address} {addresses[0]} {address}" for address in addresses]
    )
    surrogates, shared, repeated = zip(*map(str.split, new_texts))
    assert (
        surrogates == repeated
        and set(shared) == {surrogates[0]}
        and len(set(surrogates) - set(addresses)) == len(addresses)
    )


def test_sample_changes_only_within_reported_spans(spark, sample_dir, sample_docs):
    result = collect_by_id(jobs.personal_data_surrogates(spark, sample_dir))
    original_pii = set()
    for doc_id, doc in sample_docs.items():
        old = list(doc["text"])
        new = list(result[doc_id]["text"])
        for start, end in re.findall(r":(\d+):(\d+)", result[doc_id]["spans"]):
            old[int(start) : int(end)] = new[int(start) : int(end)]
        assert old == new
        original_pii.update(
            re.findall(
                r"\S+@\S+com|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+", doc["text"]
            )
        )
    corpus = " ".join(row["text"] for row in result.values())
    assert original_pii and not [value for value in original_pii if value in corpus]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs):
    assert not any(
        row["replaced"]
        for row in collect_and_check_passthrough(
            with_surrogates(odd_docs, KEY), odd_docs, "replaced"
        )
    )
    duplicates_df = create_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(None, "Elizabeth Quill", None)] * 2,
    )
    first, second = rows(with_surrogates(duplicates_df, KEY, spans=None))
    assert first == second and first[2] == len(first[1]) and "Quill" not in first[1]
    assert with_surrogates(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        with_surrogates(odd_docs, b"")
