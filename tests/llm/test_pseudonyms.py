"""All numbers, addresses and secrets in this module are synthetic test data."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_test_df, edge_case_documents, generate_text
from tests.support import assert_rows, get_executed_plan
from tierhouse.errors import ConfigError
from tierhouse.llm.feistel import FeistelCipher
from tierhouse.llm.personal_formats import date_format
from tierhouse.llm.pseudonyms import detect_pii_types, pseudonymize, restore

SECRET = "only for this test"
DATE_FORMATS = {
    "1984-02-29": "%Y-%m-%d",
    "29.02.1984": "%d.%m.%Y",
    "02/29/1984": "%m/%d/%Y",
    "29 February 1984": "%d %B %Y",
    "February 29, 1984": "%B %d, %Y",
}
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "email": ["jo.Doe_7+x@mail1.example.com", "JO.DOE_7+X@mail1.example.com"],
    "date": list(DATE_FORMATS),
}
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "000-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "Version 2.0.",
        "ab4111111111111111",
        "102-555-0143",
        "a@b",
        "+1234",
    ),
]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * (1 + pos % 2), 10))
            for pos, d in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )


def shape(value: str) -> str:
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.fixture(scope="module")
def pseudonym(frame) -> dict[str, str]:
    values = [
        value for examples in PII_VALUES.values() for value in examples
    ] + NON_PII_VALUES
    df = frame(
        [(value, f"See ({value}), é.") for value in values], "value string, text string"
    )
    return {
        value: re.fullmatch(r"See \((.*)\), é\.", text)[1]
        for value, text in pseudonymize(df, SECRET).collect()
    }


def test_feistel_cipher_permutes_domain_by_key_and_tweak(spark):
    symbols = F.expr("array(id % 3, id div 3 % 10, 0, id div 30)")
    radices = F.lit([3, 10, 1, 7])
    encrypted = FeistelCipher(SECRET).permute(symbols, radices, F.lit("a"))
    decrypted = FeistelCipher(SECRET, inverse=True).permute(
        encrypted, radices, F.lit("a")
    )
    variants = [
        FeistelCipher(secret).permute(symbols, radices, F.lit(tweak))
        for secret, tweak in ((SECRET, "b"), ("x", "a"))
    ]
    plaintexts, restored, *permuted = zip(
        *spark.range(210).select(symbols, decrypted, encrypted, *variants).collect()
    )
    assert restored == plaintexts and all(
        sorted(values) == sorted(plaintexts) for values in permuted
    )
    assert all(
        sum(a == b for a, b in zip(permuted[0], values)) < 8
        for values in (plaintexts, *permuted[1:])
    )


def test_pseudonym_is_different_valid_value_with_same_format(pseudonym):
    validators = {
        "card": passes_luhn,
        "iban": passes_mod_97,
        "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match,
        "phone": re.compile(r"\+44|(\+1 ?\(?)?[2-9]").match,
        "ip": ipaddress.ip_address,
        "email": lambda address: address.endswith("@mail1.example.com"),
    }
    for pii_type, is_valid in validators.items():
        for value in PII_VALUES[pii_type]:
            assert (
                pseudonym[value] != value
                and shape(pseudonym[value]) == shape(value)
                and is_valid(pseudonym[value])
            )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        len({extract_digits(pseudonym[card]) for card in PII_VALUES["card"][:2]}) == 1
    )
    assert (
        len(
            {
                extract_digits(pseudonym[phone])[-10:]
                for phone in PII_VALUES["phone"][:3]
            }
        )
        == 1
    )
    assert len({pseudonym[address].lower() for address in PII_VALUES["email"]}) == 1
    (parsed_date,) = {
        datetime.strptime(pseudonym[value], fmt) for value, fmt in DATE_FORMATS.items()
    }
    assert parsed_date != datetime(1984, 2, 29)


def test_invalid_values_are_unchanged(pseudonym):
    assert [pseudonym[value] for value in NON_PII_VALUES] == NON_PII_VALUES


def test_detects_iban_followed_by_uppercase_letters_or_digits(frame):
    cases = [
        ("BE68 5390 0754 7034", " BIC"),
        ("AT611904300234573201", " 250 EUR"),
        ("ES91 2100 0418 4502 0005 1332", " 2024"),
        ("NO93 8601 1117 947", ""),
    ]
    df = frame(
        [(iban, suffix, iban + suffix) for iban, suffix in cases],
        "iban string, after string, text string",
    )
    for iban, suffix, text in pseudonymize(df, SECRET).collect():
        new_iban = text[: len(iban)]
        remainder = text[len(iban) :]
        assert new_iban != iban and passes_mod_97(new_iban) and remainder == suffix


def test_date_pseudonymization_is_bijective(frame):
    dates = [
        f"{date(1900, 1, 1) + timedelta(offset):%d/%m/%Y}" for offset in range(73_049)
    ]
    pseudonymized_df = pseudonymize(
        frame(zip(dates), "text string").repartition(8),
        SECRET,
        [date_format("dd/MM/yyyy")],
    )
    assert dates[-1] == "31/12/2099" and sorted(
        pseudonymized_df.toArrow()["text"].to_pylist()
    ) == sorted(dates)


def test_replaces_only_pii_and_round_trips_edge_case_documents(spark):
    rng = random.Random(4)
    injected_pii = [
        (pii_type, value)
        for pii_type, examples in PII_VALUES.items()
        for value in examples
    ] + [("date", "2020-01-31T10:00:00")]
    text = generate_text(rng, 5000) + "".join(
        rng.choice([" ", "\n", ", and "]) + value for _, value in injected_pii
    )
    docs_df = create_test_df(spark, [(1, text), *edge_case_documents()]).repartition(3)
    pseudonymized_df = pseudonymize(docs_df, SECRET)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(pseudonymized_df)
    )
    assert_rows(
        pseudonymized_df.where("NOT doc_id <=> 1"),
        docs_df.where("NOT doc_id <=> 1").collect(),
    )
    assert_rows(restore(pseudonymized_df, SECRET), docs_df.collect())

    new_text, pii_types = (
        pseudonymized_df.where("doc_id = 1")
        .select("text", detect_pii_types(F.col("text")))
        .first()
    )
    assert pii_types == [pii_type for pii_type, _ in injected_pii]
    assert not any(value in new_text for _, value in injected_pii)


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymize(create_test_df(spark, []), SECRET).collect() == []
    with pytest.raises(ConfigError):
        pseudonymize(create_test_df(spark, []), "")
