"""Test that pseudonymization is format-preserving, consistent across formats and reversible."""

import re
from datetime import date
from ipaddress import IPv4Address

import pytest

from stampbook.llm.feistel import FeistelCipher
from stampbook.llm.pseudonyms import pseudonymize, reidentify
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

# The key and all values below are synthetic test data or published examples that belong to nobody.
KEY = b"a made-up key for these tests"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("account_number", "4111111111111112"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("ipv6", "2001:0db8:0000:0000:0000:8a2e:0370:7334"),
    ("date", "1984-02-29"),
    ("date_month_first", "02/29/1984"),
    ("date_day_first", "29.02.1984"),
    ("email", "zoë.42@mail.example.com"),
    ("access_key", "AKIA" + "EXAMPLE0" * 2),
]
NON_PII_TEXT = (
    "Version 2.0, 1.2.3.4.5, 256.1.1.1, 2023-02-29, 000-12-3456, "
    "GB00WEST12345698765432, 4111111111112, token: whatever, face::add, rows[1::2], 2024:10:30"
)


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [
        (doc_id, f"é\nSee {value}, then.")
        for doc_id, (_, value) in enumerate(PII_VALUES)
    ]
    return collect_sorted_rows(
        pseudonymize(documents(spark, rows), KEY), "doc_id", "text", "findings"
    )


@pytest.fixture(scope="module")
def pseudonyms(rewritten) -> dict[str, str]:
    return {
        value: text[6:-7]
        for (_, value), (_, text, _) in zip(PII_VALUES, rewritten, strict=True)
    }


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_feistel_cipher_is_reversible_permutation_without_fixed_points(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(plaintext, size, "test") for plaintext in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert size == 1 or all(
        ciphertext != plaintext for plaintext, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, backwards=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_keys_and_tweaks_give_different_permutations():
    assert (
        len(
            {
                FeistelCipher(key).permute(7, 10**12, tweak)
                for key in (KEY, KEY + b"!")
                for tweak in "ab"
            }
        )
        == 4
    )
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCipher(b"short")


def test_detects_and_replaces_pii_preserving_format(rewritten):
    for (kind, value), (_, text, findings) in zip(PII_VALUES, rewritten, strict=True):
        assert findings == [{"kind": kind, "start": 6, "end": 6 + len(value)}]
        assert value not in text and re.sub(r"\w", "x", text) == re.sub(
            r"\w", "x", f"é\nSee {value}, then."
        )


def test_pseudonyms_are_valid(pseudonyms):
    card_digits = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(card_digits[1::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_adjacent_tokens_do_not_affect_detection_or_pseudonyms(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    templates = [
        "{card}",
        "{iban}",
        "paid in 2024 {card}",
        "{iban} 12 times",
        "{iban} ONLY",
        "{iban} {iban}",
    ]
    rows = [
        (doc_id, template.format(card=card, iban=iban))
        for doc_id, template in enumerate(templates)
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            pseudonymize(documents(spark, rows), KEY), "doc_id", "text"
        )
    ]
    assert texts[0] != card and texts[1] != iban
    assert texts == [
        template.format(card=texts[0], iban=texts[1]) for template in templates
    ]


def test_texts_without_pii_are_unchanged(spark):
    docs = documents(spark, [*make_edge_case_rows(), (99, NON_PII_TEXT)])
    actual = pseudonymize(docs, KEY)
    assert collect_sorted_rows(
        actual.filter("size(findings) = 0").drop("findings")
    ) == collect_sorted_rows(docs)


def test_reidentify_restores_original_text(spark):
    text = (
        " and ".join(value for _, value in PII_VALUES)
        + ' password=0a1b2c3d4e token = "Made-up-0123"'
    )
    docs = documents(spark, [(1, text), (2, None), (None, "")])
    pseudonymized = pseudonymize(docs, KEY)
    assert collect_sorted_rows(pseudonymized.selectExpr("size(findings)")) == [
        (0,),
        (0,),
        (len(PII_VALUES) + 2,),
    ]
    assert collect_sorted_rows(
        reidentify(pseudonymized, KEY).drop("findings")
    ) == collect_sorted_rows(docs)


def test_empty_input(spark):
    assert pseudonymize(documents(spark, []), KEY, kinds=["card"]).collect() == []
