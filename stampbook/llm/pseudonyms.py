"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is detected by regex, validated (check digits, calendar dates, numeric ranges), and mapped to a valid value
of the same format by a permutation under a secret key. The pseudonym has the same length and separators and passes
the same checks. The mapping is deterministic across documents and runs, needs no lookup table or shuffle, and can be
reversed with the key. Names and postal addresses have no fixed format and are not detected.
"""

import re
import unicodedata
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from ipaddress import IPv6Address
from string import ascii_uppercase, digits, hexdigits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.feistel import FeistelCipher
from stampbook.llm.tasks import map_column, to_struct_array

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_OCTETS = {
    size: [str(octet) for octet in range(256) if len(str(octet)) == size]
    for size in (1, 2, 3)
}
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
)
# Every supported format contains one of these, so lines without a match can be skipped.
_PREFILTER_PATTERN = r"[0-9@=:]|AKIA|ASIA|gh[opsu]_"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII type, defined by a regex ``pattern``, a validator, and a format-preserving permutation."""

    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    permute: Callable[[FeistelCipher, str], str]

    def spans(self, line: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid value in ``line``.

        A match on space-separated groups can include adjacent text, such as a year before a card number. Invalid
        matches are therefore retried without their trailing groups, and values that start inside them are still found.
        """
        position = 0
        while match := self.pattern.search(line, position):
            position = match.start("value") + 1
            while match and not self.is_valid(match["value"]):
                last_space = line.rfind(" ", *match.span("value"))
                match = (
                    self.pattern.match(line, match.start(), last_space)
                    if last_space > 0
                    else None
                )
            if match:
                yield match.span("value")
                position = match.end()

    def pseudonym(self, cipher: FeistelCipher, value: str) -> str:
        """Permute ``value`` repeatedly until the result is valid (cycle walking)."""
        while not self.is_valid(value := self.permute(cipher, value)):
            pass
        return value


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms. ``kinds`` selects which ``FORMATS`` to detect (default: all).

    Adds a ``findings`` column, replacing any existing one, with each match's ``kind`` and zero-based ``start`` and
    ``end`` character offsets. Null text stays null; null and empty texts have no findings. Rows are processed
    independently, so duplicate rows and nulls in other columns pass through. Overlapping matches are resolved by
    earliest start, then by order in ``FORMATS``.
    """
    rewritten = docs.withColumn("findings", _rewrite_column(F.col("text"), key, kinds))
    text = F.when(F.col("text").isNotNull(), F.col("findings.text"))
    return rewritten.withColumns({"text": text, "findings": F.col("findings.findings")})


def pseudonymize_column(
    text: Column, key: bytes, kinds: Collection[str] | None = None
) -> Column:
    """Apply the same replacements as ``pseudonymize`` to an arbitrary string column."""
    return F.when(text.isNotNull(), _rewrite_column(text, key, kinds).text)


def reidentify(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` by restoring the original values in ``text`` at the offsets in ``findings``."""
    cipher = FeistelCipher(key, backwards=True)

    def restore_texts(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                _replace_findings(cipher, row["text"], row["findings"] or [])
                for row in rows.to_pylist()
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", map_column(restore_texts, F.struct("text", "findings"), "string")
    )


def _rewrite_column(text: Column, key: bytes, kinds: Collection[str] | None) -> Column:
    if unknown := set(kinds or ()) - set(FORMATS):
        raise ValueError(f"unknown kinds: {', '.join(sorted(unknown))}")
    rewrite_batch = partial(
        _rewrite_texts,
        FeistelCipher(key),
        [kind for kind in FORMATS if kinds is None or kind in kinds],
    )
    return map_column(
        rewrite_batch,
        text,
        "text string, findings array<struct<kind: string, start: int, end: int>>",
    )


def _rewrite_texts(
    cipher: FeistelCipher, kinds: Sequence[str], texts: pa.Array
) -> pa.Array:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    text_indices = pc.list_parent_indices(split_texts).to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy() + 1
    line_offsets = np.cumsum(line_lengths) - line_lengths
    line_offsets -= line_offsets[split_texts.offsets.to_numpy()[text_indices]]
    findings = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.match_substring_regex(lines, _PREFILTER_PATTERN)):
        findings[text_indices[i]] += _find_pii(
            lines[i].as_py(), kinds, int(line_offsets[i])
        )
    rewritten = [
        _replace_findings(cipher, text, text_findings)
        for text, text_findings in zip(texts.to_pylist(), findings, strict=True)
    ]
    return to_struct_array(
        text=rewritten, findings=pa.array(findings, _FINDINGS_ARROW_TYPE)
    )


def _find_pii(line: str, kinds: Sequence[str], line_offset: int) -> Iterator[dict]:
    matches = [
        (start, end, kind) for kind in kinds for start, end in FORMATS[kind].spans(line)
    ]
    last_end = 0
    for start, end, kind in sorted(matches, key=lambda value: value[0]):
        if start >= last_end:
            last_end = end
            yield {"kind": kind, "start": line_offset + start, "end": line_offset + end}


def _replace_findings(
    cipher: FeistelCipher, text: str | None, findings: Sequence[dict]
) -> str | None:
    parts, last_end = [], 0
    for finding in findings:
        value = text[finding["start"] : finding["end"]]
        parts += [
            text[last_end : finding["start"]],
            FORMATS[finding["kind"]].pseudonym(cipher, value),
        ]
        last_end = finding["end"]
    return "".join([*parts, text[last_end:]]) if findings else text


def _extract_digits(value: str) -> str:
    return "".join(character for character in value if character in digits)


def _replace_digits(value: str, new_digits: Sequence[str]) -> str:
    replacements = iter(new_digits)
    return "".join(
        next(replacements) if character in digits else character for character in value
    )


def _permute_digits(
    cipher: FeistelCipher, value: str, tweak: str, kept: int = 0
) -> str:
    """Permute all but the first ``kept`` digits as a single number, so separators do not affect the pseudonym."""
    number = _extract_digits(value)
    return _replace_digits(
        value,
        [
            *number[:kept],
            *cipher.permute_symbols(
                number[kept:], [digits] * len(number[kept:]), tweak
            ),
        ],
    )


@cache
def _alphabet(character: str) -> str:
    """Return the characters with the same Unicode category and 128-code-point block as ``character``.

    For a non-alphanumeric character, return only the character itself.
    """
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    same_category = (
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(character)
    )
    return "".join(same_category) if character.isalnum() else character


def _permute_characters(
    cipher: FeistelCipher, value: str, tweak: str, kept: int = 0
) -> str:
    return value[:kept] + "".join(
        cipher.permute_symbols(value[kept:], list(map(_alphabet, value[kept:])), tweak)
    )


def _luhn_sum(number: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(number))
    )


def _is_card(value: str) -> bool:
    return (
        13 <= len(_extract_digits(value)) <= 19
        and _luhn_sum(_extract_digits(value)) % 10 == 0
    )


def _permute_card(cipher: FeistelCipher, value: str) -> str:
    """Permute a card number, keeping the first (network) digit and setting the last to preserve the Luhn checksum."""
    number = _extract_digits(value)
    payload = _permute_digits(cipher, number[:-1], "card", kept=1)
    return _replace_digits(
        value, f"{payload}{(_luhn_sum(number) - _luhn_sum(payload + '0')) % 10}"
    )


def _iban_remainder(value: str) -> int:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in value[4:] + value[:4]
                if character != " "
            )
        )
        % 97
    )


def _permute_iban(cipher: FeistelCipher, value: str) -> str:
    account = _permute_characters(cipher, value[4:], f"iban {value[:2]}")
    return f"{value[:2]}{98 - _iban_remainder(f'{value[:2]}00{account}'):02d}{account}"


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_phone(cipher: FeistelCipher, value: str) -> str:
    """Permute a phone number, keeping any country code so the number maps consistently with or without it."""
    prefix_length = (
        _CALLING_CODE.match(_extract_digits(value)).end()
        if value.startswith("+")
        else 0
    )
    return _permute_digits(cipher, value, "phone", prefix_length)


def _permute_ipv4(cipher: FeistelCipher, value: str) -> str:
    octets = value.split(".")
    return ".".join(
        cipher.permute_symbols(
            octets, [_OCTETS[len(octet)] for octet in octets], "ipv4"
        )
    )


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, requiring a digit to exclude scoped identifiers in code such as ``face::add``."""
    try:
        IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value))


def _permute_ipv6(cipher: FeistelCipher, value: str) -> str:
    alphabets = [
        character if character == ":" else hexdigits[:16] for character in value
    ]
    return "".join(cipher.permute_symbols(value, alphabets, "ipv6"))


def _date_format(pattern: str, strftime_format: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 with fields ordered as in ``strftime_format``.

    A given date maps to the same pseudonymous date in every format.
    """

    def parse_ordinal(value: str) -> int:
        fields = dict(
            zip(strftime_format[1::2], map(int, re.split("[-./]", value)), strict=True)
        )
        try:
            return date(fields["Y"], fields["m"], fields["d"]).toordinal()
        except ValueError:
            return 0

    def permute_date(cipher: FeistelCipher, value: str) -> str:
        ordinal = _FIRST_DAY + cipher.permute(
            parse_ordinal(value) - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        return _replace_digits(
            value, date.fromordinal(ordinal).strftime(strftime_format)
        )

    bounded_pattern = re.compile(
        rf"(?<![\w/])(?<![0-9][-.])(?P<value>{pattern})(?![-./]?[0-9])"
    )
    return PiiFormat(
        bounded_pattern,
        lambda value: _FIRST_DAY <= parse_ordinal(value) <= _LAST_DAY,
        permute_date,
    )


def _permute_email(cipher: FeistelCipher, value: str) -> str:
    """Permute the mailbox and domain separately so shared domains stay shared. The top-level domain is preserved."""
    mailbox, _, domain = value.rpartition("@")
    name, _, tld = domain.rpartition(".")
    return f"{_permute_characters(cipher, mailbox, 'mailbox')}@{_permute_characters(cipher, name, 'domain')}.{tld}"


def _hex_alphabet(value: str) -> str | None:
    """Return the matching hex alphabet if ``value`` is single-case hex with at least one letter, else ``None``."""
    alphabets = (hexdigits[:16], digits + ascii_uppercase[:6])
    return next(
        (
            alphabet
            for alphabet in alphabets
            if set(value) <= set(alphabet) and not value.isdigit()
        ),
        None,
    )


def _permute_secret(cipher: FeistelCipher, value: str) -> str:
    """Permute a secret so that the result is hexadecimal if and only if the input is."""
    hex_alphabet = _hex_alphabet(value)
    alphabets = [hex_alphabet or _alphabet(character) for character in value]
    while (
        _hex_alphabet(
            value := "".join(cipher.permute_symbols(value, alphabets, "secret"))
        )
        != hex_alphabet
    ):
        pass
    return value


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or number."""
    return re.compile(rf"(?<!\w)(?<![0-9][-.])(?P<value>{pattern})(?!\w|[-.][0-9])")


FORMATS = {
    "email": PiiFormat(
        re.compile(
            r"(?<![\w.%+-])[.%+-]*+(?P<value>\w[\w.%+-]{0,127}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})(?!\w)"
        ),
        lambda value: True,
        _permute_email,
    ),
    "access_key": PiiFormat(
        _compile_with_boundaries(r"A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}"),
        lambda value: True,
        partial(_permute_characters, tweak="access key", kept=4),
    ),
    "secret": PiiFormat(
        re.compile(
            r"""(?ai:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?(?P<value>[\w+/-]{8,1024})"""
        ),
        lambda value: bool(_extract_digits(value)),
        _permute_secret,
    ),
    "iban": PiiFormat(
        _compile_with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        lambda value: "02" <= value[2:4] <= "98" and _iban_remainder(value) == 1,
        _permute_iban,
    ),
    "card": PiiFormat(
        _compile_with_boundaries(
            r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        ),
        _is_card,
        _permute_card,
    ),
    # 16-digit values that are not valid cards, such as typos or membership numbers. They remain invalid as cards.
    "account_number": PiiFormat(
        _compile_with_boundaries(r"[0-9]{16}"), lambda value: True, _permute_card
    ),
    "ssn": PiiFormat(
        _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
        partial(_permute_digits, tweak="ssn"),
    ),
    "phone": PiiFormat(
        _compile_with_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
            r"|\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,12}"
        ),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        _permute_phone,
    ),
    "ipv4": PiiFormat(
        _compile_with_boundaries(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"),
        lambda value: all(octet in _OCTETS[len(octet)] for octet in value.split(".")),
        _permute_ipv4,
    ),
    # Match lowercase only, the canonical form in RFC 5952.
    "ipv6": PiiFormat(
        _compile_with_boundaries(r"[0-9a-f]{4}:(?:[0-9a-f]{0,4}:){1,6}[0-9a-f]{1,4}"),
        _is_ipv6,
        _permute_ipv6,
    ),
    "date": _date_format(r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}", "%Y%m%d"),
    "date_month_first": _date_format(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m%d%Y"),
    "date_day_first": _date_format(
        r"[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/|-[0-9]{2}-)[0-9]{4}", "%d%m%Y"
    ),
}
"""Supported PII formats, keyed by name."""
