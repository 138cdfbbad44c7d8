"""PII formats: detection patterns, validators and format-preserving pseudonymization for each type."""

import calendar
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import let
from tierhouse.llm.feistel import FeistelCipher

FIRST_DAY = "1900-01-01"
# The product of these radices is the number of days from 1900 through 2099.
DAY_RADICES = (17, 4297)

# European country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU PL",
    29: "UA",
    31: "MT",
}

_NUMBER_END = r"(?![0-9A-Za-z]|[.\-/]\d)"
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": f"(?:{'|'.join(month.name.title() for month in calendar.Month)})",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "d": r"[1-9]\d?",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: ``pattern`` matches candidates, ``valid`` validates them, ``permuted`` maps valid values one-to-one."""

    kind: str
    pattern: str
    permuted: Callable[[Column, FeistelCipher], Column]
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of ``value`` with ``digits``, preserving all non-digit characters."""

    def substitute(new_digits: Column) -> Column:
        old_digits = _extract_digits(value)
        merged = F.concat(
            F.slice(old_digits, 1, F.size(old_digits) - F.size(new_digits)), new_digits
        )
        return F.array_join(
            F.zip_with(
                F.split(value, r"\d"), merged, lambda sep, d: F.concat_ws("", sep, d)
            ),
            "",
        )

    return let(digits, substitute)


def _permute_digits(
    value: Column,
    cipher: FeistelCipher,
    kind: str,
    prefix_len: int,
    suffix_len: int = 0,
) -> Column:
    """Return the permuted digits between the prefix and suffix, using ``kind`` and the prefix as the tweak."""
    digits = _extract_digits(value)
    count = F.size(digits) - prefix_len - suffix_len
    tweak = F.concat_ws(
        "", F.lit(kind), F.slice(digits, 1, prefix_len).cast("array<string>")
    )
    return cipher.permute(
        F.slice(digits, prefix_len + 1, count), F.array_repeat(F.lit(10), count), tweak
    )


def _permute_within_ranges(
    numbers: Column,
    minimums: Column,
    radices: Column,
    cipher: FeistelCipher,
    tweak: Column,
) -> Column:
    """Permute ``numbers`` jointly, keeping each within its range ``[minimum, minimum + radix)``."""
    symbols = F.zip_with(numbers, minimums, lambda number, minimum: number - minimum)
    return F.zip_with(
        cipher.permute(symbols, radices, tweak),
        minimums,
        lambda symbol, minimum: symbol + minimum,
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.aggregate(
        F.transform(F.reverse(digits), weight_digit),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    body = F.concat(_permute_digits(value, cipher, "card", 1, 1), F.expr("array(0L)"))
    with_zero_check = _replace_last_digits(value, body)
    return let(
        with_zero_check,
        lambda card: _replace_last_digits(
            card, F.array(F.pmod(-_luhn_sum(_extract_digits(card)), F.lit(10)))
        ),
    )


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Country-specific lengths are tried first; otherwise a following uppercase word could be included in
    the match and invalidate the checksum.
    """
    by_length = [
        rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in IBAN_COUNTRIES.items()
    ]
    fallback = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join([*by_length, fallback])}){_NUMBER_END}"


def _iban_remainder(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    characters = F.regexp_extract_all(rotated, F.lit(r"\w"), 0)
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & F.substring(value, 3, 2).between("02", "98")


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account digits, preserving the country code and letters and recomputing both check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country,
            98 - _iban_remainder(F.concat(country, F.lit("00"), bban)),
            bban,
        )

    return let(
        _replace_last_digits(account, _permute_digits(account, cipher, "iban", 0)),
        build_iban,
    )


def _pseudonymize_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the ten digits after the country code, keeping the first in the range 2-9."""
    minimums = F.lit([2] + [0] * 9)
    radices = F.lit([8] + [10] * 9)
    national_digits = F.slice(_extract_digits(value), -10, 10)
    return _replace_last_digits(
        value,
        _permute_within_ranges(
            national_digits, minimums, radices, cipher, F.lit("phone")
        ),
    )


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    return _replace_last_digits(value, _permute_digits(value, cipher, "phone", 2))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN, keeping the area in 001-899 (excluding 666) and the group and serial nonzero."""

    def format_ssn(fields: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            fields[0] + (fields[0] >= 666).cast("int"),
            fields[1],
            fields[2],
        )

    parts = F.split(value, "-").cast("array<int>")
    numbers = F.array(parts[0] - (parts[0] > 666).cast("int"), parts[1], parts[2])
    return let(
        _permute_within_ranges(
            numbers, F.lit([1, 1, 1]), F.lit([898, 99, 9999]), cipher, F.lit("ssn")
        ),
        format_ssn,
    )


def _parse_octets(value: Column) -> Column:
    return F.split(value, r"\.").cast("array<int>")


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _parse_octets(value)
    minimums = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    return F.array_join(
        _permute_within_ranges(octets, minimums, radices, cipher, F.lit("ip")).cast(
            "array<string>"
        ),
        ".",
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the letters and digits of the local part, preserving case, punctuation and the domain."""

    def map_char_classes(
        codes: Column,
        class_fn: Callable[[str], int],
        default_fn: Callable[[Column], Column],
    ) -> Column:
        def map_code(code: Column) -> Column:
            classes = string.ascii_lowercase, string.ascii_uppercase, string.digits
            return F.coalesce(
                *(
                    F.when(code.between(ord(c[0]), ord(c[-1])), class_fn(c))
                    for c in classes
                ),
                default_fn(code),
            )

        return F.transform(codes, map_code)

    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    codes = F.transform(F.split(local_part, ""), lambda character: F.ascii(character))
    minimums = map_char_classes(
        codes, lambda alphabet: ord(alphabet[0]), lambda code: code
    )
    radices = map_char_classes(codes, len, lambda _: F.lit(1))
    permuted_codes = _permute_within_ranges(
        codes, minimums, radices, cipher, F.concat(F.lit("@"), F.lower(domain))
    )
    return F.concat(
        F.array_join(F.transform(permuted_codes, lambda code: F.char(code)), ""),
        F.lit("@"),
        domain,
    )


def date_format(layout: str) -> PiiFormat:
    """Build the PII format for valid dates from 1900 through 2099.

    ``layout`` is a Spark datetime pattern using yyyy, MMMM, MM, dd and d. A given date maps to the same
    pseudonymized date in every layout.
    """
    high_radix, low_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return F.date_diff(F.try_to_date(value, layout), F.lit(FIRST_DAY))

    def pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
        symbols = let(
            to_day_offset(value),
            lambda day: F.array(F.floor(day / low_radix), day % low_radix),
        )
        day = let(
            cipher.permute(symbols, F.lit([high_radix, low_radix]), F.lit("date")),
            lambda x: x[0] * low_radix + x[1],
        )
        return F.date_format(F.date_add(F.lit(FIRST_DAY), day.cast("int")), layout)

    fields = "|".join(_DATE_FIELDS)
    pattern = re.sub(
        f"{fields}|.",
        lambda match: _DATE_FIELDS.get(match[0]) or re.escape(match[0]),
        layout,
    )
    lookahead = rf"(?:(?=T\d\d:)|{_NUMBER_END})"
    return PiiFormat(
        "date",
        pattern + lookahead,
        pseudonymize_date,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
    )


EMAIL = PiiFormat(
    "email",
    r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
CARD = PiiFormat(
    "card",
    r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})" + _NUMBER_END,
    _pseudonymize_card,
    lambda value: _luhn_sum(_extract_digits(value)) % 10 == 0,
)
IBAN = PiiFormat("iban", _iban_pattern(), _pseudonymize_iban, _is_valid_iban)
SOCIAL_SECURITY_NUMBER = PiiFormat(
    "ssn",
    r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + _NUMBER_END,
    _pseudonymize_ssn,
)
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1[2-9]\d{9})"
    + _NUMBER_END,
    _pseudonymize_north_american_phone,
)
INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}" + _NUMBER_END,
    _pseudonymize_international_phone,
)
IP_ADDRESS = PiiFormat(
    "ip",
    r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}(?![0-9A-Za-z]|\.\d)",
    _pseudonymize_ip_address,
    lambda value: F.array_max(_parse_octets(value)) <= 255,
)
DATES = tuple(
    map(
        date_format,
        ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "d MMMM yyyy", "MMMM d, yyyy"),
    )
)

FORMATS = (
    EMAIL,
    CARD,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    IP_ADDRESS,
    *DATES,
)
