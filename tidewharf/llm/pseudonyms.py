"""Replace personal identifiers (PII) with keyed, format-preserving pseudonyms.

A value is parsed into an array of small integers, each with its own range: digits, letters, address
octets. A Feistel network permutes these arrays, and check digits are recomputed. A pseudonym is
therefore as valid as its original, equal values get equal pseudonyms across documents and runs
with the same secret, distinct values never collide, and no lookup table of originals is stored.

The secret is part of the query plan: redact it from logs with `spark.sql.redaction.string.regex`.
Anyone with the secret can reverse the replacement, and the cipher is not a certified FF1.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.columns import div, let, matches

FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 to 2099, factored into one radix per Feistel half.
_FIRST_DAY = date(1900, 1, 1)
_DAY_FACTORS = (17, 4297)
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# A match must not be part of a longer word, number or dotted sequence.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9][.-])"
_END_BOUNDARY = r"(?![A-Za-z0-9]|[.-][0-9])"
_DATE_END_BOUNDARY = rf"(?:(?=T\d)|{_END_BOUNDARY})"


@dataclass(frozen=True)
class Cipher:
    """A keyed Feistel cipher over integer arrays, with a separate permutation for each `kind`."""

    secret: str = field(repr=False)
    kind: str
    reverse: bool = False

    def __call__(self, numbers: Column, radices: Column) -> Column:
        """Apply the cipher to an array whose element `i` lies in the range [0, `radices[i]`).

        The Feistel halves are the even and odd indices. In each round, SHA-256 of the secret and
        one half determines the modular shift applied to each element of the other half.
        """
        rounds = list(range(FEISTEL_ROUNDS))[:: -1 if self.reverse else 1]
        return let(
            radices,
            lambda radices: F.aggregate(
                F.lit(rounds),
                numbers.cast("array<bigint>"),
                lambda state, round_index: self._round(state, round_index, radices),
            ),
        )

    def between(self, numbers: Column, lows: Column, highs: Column) -> Column:
        """Apply the cipher to an array with inclusive lower and upper bounds per element."""
        offsets = F.zip_with(numbers, lows, lambda number, low: number - low)
        radices = F.zip_with(highs, lows, lambda high, low: high - low + 1)
        return F.zip_with(
            self(offsets, radices), lows, lambda number, low: number + low
        )

    def digits(self, digits: Column) -> Column:
        return self(digits, F.array_repeat(F.lit(10), F.size(digits)))

    def _round(self, state: Column, round_index: Column, radices: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        message = [
            F.lit(self.kind),
            *(part.cast("string") for part in (round_index, radices, fixed_half)),
        ]

        def shift_element(digest: Column, number: Column, i: Column) -> Column:
            shift = F.pmod(F.xxhash64(digest, i), radices[i])
            shifted = F.pmod(
                number - shift if self.reverse else number + shift, radices[i]
            )
            return F.when(i % 2 == round_index % 2, shifted).otherwise(number)

        return let(
            F.sha2(F.concat_ws("|", F.lit(self.secret), *message), 256),
            lambda digest: F.transform(
                state, lambda number, i: shift_element(digest, number, i)
            ),
        )


class IdentifierFormat(NamedTuple):
    """An identifier's regex and replacement function. `pseudonym` returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]
    followed_by: str = _END_BOUNDARY


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a Luhn-valid payment card number, preserving its first digit (the network)."""

    def luhn_sum(digits: Column) -> Column:
        doubled = F.transform(F.reverse(digits), lambda digit, i: digit * (i % 2 + 1))
        return _array_sum(
            F.transform(doubled, lambda number: number % 10 + div(number, 10))
        )

    def with_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload, F.pmod(-luhn_sum(F.array_append(payload, 0)), 10)
        )

    def encrypt(digits: Column) -> Column:
        account = cipher.digits(F.slice(digits, 2, F.size(digits) - 2))
        card_number = let(F.concat(F.slice(digits, 1, 1), account), with_check_digit)
        return F.when(
            luhn_sum(digits) % 10 == 0, _replace_matches(value, "[0-9]", card_number)
        )

    return let(_extract_numbers(value, "[0-9]"), encrypt)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN that passes the mod 97 check, preserving its country code and letters."""

    def mod97(iban: Column) -> Column:
        rotated = matches(
            F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "[0-9A-Z]"
        )
        numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def with_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.lpad((98 - mod97(iban)).cast("string"), 2, "0"), 3)

    account = F.substr(value, F.lit(5))
    new_account = _replace_matches(
        account, "[0-9]", cipher.digits(_extract_numbers(account, "[0-9]"))
    )
    provisional_iban = F.concat(F.left(value, F.lit(2)), F.lit("00"), new_account)
    is_valid = (mod97(value) == 1) & F.substring(value, 3, 2).between("02", "98")
    return F.when(is_valid, let(provisional_iban, with_check_digits))


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a US social security number.

    Area, group and serial are never zero, and the area is neither 666 nor above 899.
    """

    def skip_area_666(parts: Column, shift: int) -> Column:
        return F.transform(
            parts, lambda n, i: n + shift * ((i == 0) & (n >= 666)).cast("int")
        )

    ranks = skip_area_666(_extract_numbers(value, "[0-9]+"), -1)
    parts = skip_area_666(
        cipher.between(ranks, F.lit([1, 1, 1]), F.lit([898, 99, 9999])), 1
    )
    ssn = let(
        parts,
        lambda fields: F.format_string(
            "%03d-%02d-%04d", fields[0], fields[1], fields[2]
        ),
    )
    return F.when(~value.rlike("^(000|666|9)|-00-|-0000"), ssn)


def _pseudonymize_north_american_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize all ten national digits of a North American phone number.

    If the area code or exchange starts with 2 to 9, its first digit stays in that range.
    """

    def encrypt(digits: Column) -> Column:
        national_number = F.slice(digits, -10, 10)
        lows = F.transform(
            national_number, lambda n, i: F.when(i.isin(0, 3) & (n > 1), 2).otherwise(0)
        )
        highs = F.transform(
            national_number, lambda n, i: F.when(i.isin(0, 3) & (n < 2), 1).otherwise(9)
        )
        country_code = F.slice(digits, 1, F.size(digits) - 10)
        return F.concat(country_code, cipher.between(national_number, lows, highs))

    return _replace_matches(
        value, "[0-9]", let(_extract_numbers(value, "[0-9]"), encrypt)
    )


def _pseudonymize_international_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number except its first three digits, which contain the country code."""

    def encrypt(digits: Column) -> Column:
        return F.concat(
            F.slice(digits, 1, 3), cipher.digits(F.slice(digits, 4, F.size(digits)))
        )

    return _replace_matches(
        value, "[0-9]", let(_extract_numbers(value, "[0-9]"), encrypt)
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address. Each octet is at most 255 and keeps its digit count."""

    def encrypt(octets: Column) -> Column:
        lows = F.transform(
            octets, lambda n: F.when(n > 99, 100).when(n > 9, 10).otherwise(0)
        )
        highs = F.transform(
            octets, lambda n: F.when(n > 99, 255).when(n > 9, 99).otherwise(9)
        )
        address = _replace_matches(value, "[0-9]+", cipher.between(octets, lows, highs))
        return F.when(F.array_max(octets) <= 255, address)

    return let(_extract_numbers(value, "[0-9]+"), encrypt)


def _pseudonymize_date(layout: str, value: Column, cipher: Cipher) -> Column:
    """Map a valid date from 1900 to 2099 to a date in that range, consistently across formats."""
    high_radix, low_radix = _DAY_FACTORS

    def encrypt(day_offset: Column) -> Column:
        encrypted = cipher(
            F.array(div(day_offset, low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        new_offset = let(encrypted, lambda parts: parts[0] * low_radix + parts[1]).cast(
            "int"
        )
        formatted = F.date_format(F.date_add(F.lit(_FIRST_DAY), new_offset), layout)
        return F.when(day_offset.between(0, high_radix * low_radix - 1), formatted)

    return let(F.date_diff(F.try_to_date(value, layout), F.lit(_FIRST_DAY)), encrypt)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize the letters and digits of an email's local part, preserving case and domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def encrypt(codes: Column) -> Column:
        def get_bounds(lowercase: str, uppercase: str, digit: str) -> Column:
            return F.transform(
                codes,
                lambda code: F.when(code >= ord("a"), ord(lowercase))
                .when(code >= ord("A"), ord(uppercase))
                .otherwise(ord(digit)),
            )

        alphabets = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
        lows, highs = (
            get_bounds(*(alphabet[i] for alphabet in alphabets)) for i in (0, -1)
        )
        return F.transform(
            cipher.between(codes, lows, highs), lambda code: F.char(code)
        )

    codes = F.transform(matches(local_part, "[A-Za-z0-9]"), lambda char: F.ascii(char))
    return F.concat(
        _replace_matches(local_part, "[A-Za-z0-9]", let(codes, encrypt)),
        F.lit("@"),
        domain,
    )


# Formats in priority order. Every match contains a digit or an @, which the prefilter relies on.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?<![._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _pseudonymize_email,
        followed_by="",
    ),
    IdentifierFormat(
        "card",
        r"[2-6]\d{12,18}|\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    IdentifierFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_north_american_phone,
    ),
    IdentifierFormat(
        "phone", r"\+[2-9](?:\)?[ -]?\(?\d){7,14}", _pseudonymize_international_phone
    ),
    IdentifierFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    IdentifierFormat(
        "ip", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymize_ip_address
    ),
    IdentifierFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z]{0,3}\d{1,4})",
        _pseudonymize_iban,
    ),
    IdentifierFormat(
        "date",
        r"\d{4}-\d{2}-\d{2}",
        partial(_pseudonymize_date, "yyyy-MM-dd"),
        _DATE_END_BOUNDARY,
    ),
    IdentifierFormat(
        "date", r"\d{2}\.\d{2}\.\d{4}", partial(_pseudonymize_date, "dd.MM.yyyy")
    ),
    IdentifierFormat(
        "date", r"\d{2}/\d{2}/\d{4}", partial(_pseudonymize_date, "MM/dd/yyyy")
    ),
    IdentifierFormat(
        "date",
        rf"{_MONTH_PATTERN} [1-9]\d?, \d{{4}}",
        partial(_pseudonymize_date, "MMMM d, yyyy"),
    ),
    IdentifierFormat(
        "date",
        rf"[1-9]\d? {_MONTH_PATTERN} \d{{4}}",
        partial(_pseudonymize_date, "d MMMM yyyy"),
    ),
)


def pseudonymize(docs: DataFrame, secret: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize every valid identifier in `text`, and list their kinds in order in `replaced`.

    Covers email addresses, payment cards, phone numbers, US social security numbers, IPv4
    addresses, IBANs and dates. Matches that fail validation and all other text are left unchanged.
    A null text stays null, with an empty list. `reverse` restores the original values.
    """
    return docs.withColumn(
        "replaced", pseudonymize_column("text", secret, reverse=reverse)
    ).withColumns({"text": F.col("replaced.text"), "replaced": F.col("replaced.kinds")})


def pseudonymize_column(
    text: Column | str,
    secret: str,
    formats: Sequence[IdentifierFormat] = IDENTIFIER_FORMATS,
    reverse: bool = False,
) -> Column:
    """Pseudonymize a string column, returning a struct of the new `text` and the replaced `kinds`."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    text = F.col(text) if isinstance(text, str) else text
    alternatives = "|".join(f"(?:{fmt.pattern}){fmt.followed_by}" for fmt in formats)
    candidate_pattern = f"{_START_BOUNDARY}(?:{alternatives})"

    def make_result(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"))

    def try_format(value: Column, fmt: IdentifierFormat) -> Column:
        pseudonym = fmt.pseudonym(value, Cipher(secret, fmt.kind, reverse))
        result = let(
            pseudonym, lambda x: F.when(x.isNotNull(), make_result(F.lit(fmt.kind), x))
        )
        return F.when(value.rlike(rf"\A(?:{fmt.pattern})\z"), result)

    def pseudonymize_candidate(value: Column) -> Column:
        unchanged = make_result(F.lit(None).cast("string"), value)
        return F.coalesce(*(try_format(value, fmt) for fmt in formats), unchanged)

    def apply_replacements(results: Column) -> Column:
        new_text = F.when(
            F.size(results) > 0,
            _replace_matches(text, candidate_pattern, results["value"]),
        )
        kinds = F.array_compact(results["kind"])
        return F.struct(new_text.otherwise(text).alias("text"), kinds.alias("kinds"))

    candidates = F.when(
        text.rlike("[0-9@]"), matches(text, candidate_pattern)
    ).otherwise(F.array())
    return let(F.transform(candidates, pseudonymize_candidate), apply_replacements)


def _extract_numbers(value: Column, pattern: str) -> Column:
    return matches(value, pattern).cast("array<bigint>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, n: acc + n)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")
