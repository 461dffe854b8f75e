"""Tests for PII pseudonymization. All addresses, numbers and secrets are fictitious."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from tests.llm.corpora import (
    assert_no_python_operators,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import values
from tidewharf.llm.pseudonyms import pseudonymize
from tidewharf.llm.queries import pii_pseudonyms

VALID_IDENTIFIERS = {
    "email": ["Jo.Doe+7@mail.example.com", "x_y9@example.org"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+1 (136) 555-7479",
        "+44 20 7946 0958",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "February 29, 1984",
        "29 February 1984",
    ],
}
INVALID_IDENTIFIERS = """4111111111111112 000-12-3456 666-12-3456 123-00-4567 192.0.2.256 1.2.3.4.5 01.2.3.4
    2023-02-29 1850-01-01 13/13/2020 DE88370400440532013000 ab4111111111111111 0.4111111111111111
    version 2.0, 1735689600123, me@localhost and @handle""".split(
    "\n"
)


def replaced(spark, texts, secret="made up", **options):
    result = pseudonymize(documents(spark, list(enumerate(texts))), secret, **options)
    return [row[1:] for row in values(result, "doc_id", "text", "replaced")]


def shape(value):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def passes_luhn(number):
    digits = reversed(re.findall("[0-9]", number))
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


def test_pseudonyms_preserve_format_and_are_reversible(spark, event_log):
    originals = [
        (kind, value)
        for kind, examples in VALID_IDENTIFIERS.items()
        for value in examples
    ]
    with event_log.plans(spark) as plans:
        actual = replaced(
            spark, [f"語 see ({value}), {value}." for _, value in originals]
        )
    assert_no_python_operators(plans)

    pseudonyms = {}
    for (kind, value), (text, kinds) in zip(originals, actual):
        pseudonyms[value] = re.fullmatch(r"語 see \((.+)\), \1\.", text)[1]
        assert kinds == [kind, kind] and pseudonyms[value] != value
        assert shape(pseudonyms[value]) == shape(value) or "February" in value
    assert all(passes_luhn(pseudonyms[card]) for card in VALID_IDENTIFIERS["card"])
    assert all(IPv4Address(pseudonyms[address]) for address in VALID_IDENTIFIERS["ip"])
    assert pseudonyms["4111111111111111"] == pseudonyms["4111 1111 1111 1111"].replace(
        " ", ""
    )
    assert pseudonyms["+1 (202) 555-0143"][-8:] == pseudonyms["202-555-0143"][-8:]
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    parsed_dates = {
        datetime.strptime(pseudonyms[day], fmt)
        for day, fmt in zip(VALID_IDENTIFIERS["date"], formats)
    }
    assert len(parsed_dates) == 1

    restored = replaced(spark, list(pseudonyms.values()), reverse=True)
    assert restored == [(value, [kind]) for kind, value in originals]
    other_secret_rows = replaced(spark, list(pseudonyms), "another")
    assert all(
        text != pseudonym
        for (text, _), pseudonym in zip(other_secret_rows, pseudonyms.values())
    )


def test_pseudonym_mapping_is_a_permutation(spark):
    addresses = [".".join(f"{n:04}") for n in range(10_000)]
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 23)]
    (new_addresses, _), (new_dates, _) = replaced(
        spark, [" ".join(addresses), " ".join(dates)]
    )
    assert sorted(new_addresses.split()) == addresses
    assert sum(a == b for a, b in zip(addresses, new_addresses.split())) < 10
    assert len({date.fromisoformat(day) for day in new_dates.split()}) == len(dates)


def test_invalid_identifiers_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *INVALID_IDENTIFIERS,
        None,
        "",
        "7" * 300_000,
        "a." * 200_000 + "@",
        "1 " * 100_000,
    ]
    assert replaced(spark, texts) == [(text, []) for text in texts]


def test_handles_extra_columns_duplicates_and_empty_input_but_rejects_empty_secret(
    spark,
):
    docs = with_conflicting_columns(documents(spark, [(None, "192.0.2.17", None)] * 2))
    result = pseudonymize(docs, "made up")
    first, second = result.collect()
    assert (
        result.columns == docs.columns and first == second and first.replaced == ["ip"]
    )
    assert pseudonymize(docs.limit(0), "made up").count() == 0
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_replaces_only_identifiers_in_sample_corpus(spark, data_dir):
    pattern = (
        r"[a-z0-9.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    texts_by_id = dict(values(pii_pseudonyms(spark, data_dir), "doc_id", "text"))
    for row in read_sample_rows(data_dir, "documents"):
        before = row["text"] or ""
        after = texts_by_id[row["doc_id"]] or ""
        assert re.sub(pattern, "", before, flags=re.I) == re.sub(
            pattern, "", after, flags=re.I
        )
        for value in re.findall(pattern, before, re.I):
            assert (value in after) == (value.isdigit() and not passes_luhn(value))
