"""Tests for replacing PII with surrogates. All people, addresses, numbers and keys are synthetic."""

import re

import pytest
import regex

from lakeferry.llm.names import SCRIPTS
from lakeferry.llm.surrogates import replace_personal_data
from tests.llm.texts import (
    CLASHING_COLUMNS,
    documents,
    has_python_operator,
    with_clashing_columns,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("native_steps")

KEY = "made-up key"
FORMATS = {
    "Jo.Doe42@mail.example.org": r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@[a-z]{4}\.[a-z]{7}\.org",
    "почта@пример.рф": r"\p{Cyrillic}{5}@\p{Cyrillic}{6}\.рф",
    "+1 (212) 555-0187": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "212.555.0187": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 5550123": r"\+49 \d\d \d{7}",
    "01 99 00 12 34": r"0\d( \d\d){4}",
    "203.0.113.45": r"[12]\d\d\.\d\.[12]\d\d\.\d\d",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "4111111111111111": r"4\d{15}",
    "378282246310005": r"3\d{14}",
    "DE02 1234 5678 0000 1111 22": r"DE\d\d( \d{4}){4} \d\d",
    "987-65-4320": r"\d{3}-\d\d-\d{4}",
}
TEXT_WITH_NAMES = "Anna Keller met Mr. Dunn. Later Keller thanked Dunn, and Anna left with Peter Keller."
OTHER_NAMES = [
    "Mrs. Xanthe Keller",
    "Ольга Зорина",
    "Иван Зорин",
    "Ελένη Ζορμπά",
    "Νίκος Ζορμπάς",
]
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2024-03-16 costs 3.1415926535897932 in 1990-2000, says @home.",
    "Order 1710547200000 left New York for 999.1.1.1. Keller is a word for cellar.",
]


def apply_surrogates(spark, texts, key=KEY) -> list[str]:
    result = replace_personal_data(documents(spark, enumerate(texts)), key)
    assert not has_python_operator(result)
    return [row.text for row in sorted(result.collect())]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark):
    texts = [
        *FORMATS,
        TEXT_WITH_NAMES,
        *OTHER_NAMES,
        *NON_PII_TEXTS,
        f"😀 ({'), ('.join(FORMATS)}).",
    ]
    return dict(zip(texts, apply_surrogates(spark, texts)))


@pytest.mark.parametrize("original", FORMATS)
def test_surrogate_preserves_format(new, original):
    assert new[original] != original and regex.fullmatch(
        FORMATS[original], new[original]
    )


def test_check_digits_are_valid(new):
    for card in ("4111111111111111", "378282246310005"):
        weighted = (
            int(digit) << index % 2 for index, digit in enumerate(reversed(new[card]))
        )
        assert sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    iban = new["DE02 1234 5678 0000 1111 22"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_are_consistent_across_documents_and_formats(new):
    assert digits(new["+1 (212) 555-0187"])[1:] == digits(new["212.555.0187"])
    assert digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert list(new.values())[-1] == f"😀 ({'), ('.join(map(new.get, FORMATS))})."


def test_later_mentions_reuse_full_name_surrogate(new):
    pattern = (
        r"(\w+) (\w+) met Mr\. (\w+)\. Later \2 thanked \3, and \1 left with (\w+) \2\."
    )
    names = re.fullmatch(pattern, new[TEXT_WITH_NAMES]).groups()
    assert len({*names, "Anna", "Keller", "Dunn", "Peter"}) == 8
    assert (
        names[0] in SCRIPTS[0].female_names.split()
        and names[3] in SCRIPTS[0].male_names.split()
    )
    title, given, family = new["Mrs. Xanthe Keller"].split()
    assert (title, family) == ("Mrs.", names[1]) and given in SCRIPTS[
        0
    ].female_names.split()


@pytest.mark.parametrize(
    ("script", "woman", "man"), [(1, *OTHER_NAMES[1:3]), (2, *OTHER_NAMES[3:])]
)
def test_names_preserve_script_and_gender(new, script, woman, man):
    script = SCRIPTS[script]
    assert new[woman].split()[0] in script.female_names.split()
    assert new[woman].endswith(tuple(script.female_family_endings.split()))
    assert new[man].split()[0] in script.male_names.split()
    assert new[man].endswith(tuple(script.family_endings.split()))


def test_non_pii_text_is_unchanged(new):
    assert [new[text] for text in NON_PII_TEXTS] == NON_PII_TEXTS


def test_surrogates_do_not_collide_in_small_value_space(spark):
    addresses = [".".join(f"{number:04d}") for number in range(0, 10_000, 2)]
    female_names = SCRIPTS[0].female_names.split()
    results = apply_surrogates(
        spark, [" ".join(addresses), *(f"{name} Keller" for name in female_names)]
    )
    surrogates = results[0].split() + [text.split()[0] for text in results[1:]]
    assert len({*surrogates, *addresses, *female_names}) == 2 * len(
        addresses + female_names
    )
    assert max(map(int, re.findall(r"\d+", results[0]))) < 256


def test_secret_key_is_required_and_determines_surrogates(spark, new):
    card = "4111111111111111"
    assert (
        apply_surrogates(spark, [card])
        == [new[card]]
        != apply_surrogates(spark, [card], "another made-up key")
    )
    with pytest.raises(ValueError, match="secret key"):
        apply_surrogates(spark, [card], "")


def test_edge_case_rows_preserve_other_columns(spark, new):
    ssn = "987-65-4320"
    long_text = "Word word " * 100_000 + "x" * 100_000
    cases = [(1, ssn, new[ssn], 1)] * 2 + [(1, "other", "other", 0), (2, None, None, 0)]
    cases += [
        (3, "", "", 0),
        (None, f"{ssn} {long_text} {ssn}", f"{new[ssn]} {long_text} {new[ssn]}", 2),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text, *["mine"] * len(CLASHING_COLUMNS), count)
        for doc_id, _, text, count in cases
    ]
    assert_rows(replace_personal_data(docs, KEY), expected)
    assert apply_surrogates(spark, []) == []


def test_street_and_network_addresses_preserve_format_and_map_consistently(spark):
    # All addresses are synthetic.
    patterns = {
        "12b Old Mill Road": r"[1-9]{2}[a-z] [A-Z][a-z]{2} [A-Z][a-z]{3} Road",
        "7, rue du Moulin": r"[1-9], rue du [A-Z][a-z]{5}",
        "Calle del Molino 30": r"Calle del [A-Z][a-z]{5} [1-9]{2}",
        "Mühlenstraße 5": r"[A-Z][a-z]{5}straße [1-9]",
        "2001:db8::8a2e:7": r"2001:[a-f]{2}\d::\d[a-f]\d[a-f]:\d",
        "FE80:0:0:0:1:2:3:AB": r"FE80(:\d){6}:[A-F]{2}",
        "02:1a:2b:3c:4d:5e": r"02(:\d[a-f]){5}",
        "02-1A-2B-3C-4D-5E": r"02(-\d[A-F]){5}",
    }
    non_pii = [
        "feed::add",
        "12:30:45",
        "Mill Road",
        "3 Red Stones",
        ":".join(["1a"] * 16),
    ]
    texts = [f"At {mention}, yes: {mention}." for mention in [*patterns, *non_pii]]
    rows = replace_personal_data(documents(spark, enumerate(texts)), "key").collect()
    results = [row.text for row in sorted(rows)]

    surrogates = [re.fullmatch(r"At (.+), yes: \1\.", text)[1] for text in results]
    for (mention, pattern), surrogate in zip(patterns.items(), surrogates):
        assert re.fullmatch(pattern, surrogate) and surrogate != mention
    assert surrogates[7] == surrogates[6].upper().replace(":", "-")
    assert surrogates[len(patterns) :] == non_pii
