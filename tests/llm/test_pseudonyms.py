import datetime
import random
import re

import pytest

from courtside.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    uses_python_udf,
)
from tests.llm.plain_pseudonyms import build_belgian_iban, reference_pseudonymize
from tests.rows import make_df

# The key and all PII values in this file are either synthetic or published test numbers.
KEY = "test key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "378282246310005",
    ],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+44 20 7946 0958",
        "+4915112345678",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ip_address": ["192.0.2.17", "10.255.0.9"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "1 May 2001",
    ],
    "email": ["Jo.Doe42@example.com", "jo.doe42@example.com"],
}
PII_NEAR_MISSES = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789 123-00-6789",
    "256.1.1.1 1.2.3.4.5",
    "2023-02-29 1850-01-01 13/13/2020 February 30, 2020",
    "x4111111111111111 3.4111111111111111",
    "+1 23 version 4.0.",
]


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        row["text"]
        for _, row in sorted(
            collect_by_id(pseudonymize(create_documents_df(spark, texts), key)).items()
        )
    ]


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    pairs = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows_by_id = collect_by_id(
        pseudonymize(
            create_documents_df(
                spark, [f"See {value}, or ({value})." for _, value in pairs]
            ),
            KEY,
        )
    )
    result = {kind: [] for kind in PII_VALUES}
    for doc_id, (kind, _) in enumerate(pairs):
        first, second = rows_by_id[doc_id]["replacements"]
        assert first == second and first["kind"] == kind
        assert (
            rows_by_id[doc_id]["text"]
            == f"See {first['value']}, or ({first['value']})."
        )
        result[kind].append(first["value"])
    return result


def test_replaces_values_and_preserves_format(pseudonyms):
    def get_format_mask(text):
        return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))

    for kind, values in PII_VALUES.items():
        for old, new in zip(values, pseudonyms[kind]):
            assert new != old and (
                get_format_mask(new) == get_format_mask(old)
                or kind == "date"
                and " " in old
            )


def test_pseudonyms_pass_checksum_and_range_validation(pseudonyms):
    for card in map(digits, pseudonyms["card"]):
        assert (
            sum(
                sum(divmod(int(digit) << i % 2, 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    iban = pseudonyms["iban"][0]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        int(octet) < 256
        for address in pseudonyms["ip_address"]
        for octet in address.split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["card"][0]) == digits(pseudonyms["card"][1])
    assert pseudonyms["iban"][0] == pseudonyms["iban"][1].replace(" ", "")
    assert digits(pseudonyms["phone"][0]) == "1" + digits(pseudonyms["phone"][1])
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )


def test_pseudonymization_is_a_keyed_permutation(spark):
    emails = [f"{i:03}@example.com" for i in range(1000)]
    first = pseudonymize_texts(spark, emails)
    second = pseudonymize_texts(spark, emails, "another key")
    assert sorted(first) == emails
    assert (
        sum(map(str.__eq__, first, emails)) < 10
        and sum(map(str.__eq__, first, second)) < 10
    )


def test_near_misses_and_edge_case_texts_are_unchanged(spark):
    assert pseudonymize_texts(spark, [*PII_NEAR_MISSES, *EDGE_CASE_TEXTS]) == [
        *PII_NEAR_MISSES,
        *EDGE_CASE_TEXTS,
    ]


def test_restore_recovers_original_texts(spark):
    rng = random.Random(1)
    pool = [
        *PII_NEAR_MISSES,
        *(value for values in PII_VALUES.values() for value in values),
    ]
    pool += [
        re.sub(r"\d", lambda _: rng.choice("0123456789"), value) for value in pool * 20
    ]
    texts = [" and\n".join(rng.choices(pool, k=6)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{'x' * 300_000} {'7' * 100_000} {'word ' * 100_000}{pool[-1]}",
    ]
    restored = collect_by_id(
        restore(create_documents_df(spark, pseudonymize_texts(spark, texts)), KEY)
    )
    assert [restored[doc_id]["text"] for doc_id in range(len(texts))] == texts


def test_detects_pii_adjacent_to_numbers_and_in_any_script(spark):
    cases = [
        ("in 2024 ", "4111 1111 1111 1111", ""),
        ("", "+44 20 7946 0958", " 2024"),
        ("", "BE68 5390 0754 7034", " BANK"),
        ("", "1984-02-29", "T10:00:00Z"),
        ("전화는", "010-1234-5678", "입니다"),
        *(
            ("", local_part, "@example.com")
            for local_part in ("김민수", "иван", "José.Ñu", "王小明", "𐐷𐐸𐐹")
        ),
        *(
            ("", value, "")
            for value in (
                "2/9/1984",
                "29/2/1984",
                "Feb 29, 1984",
                "1984년 2월 9일",
                "202 555 0143",
            )
        ),
    ]
    texts = ["".join(case) for case in cases]
    pseudonymized_texts = pseudonymize_texts(spark, texts)
    for (prefix, value, suffix), actual in zip(cases, pseudonymized_texts):
        assert value not in actual and re.fullmatch(
            f"{prefix}.{{{len(value)}}}{suffix}", actual
        )
    assert [
        row["text"]
        for _, row in sorted(
            collect_by_id(
                restore(create_documents_df(spark, pseudonymized_texts), KEY)
            ).items()
        )
    ] == texts


def test_matches_reference_implementation_and_round_trips(spark):
    rng = random.Random(2)

    def fill_template(template):
        return re.sub("#", lambda _: rng.choice("0123456789"), template)

    def generate_pii():
        card_prefix = fill_template("4### #### #### ###")
        return rng.choice(
            [
                next(
                    card_prefix + digit
                    for digit in "0123456789"
                    if reference_pseudonymize(card_prefix + digit, KEY)
                    != card_prefix + digit
                ),
                build_belgian_iban(fill_template(" #### #### ####")),
                str(
                    datetime.date(1900, 1, 1)
                    + datetime.timedelta(rng.randrange(73_000))
                ),
                *map(
                    fill_template,
                    [
                        "+44 20 #### ####",
                        "202-555-####",
                        "1##-1#-1###",
                        "10.#.1#.1##",
                        "Jo.Do##@example.com",
                    ],
                ),
            ]
        )

    def generate_number():
        return fill_template(rng.choice(["#", "##", "19##", "5###", "#####"]))

    texts = [
        " and ".join(
            f"{generate_number()} {generate_pii()} {generate_number()}"
            for _ in range(3)
        )
        for _ in range(300)
    ]
    pseudonymized_texts = pseudonymize_texts(spark, texts)
    assert pseudonymized_texts == [reference_pseudonymize(text, KEY) for text in texts]
    assert [
        row["text"]
        for _, row in sorted(
            collect_by_id(
                restore(create_documents_df(spark, pseudonymized_texts), KEY)
            ).items()
        )
    ] == texts


def test_all_leap_year_dates_round_trip_across_formats(spark):
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(n) for n in range(366)]
    text = "; ".join(
        f"{d.month}/{d.day}/{d.year}; {d:%d/%m/%Y}; {d:%b} {d.day}, {d.year}; {d:%d %B %Y}"
        for d in days
    )
    row = restore(pseudonymize(create_documents_df(spark, [text]), KEY), KEY).first()
    assert (row.text, len(row.replacements)) == (text, 4 * 366)


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(
    spark, pseudonyms
):
    schema = "doc_id long, text string, replacements string, _working string"
    result_df = pseudonymize(
        make_df(spark, schema, [(None, PII_VALUES["ssn"][0], "x", "y")] * 2), KEY
    )
    assert [(row.text, row["_working"]) for row in result_df.collect()] == [
        (pseudonyms["ssn"][0], "y")
    ] * 2
    assert not uses_python_udf(result_df)
    assert pseudonymize_texts(spark, []) == []
