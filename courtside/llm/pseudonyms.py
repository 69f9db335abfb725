"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

A value that matches a known pattern and passes validation is encoded as an array of mixed-radix digits.
A keyed Feistel network encrypts the array, and the result is rendered in the original format with a
recomputed check digit. Pseudonyms are therefore as valid as the originals, consistent across documents,
collision-free, and reversible with only the key.

Every start offset and pattern is tried, so a match that fails validation cannot hide an overlapping valid value.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    dayofmonth,
    decode,
    floor,
    format_string,
    get,
    greatest,
    last_day,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from courtside.llm.frames import let, with_struct_fields

_FEISTEL_ROUNDS = 10


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _substitute(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the i-th match of a pattern with the i-th replacement."""
    gaps = split(value, pattern)
    segments = zip_with(
        gaps,
        replacements,
        lambda gap, replacement: concat_ws("", gap, replacement.cast("string")),
    )
    return array_join(segments, "")


def _feistel(
    digits: Column, radices: Column, secret: Column, backwards: bool
) -> Column:
    """Apply a keyed Feistel network to mixed-radix digits.

    Rounds alternate between even and odd positions, adding a keyed hash of the other digits.
    With ``backwards``, the rounds run in reverse and subtract the hash.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        def shift_digits(round_input: Column) -> Column:
            def shift_digit(digit: Column, pos: Column) -> Column:
                digest = sha2(
                    concat_ws(
                        "|",
                        secret,
                        round_no.cast("string"),
                        pos.cast("string"),
                        round_input,
                    ),
                    256,
                )
                offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    digit - offset if backwards else digit + offset, radices[pos]
                ).cast("int")
                return when(pos % 2 == round_no % 2, shifted).otherwise(digit)

            return transform(state, shift_digit)

        unchanged = F.filter(state, lambda _, pos: pos % 2 != round_no % 2)
        return let(array(radices, unchanged).cast("string"), shift_digits)

    return aggregate(
        lit(sorted(range(_FEISTEL_ROUNDS), reverse=backwards)), digits, apply_round
    )


Permute = Callable[[Column, Column], Column]


def _permute_decimal_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


# Each digit's contribution to the Luhn sum when it is in a doubled position.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number that passes the Luhn check, preserving its two-digit network prefix.

    The Luhn checksum of each four-digit group is also preserved. Otherwise, part of the pseudonym
    could combine with an adjacent number to pass the check.
    """
    n_digits = regexp_count(value, lit(r"\d"))

    def map_doubled_positions(digits: Column, lookup: list[int]) -> Column:
        return transform(
            digits,
            lambda n, pos: when((n_digits - pos) % 2 == 0, lit(lookup)[n]).otherwise(n),
        )

    def rewrite_card(luhn_terms: Column) -> Column:
        def is_mutable(pos: Column) -> Column:
            return pos.between(2, n_digits - 2) & (pos % 4 < 3)

        def restore_checksums(permuted: Column) -> Column:
            def compute_term(term: Column, pos: Column) -> Column:
                old_sum, new_sum = (
                    _array_sum(F.slice(terms, pos - pos % 4 + 1, 4))
                    for terms in (mutable, permuted)
                )
                check_term = pmod(term + old_sum - new_sum, lit(10))
                return (
                    when(pos < 2, term)
                    .when(is_mutable(pos), permuted[pos])
                    .otherwise(check_term)
                )

            return map_doubled_positions(
                transform(luhn_terms, compute_term),
                [_LUHN_DOUBLED_DIGITS.index(term) for term in range(10)],
            )

        mutable = transform(
            luhn_terms, lambda term, pos: when(is_mutable(pos), term).otherwise(0)
        )
        radices = transform(
            luhn_terms, lambda _, pos: when(is_mutable(pos), 10).otherwise(1)
        )
        return when(
            _array_sum(luhn_terms) % 10 == 0,
            _substitute(
                value, r"\d", let(permute(mutable, radices), restore_checksums)
            ),
        )

    return let(
        map_doubled_positions(_extract_numbers(value), _LUHN_DOUBLED_DIGITS),
        rewrite_card,
    )


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number with 8 to 15 digits.

    Only the last ten digits can change, so a number matches with or without its country code.
    """
    digits = _extract_numbers(value)
    n_fixed = greatest(size(digits) - 10, lit(1) * value.startswith("+").cast("int"))
    new_digits = concat(
        F.slice(digits, 1, n_fixed),
        _permute_decimal_digits(F.slice(digits, n_fixed + 1, 10), permute),
    )
    return when(size(digits).between(8, 15), _substitute(value, r"\d", new_digits))


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize a valid SSN: no field is zero, and the area number is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    permuted = permute(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9999]),
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(permuted, format_ssn),
    )


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address whose octets are at most 255, preserving each octet's digit count."""
    octets = _extract_numbers(value, r"\d+")
    offsets = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    new_octets = zip_with(
        permute(zip_with(octets, offsets, lambda a, b: a - b), radices),
        offsets,
        lambda a, b: a + b,
    )
    return when(
        array_max(octets) <= 255, array_join(new_octets.cast("array<string>"), ".")
    )


# Inclusive bounds for digits, ASCII letters, Hangul syllables and common Han characters.
_CHARACTER_RANGES = ["09", "AZ", "az", "가힣", "一龥"]
_SAME_CATEGORY_PATTERN = "|".join(
    rf"\p{{{category}}}{{2}}" for category in ("Lu", "Ll", "Lt", "Lm", "Lo", "M")
)


def _from_code_point(code_point: Column) -> Column:
    return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")


def _replacement_alphabet(point: Column) -> Column:
    """Return the code points that can replace ``point``.

    Uses its predefined range, falling back to the same Unicode category within its block of 128 code points.
    """
    bounds = coalesce(
        *[
            when(point.between(*map(ord, chars)), lit([*map(ord, chars)]))
            for chars in _CHARACTER_RANGES
        ]
    )
    block = sequence(point - point % 128, point - point % 128 + 127)
    same_category = F.filter(
        block,
        lambda other: concat(_from_code_point(point), _from_code_point(other)).rlike(
            _SAME_CATEGORY_PATTERN
        ),
    )
    return coalesce(sequence(bounds[0], bounds[1]), same_category)


def _pseudonymize_alphanumeric(value: Column, permute: Permute) -> Column:
    """Replace digits with digits, and letters with letters of the same script and case.

    The mapping is case-insensitive for A-Z.
    """
    pattern = r"[\d\p{L}\p{M}]"
    code_points = transform(_extract_all(value, pattern), F.ascii)

    def permute_characters(alphabets: Column) -> Column:
        digits = zip_with(
            alphabets,
            code_points,
            lambda alphabet, point: array_position(alphabet, point) - 1,
        )
        permuted = permute(digits.cast("array<int>"), transform(alphabets, size))
        return zip_with(
            alphabets,
            permuted,
            lambda alphabet, digit: _from_code_point(alphabet[digit]),
        )

    return _substitute(
        value,
        pattern,
        let(transform(code_points, _replacement_alphabet), permute_characters),
    )


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(_pseudonymize_alphanumeric(local_part, permute), lit("@"), domain)


# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN, preserving the country code.

    The IBAN must pass the mod-97 check and have the expected length for its country, if known.
    """
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def format_iban(account: Column) -> Column:
        remainder = aggregate(
            _extract_all(concat(account, country, lit("00")), r"\w"),
            lit(0),
            update_remainder,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    lengths = [
        when(country.isin(countries.split()), length)
        for length, countries in _IBAN_LENGTHS.items()
    ]
    has_valid_length = coalesce(
        coalesce(*lengths) == regexp_count(value, lit(r"\w")), lit(True)
    )
    return when(
        has_valid_length & (format_iban(account) == value),
        let(_pseudonymize_alphanumeric(account, permute), format_iban),
    )


_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?:{'|'.join([*_MONTHS, *(month[:3] for month in _MONTHS)])})"
_DATE_PART_PATTERN = r"\d+|[A-Za-z]+"

# About 1 in 30 permuted dates is invalid, so fewer than 1 in 10**20 dates exhausts this many attempts.
_MAX_DATE_TRIES = 16


def _permute_date_parts(
    year: Column, month: Column, day: Column, permute: Permute
) -> Column:
    """Permute a valid date from 1900 to 2099, cycle-walking until the resulting ``[year, month, day]`` is valid.

    The result must round-trip in every date format: month and day keep their digit counts, a day above 12
    stays above 12, and May is preserved because its abbreviated and full names are identical.
    """
    months = when(month == 5, lit([5])).when(month < 10, lit([1, 2, 3, 4, 6, 7, 8, 9]))
    months = months.otherwise(lit([10, 11, 12]))
    first_day = when(day < 10, 1).when(day < 13, 10).otherwise(13)
    radices = array(
        lit(10),
        lit(20),
        when(day < 10, 9).when(day < 13, 3).otherwise(19),
        size(months),
    )

    def is_valid_date(year: Column, month: Column, day: Column) -> Column:
        return day <= dayofmonth(last_day(make_date(year, month, lit(1))))

    def decode_date(digits: Column) -> list[Column]:
        return [
            1900 + digits[0] + 10 * digits[1],
            months[digits[3]],
            first_day + digits[2],
        ]

    def cycle_walk(digits: Column, attempt: Column) -> Column:
        return when(
            (attempt > 0) & is_valid_date(*decode_date(digits)), digits
        ).otherwise(permute(digits, radices))

    digits = array(
        year % 10,
        floor(year / 10) - 190,
        day - first_day,
        array_position(months, month) - 1,
    )
    attempts = lit(list(range(_MAX_DATE_TRIES)))
    new_date = aggregate(
        attempts,
        digits.cast("array<int>"),
        cycle_walk,
        lambda digits: array(*decode_date(digits)),
    )
    return when(
        year.between(1900, 2099) & month.between(1, 12) & (day > 0),
        when(is_valid_date(year, month, day), new_date),
    )


def _pseudonymize_date(value: Column, permute: Permute) -> Column:
    """Pseudonymize a date, preserving its format.

    Dates starting with a year are parsed as year-month-day. Others are parsed month-first, unless
    they are dot-separated or the first number can only be the day.
    """
    parts = _extract_all(value, _DATE_PART_PATTERN)
    month_abbrs = lit([month[:3] for month in _MONTHS])
    starts_with_day = value.rlike(r"^(?:\d+\.|\d+.[A-Z]|1[3-9]|[2-9]\d)")
    ymd_positions = when(value.rlike(r"^\d{4}"), lit([0, 1, 2])).when(
        starts_with_day, lit([2, 1, 0])
    )
    ymd_positions = ymd_positions.otherwise(lit([2, 0, 1]))

    def parse_part(pos: Column) -> Column:
        month = array_position(month_abbrs, substring(parts[pos], 1, 3))
        return coalesce(parts[pos].try_cast("int"), month.cast("int"))

    def format_date(new_date: Column) -> Column:
        def format_part(original: Column, pos: Column) -> Column:
            field = new_date[array_position(ymd_positions, pos).cast("int") - 1]
            month_name = when(F.length(original) == 3, month_abbrs).otherwise(
                lit(_MONTHS)
            )[field - 1]
            return when(
                original.rlike(r"\d"),
                lpad(field.cast("string"), F.length(original), "0"),
            ).otherwise(month_name)

        return when(
            new_date.isNotNull(),
            _substitute(value, _DATE_PART_PATTERN, transform(parts, format_part)),
        )

    return let(
        let(
            transform(ymd_positions, parse_part),
            lambda ymd: _permute_date_parts(ymd[0], ymd[1], ymd[2], permute),
        ),
        format_date,
    )


_MAILBOX_PATTERN = r"(?:[A-Za-z\d]|(?<![\p{L}\p{M}])\p{L})[\p{L}\p{M}\d._%+-]{0,63}+"
_IBAN_SUFFIX_PATTERNS = r" [A-Z\d]{1,3}", ""
_AREA_CODE_PATTERN = r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])"
_COUNTRY_AND_AREA_PATTERN = r"\+[1-9]\d{0,2}[ -](?:\(\d{1,4}\)|\d{1,4})"

# Digits followed by a hyphen or slash and another digit belong to the next value.
_NUMBER_END_BOUNDARY = r"(?![-/]\d)"

# Maps each PII type to its regex patterns, in priority order, and its pseudonymization function,
# which returns null for invalid values.
_PII_TYPES = {
    "email": (
        [
            _MAILBOX_PATTERN
            + r"@(?:[\p{L}\d-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}|\p{L}{2,24})"
        ],
        _pseudonymize_email,
    ),
    "iban": (
        [
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            *(
                rf"[A-Z]{{2}}\d\d(?: [A-Z\d]{{4}}){{{n}}}{suffix}"
                for n in range(7, 1, -1)
                for suffix in _IBAN_SUFFIX_PATTERNS
            ),
        ],
        _pseudonymize_iban,
    ),
    "ip_address": (
        [r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"],
        _pseudonymize_ip_address,
    ),
    "date": (
        [
            r"\d{4}(?:-\d\d?-\d\d?|/\d\d?/\d\d?|\.\d\d\.\d\d|[년年] ?\d\d?[월月] ?\d\d?(?=[일日]))",
            rf"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.| {_MONTH_PATTERN},? |-{_MONTH_PATTERN}-)\d{{4}}",
            rf"{_MONTH_PATTERN}\.? \d\d?,? \d{{4}}",
        ],
        _pseudonymize_date,
    ),
    "ssn": ([r"\d{3}-\d\d-\d{4}"], _pseudonymize_ssn),
    "card": (
        [
            r"\d{16}|[3-6]\d{12,18}",
            # In a run of five groups, skip the first if it is not a card network prefix (e.g. a year).
            r"(?!(?:[017-9]\d|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ],
        _pseudonymize_card,
    ),
    "phone": (
        [
            rf"{_AREA_CODE_PATTERN}\d{{3}}(?:[.-]\d{{4}}| \d{{4}}{_NUMBER_END_BOUNDARY})",
            rf"(?:\d{{2,3}}-\d{{4}}|\d\d-\d{{3}})-\d{{4}}{_NUMBER_END_BOUNDARY}",
            r"\+[1-9]\d{7,14}",
            *(
                rf"{_COUNTRY_AND_AREA_PATTERN}(?:[ -]\d{{2,8}}){{{n}}}{end}"
                for end in (_NUMBER_END_BOUNDARY, "")
                for n in range(4, 0, -1)
            ),
        ],
        _pseudonymize_phone,
    ),
}

# A match must not be part of a longer word or dotted number. Adjacent caseless scripts and a trailing time are allowed.
_START_BOUNDARY = r"(?<![a-z\p{Lu}\p{Ll}\d])(?<!\d\.)"
_END_BOUNDARY = r"(?:(?![\p{Lu}\p{Ll}\d]|\.\d)|(?=T\d\d:))"

(_EMAIL,), *_NUMBERED = (patterns for patterns, _ in _PII_TYPES.values())
_ANY_PII_PATTERN = rf"{_EMAIL}|(?=[A-Z\d+(])(?:{'|'.join(pattern for patterns in _NUMBERED for pattern in patterns)})"

# The match is zero-width, so candidates can overlap. The capture group extends past the longest possible value.
_CANDIDATE_PATTERN = (
    rf"{_START_BOUNDARY}(?=((?:{_ANY_PII_PATTERN}){_END_BOUNDARY}(?s:.{{0,48}})))"
)


def _first_valid_replacement(candidate: Column, key: str, backwards: bool) -> Column:
    """Return the replacement for the first valid match at the start of ``candidate``, or null if there is none.

    The result is a struct of ``kind``, the new ``value`` and the original ``length``.
    """

    def try_pii_type(
        pii_type: str, patterns: list[str], rewrite: Callable[[Column, Permute], Column]
    ) -> Column:
        secret = lit(hashlib.sha256(f"{pii_type}|{key}".encode()).hexdigest())

        def permute(digits: Column, radices: Column) -> Column:
            return let(
                radices, lambda radices: _feistel(digits, radices, secret, backwards)
            )

        def build_replacement(original: Column) -> Column:
            new_value = rewrite(original, permute).alias("value")
            return struct(
                lit(pii_type).alias("kind"),
                new_value,
                F.length(original).alias("length"),
            )

        matches = array(
            *[
                regexp_extract(candidate, rf"\A(?:{pattern}){_END_BOUNDARY}", 0)
                for pattern in patterns
            ]
        )
        replacements = transform(
            array_remove(array_distinct(matches), ""), build_replacement
        )
        return get(
            F.filter(
                replacements, lambda replacement: replacement["value"].isNotNull()
            ),
            0,
        )

    return coalesce(
        *[try_pii_type(pii_type, *rule) for pii_type, rule in _PII_TYPES.items()]
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Apply each candidate's replacement, returning a struct of the new ``text`` and the applied ``replacements``.

    When replacements overlap, only the first is applied.
    """

    def rewrite_segments(segments: Column) -> Column:
        def get_skip_length(overlap: Column, replacement: Column) -> Column:
            return when(overlap > 0, overlap).otherwise(
                coalesce(replacement["length"], lit(0))
            )

        def append_overlap(acc: Column, pos: Column) -> Column:
            remaining = get_skip_length(
                substring_index(acc, " ", -1).cast("int"), replacements[pos]
            ) - F.length(segments[pos + 1])
            return concat_ws(" ", acc, greatest(remaining, lit(0)).cast("string"))

        def build_result(overlaps: Column) -> Column:
            def rewrite_segment(replacement: Column, pos: Column) -> Column:
                suffix = substr(
                    segments[pos + 1], get_skip_length(overlaps[pos], replacement) + 1
                )
                return concat_ws(
                    "", when(overlaps[pos] == 0, replacement["value"]), suffix
                )

            applied = F.filter(
                replacements,
                lambda replacement, pos: replacement.isNotNull() & (overlaps[pos] == 0),
            )
            return struct(
                concat_ws(
                    "",
                    substr(segments[0], lit(2)),
                    transform(replacements, rewrite_segment),
                ).alias("text"),
                transform(
                    applied, lambda replacement: replacement.dropFields("length")
                ).alias("replacements"),
            )

        # Track how far an earlier match extends into each segment. A string accumulator is much cheaper
        # to copy than an array.
        encoded_overlaps = aggregate(
            transform(replacements, lambda _, pos: pos), lit("0"), append_overlap
        )
        return let(split(encoded_overlaps, " ").cast("array<int>"), build_result)

    # Prepend a space so a segment precedes the first candidate even when it starts at offset 0.
    return let(split(concat(lit(" "), text), _CANDIDATE_PATTERN), rewrite_segments)


def _rewrite_texts(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    text = col("text")
    replacements = transform(
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN)),
        lambda candidate: _first_valid_replacement(candidate, key, backwards),
    )
    unchanged = struct(
        text,
        array()
        .cast("array<struct<kind: string, value: string>>")
        .alias("replacements"),
    )
    result = let(
        replacements,
        lambda replacements: when(
            array_size(replacements) > 0, _apply_replacements(text, replacements)
        ).otherwise(unchanged),
    )
    return with_struct_fields(docs, result, ["text", "replacements"])


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replacements``, listing each ``kind`` and new ``value`` in order.

    Supports card numbers, IBANs, phone numbers, US social security numbers, IPv4 addresses, dates and email
    local parts in any script. Matches that fail validation are left unchanged. When two valid values overlap,
    the first is replaced. Null text stays null and has no replacements. Each row is processed independently
    and in full, at any length and without a shuffle, so IDs and duplicate rows do not affect the result.

    A value may map to itself with probability 1/N, where N is the number of possible values in its format.
    Secrets derived from the key appear in the query plan, so protect plans and event logs as you would the key.
    """
    return _rewrite_texts(docs, key, backwards=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key; ``replacements`` then lists the original values.

    This can fail only when a value overlaps an invalid match of another PII type and its pseudonym
    happens to make that match valid.
    """
    return _rewrite_texts(docs, key, backwards=True)
