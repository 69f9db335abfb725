"""Pure-Python reference pseudonymizer for a few formats of each PII type, using brute-force longest matching."""

import calendar
import hashlib
import re
import string


def feistel(digits, radices, pii_type, key):
    secret = hashlib.sha256(f"{pii_type}|{key}".encode()).hexdigest()
    digits = list(digits)
    for round_no in range(10):
        round_input = [list(radices), digits[1 - round_no % 2 :: 2]]
        for pos in range(round_no % 2, len(digits), 2):
            digest = hashlib.sha256(
                f"{secret}|{round_no}|{pos}|{round_input}".encode()
            ).hexdigest()
            digits[pos] = (digits[pos] + int(digest[:15], 16)) % radices[pos]
    return digits


def _permute_values(values, domains, *secret):
    """Permute values within their domains. Raise ValueError if a value is outside its domain."""
    digits = feistel(
        [domain.index(value) for domain, value in zip(domains, values)],
        [*map(len, domains)],
        *secret,
    )
    return [domain[digit] for domain, digit in zip(domains, digits)]


def _replace_numbers(value, pattern, replacements):
    replacements = iter(replacements)
    return re.sub(
        pattern, lambda match: str(next(replacements)).zfill(len(match[0])), value
    )


def _extract_numbers(value, pattern=r"\d+"):
    return [int(number) for number in re.findall(pattern, value)]


def _luhn_checksum(digits):
    return (
        sum(sum(divmod(digit * (2 - pos % 2), 10)) for pos, digit in enumerate(digits))
        % 10
    )


def _pseudonymize_card(value, *secret):
    digits = _extract_numbers(value, r"\d")
    luhn_order = sorted(range(10), key=lambda digit: _luhn_checksum([digit]))
    domains = [
        [n] if pos < 2 or pos % 4 == 3 else (luhn_order, range(10))[pos % 2]
        for pos, n in enumerate(digits)
    ]
    permuted = _permute_values(digits, domains, *secret)
    for start in range(0, 16, 4):
        permuted[start + 3] = (
            _luhn_checksum(digits[start : start + 4])
            - _luhn_checksum(permuted[start : start + 3])
        ) % 10
    return _luhn_checksum(digits) == 0 and _replace_numbers(value, r"\d", permuted)


def _pseudonymize_phone(value, *secret):
    digits = _extract_numbers(value, r"\d")
    return 10 <= len(digits) <= 15 and _replace_numbers(
        value,
        r"\d",
        digits[:-10] + _permute_values(digits[-10:], [range(10)] * 10, *secret),
    )


def _pseudonymize_ssn(value, *secret):
    domains = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    return _replace_numbers(
        value, r"\d+", _permute_values(_extract_numbers(value), domains, *secret)
    )


def _pseudonymize_ip_address(value, *secret):
    domains = [
        [n for n in range(256) if len(str(n)) == len(octet)]
        for octet in value.split(".")
    ]
    return _replace_numbers(
        value, r"\d+", _permute_values(_extract_numbers(value), domains, *secret)
    )


def _pseudonymize_date(value, *secret):
    year, month, day = _extract_numbers(value)
    days = next(
        days for days in (range(1, 10), range(10, 13), range(13, 32)) if day < days.stop
    )
    months = next(
        months
        for months in ([5], [10, 11, 12], [1, 2, 3, 4, 6, 7, 8, 9])
        if month in months
    )
    while True:
        domains = [range(10), range(190, 210), days, months]
        units, decade, day, month = _permute_values(
            [year % 10, year // 10, day, month], domains, *secret
        )
        if day <= calendar.monthrange(year := 10 * decade + units, month)[1]:
            return _replace_numbers(value, r"\d+", [year, month, day])


def _pseudonymize_alphanumeric(value, *secret):
    chars = re.findall(r"[^\W_]", value)
    alphabets = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
    domains = [alphabet for char in chars for alphabet in alphabets if char in alphabet]
    return _replace_numbers(value, r"[^\W_]", _permute_values(chars, domains, *secret))


def _pseudonymize_email(value, *secret):
    local_part, domain = value.split("@")
    return f"{_pseudonymize_alphanumeric(local_part, *secret)}@{domain}"


def build_belgian_iban(account):
    return f"BE{98 - int(''.join(str(int(char, 36)) for char in account.replace(' ', '') + 'BE00')) % 97:02}{account}"


def _pseudonymize_iban(value, *secret):
    return build_belgian_iban(value[4:]) == value and build_belgian_iban(
        _pseudonymize_alphanumeric(value[4:], *secret)
    )


_PII_TYPES = {
    "email": (r"[\w.]+@example\.com", _pseudonymize_email),
    "iban": (r"BE\d\d( \d{4}){3}", _pseudonymize_iban),
    "ip_address": (r"\d+\.\d+\.\d+\.\d+", _pseudonymize_ip_address),
    "date": (r"\d{4}-\d\d-\d\d", _pseudonymize_date),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "card": (r"[3-6]\d{3}( ?\d{4}){3}", _pseudonymize_card),
    "phone": (r"\d{3}-\d{3}-\d{4}|\+\d\d( \d{2,4})+", _pseudonymize_phone),
}


def reference_pseudonymize(text, key):
    starts, ends = (
        [match.start() for match in re.finditer(boundary, text)]
        for boundary in (r"(?<!\S)\S", r"(?<=\S)(?!\S)")
    )
    cursor, result = 0, ""
    for start in starts:
        for value in (text[start:end] for end in reversed(ends)):
            for pii_type, (pattern, pseudonymize) in _PII_TYPES.items():
                if (
                    start >= cursor
                    and re.fullmatch(pattern, value)
                    and (pseudonym := pseudonymize(value, pii_type, key))
                ):
                    cursor, result = (
                        start + len(value),
                        result + text[cursor:start] + pseudonym,
                    )
    return result + text[cursor:]
