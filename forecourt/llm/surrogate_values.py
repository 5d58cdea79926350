"""Generates a surrogate for an entity from a secret key, preserving its type, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Callable, Mapping, Sequence

from forecourt.llm.entities import iban_remainder, luhn_remainder

Pick = Callable[[Sequence], str]

# Consonants and vowels used to generate surnames, by script.
ALPHABETS = {
    "latin": ("bdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδκλμνπρτφ", "αεηιο"),
}

# Gendered surname suffixes, which are preserved in the surrogate.
GENDERED_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ova",
    "ska",
    "ov",
    "ski",
    "ου",
    "ος",
    "ης",
)

# After this many collisions, assume the format's value space is nearly exhausted and add one character per retry.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4

_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class SurrogateGenerator:
    """Derives candidate surrogates from a secret key, so a guessed original cannot be verified without the key."""

    def __init__(
        self, key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
    ) -> None:
        self._key, self._next_given_name = key, {}
        # Map given names through a keyed cyclic permutation per script and gender, which rules out collisions.
        for group, names in given_names.items():
            cycle = sorted(
                {name.lower() for name in names} - self._next_given_name.keys(),
                key=self._digest,
            )
            if len(cycle) == 1:
                raise ValueError(f"{group} needs at least two given names of its own")
            self._next_given_name |= zip(cycle, cycle[1:] + cycle[:1])

    def propose(self, kind: str, value: str, attempt: int) -> str:
        """Return a candidate surrogate, normalized for ``kind``. Each attempt resamples, except for given names."""
        if kind == "given_name":
            return self._next_given_name[value]
        extra = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
        stream = hashlib.shake_256(self._digest(f"{kind}:{attempt}:{value}")).digest(
            4 * (len(value) + extra + 8)
        )
        random_ints = (
            int.from_bytes(stream[start : start + 4])
            for start in range(0, len(stream), 4)
        )
        return _GENERATORS[kind](
            value, lambda choices: str(choices[next(random_ints) % len(choices)]), extra
        )

    def _digest(self, text: str) -> bytes:
        return hmac.digest(self._key, text.encode(), "sha256")


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalization of the original mention to a surrogate."""
    if kind in ("given_name", "surname"):
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "email":
        cased = (
            new.upper() if old.isupper() else new
            for old, new in zip(original, surrogate)
        )
        return "".join(cased) + surrogate[len(original) :]
    if kind in ("ipv4", "secret"):
        return surrogate
    preserved_char = "0" if kind == "ipv6" else ""
    chars = (
        char
        for char in (surrogate.upper() if original.isupper() else surrogate)
        if char != preserved_char
    )
    return "".join(
        [
            *(
                next(chars) if old.isalnum() and old != preserved_char else old
                for old in original
            ),
            *chars,
        ]
    )


def _get_alphabet(letter: str) -> tuple[str, str]:
    """Return the consonants and vowels of a letter's script. Unlisted scripts fall back to nearby code points."""
    script = unicodedata.name(letter, "latin").split()[0].lower()
    if script in ALPHABETS:
        return ALPHABETS[script]
    block = map(chr, range(ord(letter) & ~0x3F, (ord(letter) | 0x3F) + 1))
    fallback_chars = "".join(char for char in block if char.isalnum()).lower()
    return fallback_chars, fallback_chars


def _generate_same_format(value: str, pick: Pick, extra: int = 0) -> str:
    """Replace digits with digits and letters with letters of the same case and script. Hex strings remain hex."""
    is_hex = len(value) >= 8 and all(char in string.hexdigits for char in value)

    def replace_char(char: str) -> str:
        if char in string.digits:
            return pick(string.digits)
        if not char.isalnum():
            return char
        letter = pick("abcdef" if is_hex else "".join(_get_alphabet(char)))
        return letter.upper() if char.isupper() else letter

    return "".join(map(replace_char, value + "0" * extra))


def _generate_email(value: str, pick: Pick, extra: int) -> str:
    prefix, tld = value.rsplit(".", 1)
    return f"{_generate_same_format(prefix, pick, extra)}.{tld}"


def _generate_phone(value: str, pick: Pick, extra: int) -> str:
    return (value[0] if value[0] == "0" else pick("23456789")) + _generate_same_format(
        value[1:], pick, extra
    )


def _generate_card(value: str, pick: Pick, extra: int) -> str:
    payload = value[:2] + _generate_same_format(value[2:-1], pick, extra)
    return payload + str(-luhn_remainder(f"{payload}0") % 10)


def _generate_iban(value: str, pick: Pick, extra: int) -> str:
    country = value[:2]
    account = _generate_same_format(value[4:], pick, extra)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_ipv4(value: str, pick: Pick, extra: int) -> str:
    fallback_range = range(256 << (extra // 16))
    return ".".join(
        pick(fallback_range if extra else _OCTETS_BY_WIDTH[len(octet)])
        for octet in value.split(".")
    )


def _generate_ipv6(value: str, pick: Pick, extra: int) -> str:
    """Generate an IPv6 address, preserving the first group (the address type) and zeros (omitted in short forms)."""
    digits = value[4:] + "1" * extra
    return value[:4] + "".join(
        old if old == "0" else pick("abcdef" if old > "9" else "123456789")
        for old in digits
    )


def _generate_surname(value: str, pick: Pick, extra: int) -> str:
    suffix = next(
        (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)), ""
    )
    stem = value.removesuffix(suffix) + value[0] * extra
    alphabet = _get_alphabet(value[0])
    return (
        "".join(
            pick(alphabet[i % 2]) if old.isalpha() else old
            for i, old in enumerate(stem)
        )
        + suffix
    )


_GENERATORS: dict[str, Callable[[str, Pick, int], str]] = {
    "email": _generate_email,
    "phone": _generate_phone,
    "card": _generate_card,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "mac": _generate_same_format,
    "ssn": _generate_same_format,
    "secret": _generate_same_format,
    "surname": _generate_surname,
}
