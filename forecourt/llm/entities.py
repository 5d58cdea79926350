"""Detects personally identifiable information (PII) and credentials in text."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

# Common given names by script and gender. Pass longer lists of your own for better recall.
GIVEN_NAMES: Mapping[tuple[str, str], Sequence[str]] = {
    ("latin", "female"): (
        "alice anna barbara camille carmen chloé claire elena elizabeth emily emma hannah isabel jane jennifer julia"
        " katharina laura linda lucía maria marie mary olivia patricia sabine sarah sofía sophie susan"
    ).split(),
    ("latin", "male"): (
        "andreas antonio carlos daniel david diego françois george hans henry jacques james javier john josé juan"
        " jürgen klaus louis lukas michael miguel paul peter pierre richard robert stefan thomas william"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (
        "greek",
        "female",
    ): "άννα βασιλική δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}

# Honorifics. A capitalised word that follows one is treated as a surname.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)

# Prefixes that identify the credential type. They are not secret and are left unchanged.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsur]_|xox[abp]-|sk-|[sp]k_(?:live|test)_"
_WEB_TOKEN_PREFIX = "eyJ"
_ANY_PREFIX = rf"(?:(?:{_KEY_PREFIXES}|{_WEB_TOKEN_PREFIX})(?=[\w-]{{16}}))?"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
_ASSIGNMENT = r"[\"']? ?(?:= ?[\"']?|: ?[\"']|: ?(?=\S{0,64}\d))"
_BASE64 = r"[A-Za-z\d+/=]"
_HEX = "[0-9A-Fa-f]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"


class Mention(NamedTuple):
    """An entity span in code point offsets. ``value`` is normalised, so it is the same for every spelling."""

    start: int
    end: int
    kind: str
    value: str


class _DetectionRule(NamedTuple):
    """A regex rule. ``pattern`` captures the value in group 1; ``cue`` is a prefilter that every match contains."""

    kind: str
    cue: str
    pattern: str
    normalise: Callable[[str], str] = str
    is_valid: Callable[[str], bool] = bool


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _has_digit(value: str) -> bool:
    return any(map(str.isdigit, value))


def _normalize_ipv6(written: str) -> str:
    """Return an IPv6 address as 32 hex digits, or an empty string if it is invalid."""
    try:
        return ipaddress.IPv6Address(written).packed.hex()
    except ValueError:
        return ""


# Overlapping matches are resolved by earliest start, then longest match, then rule order.
_DETECTION_RULES = (
    _DetectionRule(
        "email",
        r"\S@\S",
        r"(?u)([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
        str.lower,
    ),
    _DetectionRule(
        "secret",
        rf"(?:{_KEY_PREFIXES})[\w-]{{16}}",
        rf"\b(?:{_KEY_PREFIXES})([\w-]{{16,}})",
    ),
    _DetectionRule(
        "secret",
        rf"(?i:{_SECRET_NAMES})[\"']? ?[=:]",
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT}{_ANY_PREFIX}([^\s\"',;&]{{5,}}[^\s\"',;&.)])",
        is_valid=lambda value: any(map(str.isalnum, value)),
    ),
    _DetectionRule(
        "secret",
        rf"{_WEB_TOKEN_PREFIX}[\w-]{{4}}",
        rf"\b{_WEB_TOKEN_PREFIX}([\w-]{{16,}}+(?:\.[\w-]{{8,}}+){{2}})",
    ),
    _DetectionRule(
        "secret",
        r"Bearer \S{20}",
        rf"\bBearer {_ANY_PREFIX}([\w.~+/-]{{15,}}[\w~+/-])",
        is_valid=_has_digit,
    ),
    _DetectionRule(
        "secret",
        "PRIVATE KEY-----",
        rf"BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----\s*+((?:\s*+{_BASE64}{{32,}}+)++(?:\s++{_BASE64}++(?=\s*+-----END))?)",
    ),
    _DetectionRule(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _strip_non_alphanumeric,
        lambda value: len(value) >= 15 and iban_remainder(value) == 1,
    ),
    _DetectionRule(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?<!\w|\d[.-])([2-6]\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{4,5}))\b",
        _strip_non_alphanumeric,
        lambda value: luhn_remainder(value) == 0,
    ),
    _DetectionRule(
        "ssn",
        r"\d-\d\d-\d{4}",
        r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])",
        _strip_non_alphanumeric,
    ),
    _DetectionRule(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        rf"(?<!\w|\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)",
    ),
    _DetectionRule(
        "ipv6",
        rf"{_HEX}{{4}}:{_HEX}{{0,4}}:",
        rf"(?<!\w)({_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{2,7}})(?!\w|[:.]\d)",
        _normalize_ipv6,
    ),
    _DetectionRule(
        "mac",
        rf"[:-]{_HEX}{{2}}[:-]{_HEX}{{2}}[:-]",
        rf"(?<![\w-]|\b{_HEX}{{2}}:)({_HEX}{{2}}([:-])(?:{_HEX}{{2}}\2){{4}}{_HEX}{{2}})(?!\w|\2{_HEX})",
        lambda written: _strip_non_alphanumeric(written).lower(),
    ),
    _DetectionRule(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<!\w)(?:\+1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
        _strip_non_alphanumeric,
    ),
    _DetectionRule(
        "phone",
        r"\+\d",
        r"(?<!\w)\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?(\(?\d(?:\)?[ .-]?\(?\d){6,11})\b",
        _strip_non_alphanumeric,
    ),
)


class PiiDetector:
    """Detects emails, phone, card, account and social security numbers, network addresses, credentials and names.

    A person's name is a listed given name or a title, followed by a capitalised word. Once a name is detected,
    standalone occurrences of its parts in the same text are also reported as mentions.
    """

    def __init__(
        self, given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES
    ) -> None:
        self._given = {name.lower() for names in given_names.values() for name in names}
        name_regex = "|".join(
            regex.escape(name.title(), special_only=True)
            for name in sorted(self._given)
        )
        self._person_cue = rf"(?:{'|'.join(TITLES)})\.? \p{{Lu}}" + (
            rf"|(?:{name_regex}) \p{{Lu}}" if name_regex else ""
        )
        self._patterns = [
            regex.compile(rule.pattern, 0 if "(?u)" in rule.pattern else regex.ASCII)
            for rule in _DETECTION_RULES
        ]
        self._capitalised = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,30}})\b")

    @property
    def cues(self) -> list[str]:
        """RE2 prefilter patterns, one per rule plus one for names. A search can be skipped if its cue is absent."""
        return [*(rule.cue for rule in _DETECTION_RULES), self._person_cue]

    def mentions(
        self, text: str, cue_flags: Sequence[bool] | None = None
    ) -> list[Mention]:
        """Return non-overlapping mentions in text order. ``cue_flags`` marks which ``cues`` matched, if known."""
        *rule_flags, has_person_cue = (
            [True] * len(self.cues) if cue_flags is None else cue_flags
        )
        candidates = [
            Mention(*match.span(1), rule.kind, value)
            for rule, pattern, has_cue in zip(
                _DETECTION_RULES, self._patterns, rule_flags, strict=True
            )
            if has_cue
            for match in pattern.finditer(text)
            if rule.is_valid(value := rule.normalise(match[1]))
        ]
        candidates += self._people(text) if has_person_cue else []
        non_overlapping: list[Mention] = []
        for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        return non_overlapping

    def _people(self, text: str) -> Iterator[Mention]:
        words = list(self._capitalised.finditer(text))
        name_parts = set()
        for first, second in zip(words, words[1:]):
            separator = text[first.end() : second.start()]
            if first[0].isupper() or second[0].isupper() or second[0] in TITLES:
                continue
            if first[0] in TITLES and separator in (" ", ". "):
                name_parts.add(second[0].lower())
            elif first[0].lower() in self._given and separator == " ":
                name_parts |= {first[0].lower(), second[0].lower()}
        for word in words:
            if (value := word[0].lower()) in name_parts:
                yield Mention(
                    *word.span(),
                    "given_name" if value in self._given else "surname",
                    value,
                )
