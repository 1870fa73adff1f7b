"""PII entity types: the pattern that detects each one and the generator for its surrogates.

A *mention* is a matched span of text. Its *value* is the mention with formatting and case
normalized, so all variants of an entity share one value. Everything here is a column expression.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.llm.steps import bind

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Giulia "
        "Hannah Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria "
        "Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Alejandro Andrew Antonio Bob Carlos Charles Daniel David François Friedrich George "
        "Giovanni Jacques James Javier John José Joseph Juan Klaus Luis Matthew Michael Miguel "
        "Oliver Paul Peter Pierre Rahul Richard Robert Thomas William Wolfgang"
    ),
    ("Cyrillic", "female"): (
        "Анна Галина Дарина Елена Ірина Катерина Людмила Марія Наталія Оксана Олена Ольга "
        "Світлана Тетяна Юлія"
    ),
    ("Cyrillic", "male"): (
        "Андрій Богдан Василь Володимир Дмитро Иван Іван Максим Микола Олег Олександр Павло "
        "Петро Сергій Тарас"
    ),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
# Titles that precede a surname, and gendered surname suffixes, which surrogates preserve.
TITLES = (
    r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.|Mr|Mrs|Miss|Herr|Frau|Monsieur|Madame|[Пп]ані?)"
)
_GENDERED_ENDING = (
    r"(?<=..)(?:ová|sk[ai]|[оеє]ва?|[іи]на?|ськ(?:а|ий)|ск(?:ая|ий)|ος|ου|ης)$"
)
# Name particles that may precede a surname.
PARTICLES = r"(?:von|van|de|del|den|der|di|da|la)"
# European country codes supported by IBAN detection.
_IBAN_COUNTRIES = (
    "AD|AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IS|IT|LI|LT|LU|LV|MC|MT|NL|NO|PL|PT|RO|"
    "SE|SI|SK|SM|TR|UA"
)

# A character's replacement comes from the first alphabet that contains it. Vowels and consonants
# are separate alphabets so that surrogates stay pronounceable.
_LETTERS = (
    "aeiou bcdfghjklmnpqrstvwxyz àáâãäåèéêëìíîïòóôõöùúûü çñčćłńřśšźżž "
    "аеиоуюя бвгджзклмнпрстфхцчшщ ієї ыэё αεηιουω άέήίόύώ βγδζθκλμνξπρτφχψ"
)
_ALPHABETS = f"0123456789 {_LETTERS} {_LETTERS.upper()}"
_HEXADECIMAL = "0123456789 abcdef ABCDEF"

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD = r"\p{Lu}\p{Ll}\p{L}*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# The first hextet of a public, private or link-local IPv6 address.
_IPV6_RANGE = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-)"
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_SECRET_CHARACTER = r"[A-Za-z0-9_/+-]"


@dataclass(frozen=True)
class SurrogateSampler:
    """Keyed pseudorandom sampler for one attempt at generating a surrogate.

    `slack` is the number of extra characters to append when the format has too few unused values.
    """

    secret: str
    attempt: int = 0
    slack: int = 0

    def seed(self, value: Column) -> Column:
        """Return a keyed hash of `value` that cannot be computed or reversed without the secret."""
        inner_key, outer_key = (
            F.lit(self.subkey(f"{side} {self.attempt}")) for side in ("in", "out")
        )
        return F.sha2(F.concat(outer_key, F.sha2(F.concat(inner_key, value), 256)), 256)

    def subkey(self, purpose: str) -> str:
        return hmac.new(
            self.secret.encode(), purpose.encode(), hashlib.sha256
        ).hexdigest()

    def like(
        self, template: Column, value: Column, alphabets: Column | str = _ALPHABETS
    ) -> Column:
        """Generate text with `template`'s character classes and punctuation, seeded by `value`."""
        alphabet_array = F.split(F.lit(alphabets), " ")
        characters = F.split(
            F.concat(template, F.repeat(F.right(template, F.lit(1)), self.slack)), ""
        )

        def replace_character(character: Column, random_int: Column) -> Column:
            matching = F.filter(
                alphabet_array, lambda alphabet: alphabet.contains(character)
            )
            candidates = F.transform(
                matching, lambda a: F.substr(a, random_int % F.length(a) + 1, F.lit(1))
            )
            return F.coalesce(
                F.get(candidates, 0), _nearby_letter(character, random_int)
            )

        def sample_characters(seed: Column) -> Column:
            return F.transform(
                characters,
                lambda c, index: replace_character(c, _seeded_int(seed, index)),
            )

        return F.array_join(bind(self.seed(value), sample_characters), "")


def _seeded_int(seed: Column, index: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, index), 33).cast("int")


def _nearby_letter(character: Column, random_int: Column) -> Column:
    """For caseless scripts, pick a letter from the same 16-code-point range as `character`."""
    code_point = F.shiftleft(F.shiftright(F.ascii(character), 4), 4) + random_int % 16
    nearby = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(
        character.rlike(r"\p{Lo}") & nearby.rlike(r"\p{Lo}"), nearby
    ).otherwise(character)


def _identity(text: Column) -> Column:
    return text


def _keep_surrogate_format(written: Column, surrogate: Column) -> Column:
    return surrogate


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _normalize_alphanumeric(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"\P{Alnum}", ""))


def _match_layout(written: Column, symbols: Column) -> Column:
    """Format `symbols` with the separators (brackets, spaces, dashes) used in `written`."""
    separators = F.split(written, r"\p{Alnum}")
    interleaved = F.zip_with(
        separators,
        F.split(symbols, ""),
        lambda sep, symbol: F.concat_ws("", sep, symbol),
    )
    return F.array_join(interleaved, "")


def _match_case(written: Column, lowered: Column) -> Column:
    """Uppercase `lowered` at the positions where `written` is uppercase."""

    def copy_case(original: Column, letter: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(letter)).otherwise(letter)

    return F.array_join(
        F.zip_with(F.split(written, ""), F.split(lowered, ""), copy_case), ""
    )


def _match_layout_and_case(written: Column, lowered: Column) -> Column:
    return _match_case(written, _match_layout(written, lowered))


def _generate_same_format(value: Column, draw: SurrogateSampler) -> Column:
    return draw.like(value, value)


def _generate_hexadecimal(value: Column, draw: SurrogateSampler) -> Column:
    return draw.like(value, value, _HEXADECIMAL)


def _generate_secret(value: Column, draw: SurrogateSampler) -> Column:
    alphabets = F.when(value.rlike(r"^\p{XDigit}+$"), _HEXADECIMAL).otherwise(
        _ALPHABETS
    )
    return draw.like(value, value, alphabets)


def _generate_email(value: Column, draw: SurrogateSampler) -> Column:
    """Generate an email address, mapping each domain consistently and preserving its TLD."""
    host, tld = (F.regexp_extract(value, r"@(.*)(\.[^.]+)$", group) for group in (1, 2))
    local_part = draw.like(F.substring_index(value, "@", 1), value)
    return F.concat(
        local_part, F.lit("@"), SurrogateSampler(draw.secret).like(host, host), tld
    )


def _generate_ip_address(value: Column, draw: SurrogateSampler) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless `slack` is nonzero."""

    def generate_octet(written: Column, index: Column) -> Column:
        low = F.lit([0, 10, 100])[F.length(written) - 1] if not draw.slack else F.lit(0)
        span = (
            F.lit([10, 90, 156])[F.length(written) - 1]
            if not draw.slack
            else F.lit(256)
        )
        return (low + _seeded_int(draw.seed(value), index) % span).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, draw: SurrogateSampler) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""
    middle = F.substr(value, F.lit(2), F.length(value) - 2)
    payload = F.concat(F.left(value, F.lit(1)), draw.like(middle, value))

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def with_check_digit(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))

    return bind(payload, with_check_digit)


def _generate_iban(value: Column, draw: SurrogateSampler) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(value, F.lit(2))

    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return F.concat(remainder, F.conv(symbol, 36, 10)).cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        symbols = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(symbols, F.lit(0), update_remainder)
        return F.concat(country, F.format_string("%02d", check_digits), account)

    return bind(draw.like(F.substr(value, F.lit(5)), value), with_check_digits)


def _generate_surname(value: Column, draw: SurrogateSampler) -> Column:
    stem = F.regexp_replace(value, _GENDERED_ENDING, "")
    return F.concat(
        draw.like(stem, value), F.regexp_extract(value, _GENDERED_ENDING, 0)
    )


@dataclass(frozen=True)
class EntityType:
    """Detection and replacement rules for one type of PII.

    `pattern` matches a mention, and `lead` matches its non-sensitive prefix, which is preserved.
    `value` normalizes the rest, `surrogate` generates a replacement value, and `write` applies the
    original formatting to that replacement.
    """

    name: str
    pattern: str
    surrogate: Callable[[Column, SurrogateSampler], Column] = _generate_same_format
    value: Callable[[Column], Column] = _identity
    write: Callable[[Column, Column], Column] = _keep_surrogate_format
    lead: str = ""


# If several patterns match at the same position, the first listed takes precedence.
REGEX_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email,
        F.lower,
        _match_case,
    ),
    EntityType(
        "secret",
        rf"{_ASSIGNMENT}(?={_SECRET_CHARACTER}*\d){_SECRET_CHARACTER}{{7,}}"
        rf"|{_KEY_PREFIX}[A-Za-z0-9]{{16,}}",
        _generate_secret,
        lead=f"(?:{_ASSIGNMENT})?{_KEY_PREFIX}?",
    ),
    EntityType(
        "ip_address",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        _generate_ip_address,
    ),
    EntityType(
        "ipv6_address",
        rf"{_IPV6_RANGE}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        _generate_hexadecimal,
        F.lower,
        _match_case,
        lead=_IPV6_RANGE,
    ),
    EntityType(
        "mac_address",
        # Skip dash-separated values without letters, which are more likely to be timestamps.
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?!(?:-\d\d){5})(?:-\p{XDigit}{2}){5})",
        _generate_hexadecimal,
        _normalize_alphanumeric,
        _match_layout_and_case,
    ),
    EntityType(
        "bank_account",
        rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_COUNTRIES})\d\d(?=(?: ?[A-Z\d]){{11}}) ?[A-Z\d]{{4}}"
        r"(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d{1,3})?",
        _generate_iban,
        _normalize_alphanumeric,
        _match_layout_and_case,
    ),
    EntityType(
        "card",
        r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
        _generate_card_number,
        _extract_digits,
        _match_layout,
    ),
    EntityType(
        "national_id", r"\d{3}-\d{2}-\d{4}", value=_extract_digits, write=_match_layout
    ),
    EntityType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?![.-]\d)",
        value=_extract_digits,
        write=_match_layout,
        lead=r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)",
    ),
)
SURNAME = EntityType("surname", NAME_WORD, _generate_surname, F.lower, _match_case)


def build_given_name_type(name_lists: Mapping[object, str]) -> EntityType:
    """Build the given-name type, which applies a secret-keyed cyclic permutation to each list."""

    def generate_given_name(value: Column, draw: SurrogateSampler) -> Column:
        cycles = [
            sorted(set(names.split()), key=draw.subkey) for names in name_lists.values()
        ]
        replacements = {
            a: b for cycle in cycles for a, b in zip(cycle, cycle[1:] + cycle[:1])
        }
        return F.str_to_map(
            F.lit(",".join(f"{a}:{b}" for a, b in replacements.items()))
        )[value]

    names = [name for name_list in name_lists.values() for name in name_list.split()]
    if len(set(names)) < len(names) or any(
        len(name_list.split()) < 2 for name_list in name_lists.values()
    ):
        raise ValueError(
            "every list needs two given names, and no name may be listed twice"
        )
    return EntityType(
        "given_name", "|".join(map(re.escape, names)), generate_given_name
    )
