"""PII entity types, with their detection patterns and format-preserving surrogate generation.

All expressions use built-in functions. A mention is an entity as it appears in a text. Its value
is the normalised form shared by all mentions of that entity.
"""

import hmac
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdesk.llm.common.expressions import let

# Common given names, by gender and script. A name is replaced by another from the same list.
GIVEN_NAMES: Mapping[str, Sequence[str]] = {
    "female, Latin": (
        "Alice Ana Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah"
        " Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia"
        " Patricia Priya Sarah Sophie Susan"
    ).split(),
    "male, Latin": (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John"
        " José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Paul Peter"
        " Pierre Richard Robert Stefan Thomas William"
    ).split(),
    "female, Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    "male, Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    "female, Greek": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "male, Greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
# Honorifics that mark the following capitalised word as a name.
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Sra?|Srta|Mme|Mlle)\.?|Miss|Herr|Frau|Señora?|Madame|Monsieur|г-н|г-жа"
# Name suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDINGS = "ov[aá]?|eva?|sk[aiy]|[ое]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου|[aoаяαη]"

# A character is replaced by one from the first alphabet whose pattern it matches.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áäéèíóöúü",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEXADECIMAL = {"[0-9a-f]": "0123456789abcdef"}

# Caseless scripts don't use spaces either, so their letters count as word boundaries.
_ALNUM = r"\p{Ll}\p{Lu}0-9"
WORD_START = f"(?<![{_ALNUM}])"
_WORD_END = f"(?![{_ALNUM}])"
NAME_WORD = rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?{_WORD_END}"
_NUMBER_START = r"(?<![0-9]\.)"
_NUMBER_END = rf"(?![{_ALNUM}]|\.[0-9])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEXTET = "[0-9a-fA-F]{1,4}"
# Country calling codes have one, two or three digits, depending on the zone.
_CALLING_CODE = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."


def _identity(drawn: Column, _seed: Column) -> Column:
    return drawn


@dataclass(frozen=True)
class EntityType:
    """Detection and surrogate generation rules for one entity type.

    ``parts`` splits a value into three groups, of which only the middle is randomised. ``finish``
    then restores format constraints such as check digits. For a ``grouped`` type, normalisation
    strips the separators. Only values that pass ``check`` count as entities.
    """

    name: str
    pattern: str
    parts: str = "^()(.*)()$"
    grouped: bool = False
    hexadecimal: bool = False
    check: Callable[[Column], Column] | None = None
    finish: Callable[[Column, Column], Column] = _identity

    def value(self, mention: Column) -> Column:
        """Lower-case a mention; if grouped, also strip separators and add a missing calling code."""
        if not self.grouped:
            return F.lower(mention)
        with_calling_code = F.regexp_replace(
            mention, r"^(?=\(?[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}$)", "1"
        )
        return F.lower(F.regexp_replace(with_calling_code, r"\W", ""))

    def fits(self, mention: Column) -> Column:
        """Return whether the entire ``mention`` is a valid entity of this type."""
        matches_pattern = mention.rlike(rf"\A(?:{self.pattern})\z")
        return (
            F.when(matches_pattern, self.check(self.value(mention)))
            if self.check
            else matches_pattern
        )

    def draw(self, value: Column, seed: Column) -> Column:
        """Generate a surrogate in the same format as ``value``, deterministically from ``seed``."""
        prefix, middle, suffix = (
            F.regexp_extract(value, self.parts, group) for group in (1, 2, 3)
        )
        replacement = randomize_characters(
            middle, seed, _HEXADECIMAL if self.hexadecimal else _ALPHABETS
        )
        return let(
            F.concat(prefix, replacement, suffix),
            lambda surrogate: self.finish(surrogate, seed),
        )


def randomize_characters(
    text: Column, seed: Column, alphabets: Mapping[str, str] = _ALPHABETS
) -> Column:
    """Replace each digit, vowel and consonant with one of the same character class and script."""

    def replace_char(char: Column, index: Column) -> Column:
        candidates = [
            F.when(char.rlike(pattern), letters)
            for pattern, letters in alphabets.items()
        ]
        return let(
            F.coalesce(*candidates, char),
            lambda alphabet: F.substring(
                alphabet, F.pmod(F.hash(seed, index), F.length(alphabet)) + 1, 1
            ),
        )

    return F.array_join(F.transform(_characters(text), replace_char), "")


def match_mention_format(
    mention: Column, value: Column, surrogate: Column, grouped: Column
) -> Column:
    """Format the ``surrogate`` of ``value`` with the separators or capitalisation of ``mention``."""

    def substitute_char(char: Column, index: Column) -> Column:
        n_remaining = F.regexp_count(F.substr(mention, index + 2), F.lit(r"\w"))
        replacement = F.upper(F.substring(surrogate, F.length(value) - n_remaining, 1))
        return F.when(char.rlike(r"\w"), replacement).otherwise(char)

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    chars = _characters(mention)
    overflow = F.substr(surrogate, F.length(value) + 1)
    with_separators = F.concat(
        F.array_join(F.transform(chars, substitute_char), ""), overflow
    )
    with_case = F.array_join(F.zip_with(chars, _characters(surrogate), match_case), "")
    return F.when(grouped, with_separators).otherwise(with_case)


def rotate_given_names(
    given_names: Mapping[str, Sequence[str]], key: str
) -> dict[str, str]:
    """Map each lower-cased name to the next in its list, in a cyclic order determined by ``key``.

    A name belongs to the first list that contains it. A list with only one name yields no mapping.
    """
    successors: dict[str, str] = {}
    for names in given_names.values():
        unmapped = {name.lower() for name in names} - successors.keys()
        ordered = sorted(
            unmapped,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(ordered) > 1:
            successors |= dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    return successors


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(_characters(F.reverse(digits)), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _with_luhn_check_digit(card: Column, _seed: Column) -> Column:
    payload = F.left(card, F.length(card) - 1)
    check_digit = F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10))
    return F.concat(payload, check_digit.cast("string"))


def _iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder, with the first four characters last and A-Z as 10-35."""
    chars = _characters(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))))
    return F.aggregate(
        chars,
        F.lit(0),
        lambda remainder, char: F.concat(
            remainder.cast("string"), F.conv(char, 36, 10)
        ).try_cast("int")
        % 97,
    )


def _with_iban_check_digits(iban: Column, _seed: Column) -> Column:
    check_digits = 98 - _iban_remainder(F.overlay(iban, F.lit("00"), 3))
    return F.overlay(iban, F.format_string("%02d", check_digits), 3)


def _unicast_address(_drawn: Column, seed: Column) -> Column:
    octets = [
        F.pmod(F.hash(seed, F.lit(n)), F.lit(254 if n else 223)) + 1 for n in range(4)
    ]
    return F.format_string("%d.%d.%d.%d", *octets)


NAME_ENTITY_TYPE = EntityType(
    "name", NAME_WORD, parts=f"^()(.{{2,}}?)((?:{_GENDERED_ENDINGS})?)$"
)

# Entity types detectable by their format alone, in matching order.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@"
        rf"(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,63}}",
        parts=r"^()(.*)(\.[^.]+)$",
    ),
    EntityType(
        "ipv4",
        rf"{_NUMBER_START}(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}",
        finish=_unicast_address,
    ),
    EntityType(
        "ipv6",
        f"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}){_WORD_END}",
        parts="^([^:]*)(.*)()$",
        hexadecimal=True,
    ),
    EntityType(
        "iban",
        f"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{_WORD_END}",
        parts="^(..)(.*)()$",
        grouped=True,
        check=lambda iban: _iban_remainder(iban) == 1,
        finish=_with_iban_check_digits,
    ),
    EntityType(
        "card",
        rf"{_NUMBER_START}[2-6][0-9]{{3}}"
        rf"(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_NUMBER_END}",
        parts="^(.)(.*)()$",
        grouped=True,
        check=lambda card: _luhn_remainder(card) == 0,
        finish=_with_luhn_check_digit,
    ),
    EntityType(
        "ssn",
        f"(?<!-)[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?!-[0-9]){_NUMBER_END}",
        grouped=True,
    ),
    EntityType(
        "phone",
        r"(?:(?:\+1[\s.-]?|1[.-])?(?:\([0-9]{3}\)\s?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        rf"|\+[1-9][0-9]{{0,2}}(?:[ -]?\([0-9]{{1,4}}\))?(?:[ .-]?[0-9]){{7,12}}){_NUMBER_END}",
        parts=f"^((?:{_CALLING_CODE}).)(.*)()$",
        grouped=True,
    ),
)
ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, NAME_ENTITY_TYPE)
