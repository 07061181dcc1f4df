"""Column expressions that generate surrogates for PII entities and format them to match the original mentions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.pii_entities import (
    GIVEN_NAMES,
    LETTER_OR_DIGIT,
    STREET_PARTICLES,
    STREET_WORDS,
)

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवस",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsHangul}": "김이박최정강조윤장임",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Family name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = r"(?<=..)(?:[oe]va?|ov[áa]|sk[aiy]|dóttir|son|[оеё]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου|[ao])\z"
_STREET_WORD_PATTERN = "|".join([*STREET_WORDS.values(), STREET_PARTICLES]).lower()
# Parts of an entity that are preserved because they identify its type, e.g. card network, country or street type.
_PRESERVED_PATTERNS = {
    "card": r"\A.",
    "iban": r"\A..",
    "email": r"\.[^.]+\z",
    "family_name": _GENDERED_SUFFIX_PATTERN,
    "street_address": rf"(?:(?<!\S)(?:{_STREET_WORD_PATTERN})|{STREET_WORDS['de']})(?!\S)",
}
# After this many collisions, a surrogate need not match the original length, because short values can be exhausted.
_STRICT_ATTEMPTS = 3


def generate_surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate a lower-case surrogate of the same kind. Deterministic for a given key, entity and attempt."""
    secret = hashlib.sha256(f"{attempt}:{key}".encode()).hexdigest()
    seed = F.sha2(
        F.concat(
            F.lit(secret), F.sha2(F.concat_ws(":", F.lit(secret), kind, entity), 256)
        ),
        256,
    )
    pad_count = max(0, attempt + 1 - _STRICT_ATTEMPTS)

    def generate_from_seed(seed: Column) -> Column:
        scrambled = _scramble_entity(
            kind, _lengthen_entity(kind, entity, pad_count), seed
        )
        return (
            F.when(
                kind == "given_name",
                _generate_given_name(entity, seed, double=pad_count > 0),
            )
            .when(
                kind == "ip_address",
                _generate_ip_address(entity, seed, any_length=pad_count > 0),
            )
            .otherwise(
                F.transform(
                    F.array(scrambled),
                    lambda text: _with_check_digits(kind, text, entity),
                )[0]
            )
        )

    # Bind the seed as a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(F.array(seed), generate_from_seed)[0]


def match_mention_format(kind: Column, body: Column, surrogate: Column) -> Column:
    """Apply the separators and capitalisation of the mention's `body` to the surrogate."""
    separators = F.split(body, LETTER_OR_DIGIT)
    original_chars = _extract_characters(body, LETTER_OR_DIGIT)
    cased_chars = F.zip_with(
        original_chars,
        _extract_characters(surrogate, LETTER_OR_DIGIT),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    formatted = F.array_join(
        F.zip_with(
            separators, cased_chars, lambda sep, char: F.concat_ws("", sep, char)
        ),
        "",
    )
    capitalised = F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-")
    formatted_name = F.when(body == F.upper(body), F.upper(surrogate)).otherwise(
        capitalised
    )
    length_changed = F.length(surrogate) != F.length(body)
    return (
        F.when(
            (kind == "given_name") | (kind == "family_name") & length_changed,
            formatted_name,
        )
        .when((kind == "ip_address") | (kind == "email") & length_changed, surrogate)
        .when((kind == "street_address") & length_changed, F.initcap(surrogate))
        .otherwise(formatted)
    )


def _lengthen_entity(kind: Column, entity: Column, pad_count: int) -> Column:
    """Pad the house number of a street address, or repeat the first two characters of any other entity."""
    address = F.when(
        kind == "street_address",
        F.regexp_replace(entity, r"\d+", "1" * pad_count + "$0"),
    )
    return (
        address.otherwise(
            F.concat(F.repeat(F.left(entity, F.lit(2)), pad_count), entity)
        )
        if pad_count
        else entity
    )


def _scramble_entity(kind: Column, entity: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same class, preserving the parts that identify the entity type."""
    patterns = [
        F.when(kind == name, f"(?s)({pattern})|.")
        for name, pattern in _PRESERVED_PATTERNS.items()
    ]
    part_pattern = F.coalesce(*patterns, F.lit("(?s)()."))
    parts, preserved = (
        F.regexp_extract_all(entity, part_pattern, group) for group in (0, 1)
    )
    is_hex = kind.isin("secret", "hex_address") & entity.rlike(r"\A[0-9a-f:-]+\z")

    def replace_char(char: Column, position: Column, is_hex: Column) -> Column:
        alphabet = F.when(kind.isin("phone", "national_id") & (position == 0), "234578")
        alphabet = alphabet.when(
            (kind == "street_address") & char.between("0", "9"), "123456789"
        )
        alphabet = alphabet.when(is_hex & char.between("a", "f"), "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(pattern), letters)
        return F.coalesce(
            F.substr(
                alphabet,
                _seeded_index(seed, position, F.length(alphabet)) + 1,
                F.lit(1),
            ),
            char,
        )

    replaced = F.transform(
        F.array(is_hex),
        lambda is_hex: F.transform(parts, lambda c, i: replace_char(c, i, is_hex)),
    )
    return F.array_join(
        F.zip_with(
            preserved,
            replaced[0],
            lambda old, new: F.when(old != "", old).otherwise(new),
        ),
        "",
    )


def _generate_given_name(entity: Column, seed: Column, double: bool) -> Column:
    """Pick a given name of the same script and gender, or a hyphenated pair if `double` is set."""
    pools = [
        F.split(F.lit(" ".join(names.lower().split())), " ")
        for names in GIVEN_NAMES.values()
    ]
    pool = F.coalesce(
        *[F.when(F.array_contains(names, entity), names) for names in pools]
    )
    return F.concat_ws(
        "-",
        *[pool[_seeded_index(seed, F.lit(i), F.size(pool))] for i in range(1 + double)],
    )


def _generate_ip_address(entity: Column, seed: Column, any_length: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        n_digits = F.lit(0) if any_length else F.length(original)
        return F.lit([1, 1, 10, 100])[n_digits] + _seeded_index(
            seed, position, F.lit([254, 9, 90, 155])[n_digits]
        )

    return F.array_join(
        F.transform(F.split(entity, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_check_digits(kind: Column, scrambled: Column, original: Column) -> Column:
    """Recompute check digits. A card passes the Luhn check if and only if the original did; IBANs use ISO 7064."""
    payload = F.left(scrambled, F.length(scrambled) - 1)
    luhn_digit = F.pmod(
        _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    country = F.left(scrambled, F.lit(2))
    account = F.substr(scrambled, F.lit(5))
    values = F.transform(
        _extract_characters(F.concat(account, country, F.lit("00")), "."),
        lambda c: F.conv(c, 36, 10),
    )
    digits = _extract_characters(F.array_join(values, ""), ".").cast("array<int>")
    iban_checksum = 98 - F.aggregate(
        digits, F.lit(0), lambda acc, digit: (10 * acc + digit) % 97
    )
    return (
        F.when(kind == "card", F.concat(payload, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.concat(country, F.lpad(iban_checksum.cast("string"), 2, "0"), account),
        )
        .otherwise(scrambled)
    )


def _luhn_sum(number: Column) -> Column:
    digits = _extract_characters(F.reverse(number), ".").cast("array<int>")
    terms = F.transform(
        digits,
        lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def _extract_characters(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _seeded_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")
