"""PII entity patterns, and column expressions that detect, classify and normalise entity mentions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    "latin female": """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma Fatima
        Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
        Marie Mary María Monika Nancy Natalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""",
    "latin male": """Ahmed Alejandro Andrew Antonio Bob Carlos Charles Christopher Daniel David Edward François George
        Giovanni Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Lukas Matthew Michael Miguel
        Mohammed Nicolas Oliver Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""",
    "cyrillic female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
    "greek female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ευαγγελία Μαρία Σοφία",
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics that precede a name.
_TITLE_PATTERN = r"(?:(?:Mrs|Mr|Ms|Dr|Prof|Mme|Mlle|Sra|Sr)\.?|Miss|Herrn?|Frau|Madame|Monsieur|Señora?|Г-н|Г-жа)"
# Street types by language, and the particles that can appear between the street type and the street name.
STREET_WORDS = {
    "en": "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace",
    "fr": "allée|avenue|boulevard|chemin|impasse|quai|rue",
    "es": "Avenida|Calle|Paseo|Plaza",
    "de": "allee|gasse|platz|strasse|straße|weg",
}
STREET_PARTICLES = "de la|de las|de los|del|des|de|du"


class EntityKind(NamedTuple):
    """Matching and normalisation rules for one kind of identifier.

    `label` matches a prefix, such as a country code, that is not part of the entity and is preserved. If
    `loose` is set, separators are ignored: mentions with the same letters and digits are the same entity.
    """

    pattern: str
    label: str = ""
    loose: bool = True


_ALNUM, _HEX = r"\p{L}\p{N}", "[0-9A-Fa-f]"
LETTER_OR_DIGIT = f"[{_ALNUM}]"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIX_PATTERN = (
    "AIza|AKIA|ASIA|gh[pousr]_|glpat-|sk[-_](?:live_|test_)?|xox[abprs]-"
)
_NAME_WORD_PATTERN = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_STREET_NAME_PATTERN = (
    rf"(?:(?:{STREET_PARTICLES}) )?{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}"
)
# The lookahead prevents matching the leading digits of a longer identifier.
_HOUSE_NUMBER_PATTERN = r"\d{1,5}[A-Za-z]?(?![ ./:-]?[\d(]|[\w.%+-]{0,63}+[@:][\w:])"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:api[_-]?key|token|secret|passw(?:or)?d)["']?\s{0,3}[:=]\s{0,3}"""
)

_NUMERIC_KINDS = {
    "ip_address": EntityKind(
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)", loose=False
    ),
    "card": EntityKind(
        r"(?<!\d\.)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    "national_id": EntityKind(r"\d{3}-\d\d-\d{4}"),
    "phone": EntityKind(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\.\d)"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}",
        label=r"\+(?:[17]|\d{3}(?=\D)|\d\d)|1(?=\D)|0(?!\d\d\D\d{3}\D\d{4}$)",
    ),
}
_ALPHANUMERIC_KINDS = {
    "secret": EntityKind(
        rf"(?:{_KEY_PREFIX_PATTERN})(?=[\w-]{{0,40}}[\dA-Z])[\w-]{{16,}}+"
        r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
        rf"""|{_SECRET_ASSIGNMENT_PATTERN}(?:["'][^\s"']{{6,}}+|(?=[\w+/=-]{{0,40}}\d)[\w+/=-]{{8,}}+)""",
        label=f"""(?:{_SECRET_ASSIGNMENT_PATTERN}["']?)?(?:{_KEY_PREFIX_PATTERN}|eyJ)?""",
        loose=False,
    ),
    "iban": EntityKind(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
    "hex_address": EntityKind(
        rf"(?={_HEX}{{1,4}}:)(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}|{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"
        rf"|(?=\w*\d)(?:{_HEX}{{1,4}}:){{1,6}}(?::{_HEX}{{1,4}}){{1,6}})",
        loose=False,
    ),
}
_EMAIL = EntityKind(
    rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    loose=False,
)
_STREET_ADDRESS = EntityKind(
    rf"(?<!\b[Ii]n ){_HOUSE_NUMBER_PATTERN} (?:(?:{_NAME_WORD_PATTERN}|\p{{Lu}}\.?) ){{1,3}}(?:{STREET_WORDS['en']})"
    rf"|{_HOUSE_NUMBER_PATTERN},? (?iu:{STREET_WORDS['fr']}) {_STREET_NAME_PATTERN}"
    rf"|(?:{STREET_WORDS['es']}) {_STREET_NAME_PATTERN},? {_HOUSE_NUMBER_PATTERN}"
    rf"|{_NAME_WORD_PATTERN}(?<={STREET_WORDS['de']}) {_HOUSE_NUMBER_PATTERN}",
    loose=False,
)
ENTITY_KINDS = (
    {"email": _EMAIL, "street_address": _STREET_ADDRESS}
    | _NUMERIC_KINDS
    | _ALPHANUMERIC_KINDS
)


def _join_patterns(kinds: dict[str, EntityKind]) -> str:
    return "|".join(spec.pattern for spec in kinds.values())


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<!{LETTER_OR_DIGIT})(?:{pattern})(?!{LETTER_OR_DIGIT})"


_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# The lookaheads reject most words before the long alternations are tried.
_IDENTIFIER_PATTERN = (
    rf"{_EMAIL.pattern}|(?=[\d+(])(?:{_join_patterns(_NUMERIC_KINDS)})|(?![a-z]++[ ,.][a-z ])(?:{_join_patterns(_ALPHANUMERIC_KINDS)})"
    rf"|(?=[\d\p{{Lu}}])(?:{_STREET_ADDRESS.pattern})"
)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\S{{1,12}}+ \p{{Lu}})(?:{_TITLE_PATTERN} |(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) {_NAME_WORD_PATTERN}))"
    rf"(?:{_TITLE_PATTERN} )?({_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}})"
)
ENTITY_PATTERN = _with_word_boundaries(f"{_IDENTIFIER_PATTERN}|{_PERSON_PATTERN}")
# Matches an identifier, or a capitalised word that may be a name.
CANDIDATE_PATTERN = _with_word_boundaries(
    rf"{_IDENTIFIER_PATTERN}|{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,}}+"
)
# Every entity contains a match for this pattern.
_PREFILTER_PATTERN = rf"[\d@:=_-]|(?<=ey)J|{_KEY_PREFIX_PATTERN}|{_PERSON_PATTERN}"
# These make up most of a text. The letters are enumerated because Java matches a list faster than a Unicode class.
_SKIPPABLE_CHARS = " ,.\n" + "".join(filter(str.islower, map(chr, range(0xFF))))


def has_entity(text: Column) -> Column:
    """Return whether the text contains a match for `ENTITY_PATTERN`.

    A single-pass prefilter skips runs of common characters and stops at its first match. The expensive full
    pattern is only evaluated on texts that pass the prefilter.
    """
    passes_prefilter = text.rlike(
        rf"(?s)\A(?:[{_SKIPPABLE_CHARS}]++|(?!{_PREFILTER_PATTERN}).)*+."
    )
    return F.coalesce(passes_prefilter & text.rlike(ENTITY_PATTERN), F.lit(False))


def extract_name_words(text: Column) -> Column:
    """Return the distinct lower-cased words of all names that follow a title or start with a known given name."""
    full_names = F.regexp_extract_all(
        text, F.lit(_with_word_boundaries(_PERSON_PATTERN)), 1
    )
    return F.array_distinct(F.split(F.lower(F.array_join(full_names, " ")), " "))


def classify_candidate(candidate: Column, name_words: Column) -> Column:
    """Return the entity kind of a `CANDIDATE_PATTERN` match, or null for a word not in the text's `name_words`."""
    word = F.lower(candidate)
    is_given_name = word.isin([name.lower() for name in _ALL_GIVEN_NAMES])
    name_kind = F.when(
        F.array_contains(name_words, word),
        F.when(is_given_name, "given_name").otherwise("family_name"),
    )
    kind = F.when(
        candidate.rlike(rf"\A(?!{_KEY_PREFIX_PATTERN})[\p{{L}}'’-]+\z"), name_kind
    )
    for name, spec in ENTITY_KINDS.items():
        kind = kind.when(candidate.rlike(rf"\A(?:{spec.pattern})\z"), name)
    return kind


def extract_label(kind: Column, mention: Column) -> Column:
    labels = [
        F.when(kind == name, F.regexp_extract(mention, rf"\A(?:{spec.label})", 0))
        for name, spec in ENTITY_KINDS.items()
        if spec.label
    ]
    return F.coalesce(*labels, F.lit(""))


def normalise_entity(kind: Column, body: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity. `body` is a mention without its label."""
    ignore_separators = kind.isin(
        [name for name, spec in ENTITY_KINDS.items() if spec.loose]
    )
    return F.lower(
        F.when(ignore_separators, F.regexp_replace(body, f"[^{_ALNUM}]", "")).otherwise(
            body
        )
    )
