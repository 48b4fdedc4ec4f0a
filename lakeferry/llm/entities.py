"""PII entity kinds, with rules to detect, normalize, pseudonymize and format each of them.

Everything here is a column expression. A *mention* is a span of text. Its *value* is the normalized
form without formatting, shared by all mentions of one entity. A *surrogate* is a synthetic value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import let
from lakeferry.llm import streets
from lakeferry.llm.names import (
    FEMALE_TITLES,
    MALE_TITLES,
    NEUTRAL_TITLES,
    SCRIPTS,
    Script,
)

_DIGITS = "0123456789"
_ALPHANUMERIC = r"a-zA-Z0-9À-ɏͰ-ԯ"
# Java tests a character class one range at a time, so check the most common range separately first.
_WORD_START = f"(?<![a-z])(?<![{_ALPHANUMERIC}])"
_WORD_END = f"(?![{_ALPHANUMERIC}])"


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random values derived from `seed`. A positive `growth` allows longer output."""

    seed: Column
    growth: Column

    def below(self, limit: Column | int, *salts: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.seed, *map(F.lit, salts)), F.lit(limit)).cast(
            "int"
        )

    def pick(self, choices: Sequence[str], *salts: Column | int) -> Column:
        return F.get(
            F.split(F.lit(" ".join(choices)), " "), self.below(len(choices), *salts)
        )

    def digits(self, count: Column) -> Column:
        return _concat_generated(
            count + self.growth, lambda index: self.below(10, index).cast("string")
        )


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII. `value` is null for a false positive."""

    name: str
    invent: Callable[[Column, SeededRandom], Column]
    pattern: str | None = None
    value: Callable[[Column], Column] = lambda mention: mention
    write: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


def _concat_generated(count: Column, generate: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), generate), "")


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _apply_layout(mention: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's spaces, dashes and brackets."""
    parts = F.zip_with(
        F.split(mention, "[0-9A-Z]"),
        _split_chars(surrogate),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(parts, "")


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    """Apply `build_expr` to the first character's script, or return null if it is unsupported."""
    return F.coalesce(
        *(F.when(text.rlike(rf"^\p{{Is{s.name}}}"), build_expr(s)) for s in SCRIPTS)
    )


def _randomize_char(
    char: Column, index: Column, dice: SeededRandom, digits: str = _DIGITS
) -> Column:
    """Randomize a digit or a letter (lowercase, same script). Other characters are unchanged."""

    def pick_letter(script: Script) -> Column:
        vowel = F.when(index % 2 == 1, dice.pick(script.vowels, index))
        return vowel.otherwise(dice.pick(script.consonants, index))

    digit = F.when(char.between("0", "9"), dice.pick(digits, index))
    return F.coalesce(digit, _dispatch_by_script(char, pick_letter), char)


def _pad_by_growth(value: Column, dice: SeededRandom) -> Column:
    return F.concat(F.repeat(F.left(value, F.lit(1)), dice.growth), value)


def _generate_email(address: Column, dice: SeededRandom) -> Column:
    """Randomize the letters and digits of an email address, preserving the top-level domain."""
    chars = _split_chars(F.regexp_replace(_pad_by_growth(address, dice), r"[^.]+$", ""))
    randomized = F.transform(
        chars, lambda char, index: _randomize_char(char, index, dice)
    )
    return F.concat(F.array_join(randomized, ""), F.substring_index(address, ".", -1))


def _generate_street(address: Column, dice: SeededRandom) -> Column:
    """Randomize the street name and house number, preserving the street type."""

    def randomize_token(token: Column, index: Column) -> Column:
        randomized = _randomize_char(token, index, dice, _DIGITS[1:])
        return F.when(F.length(token) == 1, randomized).otherwise(token)

    tokens = F.regexp_extract_all(
        _pad_by_growth(address, dice), F.lit(f"{_STREET_WORD}|."), 0
    )
    return F.array_join(F.transform(tokens, randomize_token), "")


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(_split_chars(mention), _split_chars(surrogate), copy_case), ""
    )


def _generate_ip(address: Column, dice: SeededRandom) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count when `growth` is 0."""

    def generate_octet(octet: Column, index: Column) -> Column:
        low, count = (
            F.lit(lookup)[F.length(octet) - 1]
            for lookup in ([1, 10, 100], [9, 90, 124])
        )
        same_width = F.when(dice.growth == 0, low + dice.below(count, index))
        return same_width.otherwise(dice.below(128 * dice.growth, index)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_hex_groups(address: Column, dice: SeededRandom) -> Column:
    """Randomize hex digits and letters within their class, keeping the first (type) group."""

    def randomize_hex_char(char: Column, index: Column) -> Column:
        digit = F.when(char.between("0", "9"), dice.pick(_DIGITS, index))
        return digit.when(char != ":", dice.pick("abcdef", index)).otherwise(char)

    groups = F.split(F.concat(address, F.repeat(F.lit("0"), dice.growth)), ":", 2)
    randomized = F.array_join(
        F.transform(_split_chars(groups[1]), randomize_hex_char), ""
    )
    return F.concat_ws(":", groups[0], randomized)


def _format_mac(mention: Column, surrogate: Column) -> Column:
    return _match_case(mention, F.replace(surrogate, F.lit(":"), mention.substr(3, 1)))


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, _DIGITS, "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted = F.transform(_split_chars(F.reverse(digits)), apply_weight)
    return F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)


def _parse_card_number(mention: Column) -> Column:
    """Extract a card number. Any 16 digits pass, even if mistyped; others need a valid Luhn sum."""
    digits = _strip_separators(mention)
    is_valid = (digits >= "3") & (_luhn_sum(digits) % 10 == 0)
    return F.when((F.length(digits) == 16) | is_valid, digits)


def _generate_card(number: Column, dice: SeededRandom) -> Column:
    """Generate a card number with the same network digit and length, and a valid check digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    return let(
        F.concat(F.left(number, F.lit(1)), dice.digits(F.length(number) - 2)),
        append_check_digit,
    )


def _generate_iban(account: Column, dice: SeededRandom) -> Column:
    """Generate an IBAN with the same country code and length, and valid check digits."""
    country = F.left(account, F.lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(bban: Column) -> Column:
        remainder = F.aggregate(
            _split_chars(F.concat(bban, country, F.lit("00"))), F.lit(0), update_mod97
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), bban)

    return let(dice.digits(F.length(account) - 4), build_iban)


def _generate_ssn(number: Column, dice: SeededRandom) -> Column:
    return F.concat(dice.pick("12345", 0), dice.digits(F.length(number) - 1))


_COUNTRY_CODE = r"^\+(?:[0-9]{1,3}(?![0-9])|[17]|[0-9]{2})"


def _strip_country_code(mention: Column) -> Column:
    return F.regexp_replace(mention, _COUNTRY_CODE, "")


def _generate_phone(number: Column, dice: SeededRandom) -> Column:
    first_digit = F.when(number.startswith("0"), "0").otherwise(
        dice.pick("23456789", 0)
    )
    return F.concat(first_digit, dice.digits(F.length(number) - 1))


def _format_phone(mention: Column, surrogate: Column) -> Column:
    country_code = F.regexp_extract(mention, _COUNTRY_CODE, 0)
    return F.concat(
        country_code, _apply_layout(_strip_country_code(mention), surrogate)
    )


def _synthesize_name(
    script: Script, endings: str, n_syllables: Column, dice: SeededRandom
) -> Column:
    def generate_syllable(index: Column) -> Column:
        return F.concat(
            dice.pick(script.consonants, index, 0), dice.pick(script.vowels, index, 1)
        )

    return F.initcap(
        F.concat(
            _concat_generated(n_syllables, generate_syllable),
            dice.pick(endings.split(), 0),
        )
    )


def _generate_name_in_script(
    name: Column, generate: Callable[[Script], Column]
) -> Column:
    return F.coalesce(_dispatch_by_script(name, generate), generate(SCRIPTS[0]))


def _make_given_name_generator(gender: str) -> Callable[[Column, SeededRandom], Column]:
    """Return a function that generates a given name of the same gender and script.

    It picks from the name list, or synthesizes a name once those are taken (`growth` above 0).
    """

    def generate_given_name(name: Column, dice: SeededRandom) -> Column:
        def generate_for_script(script: Script) -> Column:
            listed = dice.pick(getattr(script, f"{gender}_names").split(), 0)
            synthetic = _synthesize_name(
                script, getattr(script, f"{gender}_endings"), 1 + dice.growth, dice
            )
            return F.when(dice.growth == 0, listed).otherwise(synthetic)

        return _generate_name_in_script(name, generate_for_script)

    return generate_given_name


def _generate_family_name(name: Column, dice: SeededRandom) -> Column:
    def generate_for_script(script: Script) -> Column:
        female_form, default_form = (
            _synthesize_name(script, endings, 2 + dice.growth, dice)
            for endings in (script.female_family_endings, script.family_endings)
        )
        return F.when(name.rlike(script.female_family_pattern), female_form).otherwise(
            default_form
        )

    return _generate_name_in_script(name, generate_for_script)


def _any_of(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_STREET_NAME = (
    rf"(?:{_any_of(streets.PARTICLES)} ){{0,2}}{_NAME_WORD}(?: {_NAME_WORD})?"
)
_HOUSE_NUMBER = "[1-9][0-9]{0,4}+[a-dA-D]?"
_STREET = "|".join(
    [
        rf"{_HOUSE_NUMBER} (?:{_NAME_WORD} ){{1,3}}{_any_of(streets.AFTER_NAME)}",
        rf"{_HOUSE_NUMBER},? {_any_of(streets.AFTER_NUMBER)} {_STREET_NAME}",
        rf"{_any_of(streets.BEFORE_NAME)} {_STREET_NAME},? {_HOUSE_NUMBER}",
        rf"\p{{Lu}}\p{{Ll}}++(?<={_any_of(streets.ENDING_NAME)}) {_HOUSE_NUMBER}",
    ]
)
_STANDALONE_STREET_WORDS = (
    streets.AFTER_NAME,
    streets.AFTER_NUMBER,
    streets.BEFORE_NAME,
    streets.PARTICLES,
)
_STREET_WORD = rf"(?:(?<!\S){_any_of(*_STANDALONE_STREET_WORDS).lower()}|{_any_of(streets.ENDING_NAME)})(?!\S)"
_GROUP = r"\p{XDigit}{1,4}+"
_BYTE = r"\p{XDigit}{2}"
# Global, link-local and private addresses, in full or zero-compressed form.
_IPV6 = (
    rf"(?:[23]\p{{XDigit}}{{3}}|(?i:fe80|fd{_BYTE}))"
    rf"(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,5}}:(?::{_GROUP}){{1,6}})"
)
_MAC = rf"(?<![:-]{_BYTE}[:-]){_BYTE}(?:(?::{_BYTE}){{5}}|(?:-{_BYTE}){{5}})(?![:-]{_BYTE})"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_EMAIL = rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]++\.){{1,8}}[{_ALPHANUMERIC}&&[^0-9]]{{2,}}+"
_IP = rf"(?:{_OCTET}\.){{3}}{_OCTET}"
_CARD = "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
_IBAN = "[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?"
_PHONE = "|".join(
    [
        r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
        r"\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        r"0[1-9](?:[ .][0-9]{2}){4}",
        r"0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}",
        r"[2-9][0-9]{2}-[0-9]{4}(?<!00)",
    ]
)


def _number_pattern(pattern: str) -> str:
    """Wrap a numeric pattern so that it does not match part of a decimal number."""
    return rf"(?=[0-9+(])(?<![0-9]\.)(?:{pattern})(?!\.[0-9])"


ENTITY_KINDS = (
    EntityKind("email", _generate_email, _EMAIL, F.lower, _match_case),
    EntityKind("ip", _generate_ip, _number_pattern(_IP)),
    EntityKind("ipv6", _generate_hex_groups, _IPV6, F.lower, _match_case),
    EntityKind(
        "mac",
        _generate_hex_groups,
        _MAC,
        lambda mention: F.translate(F.lower(mention), "-", ":"),
        _format_mac,
    ),
    EntityKind(
        "card",
        _generate_card,
        _number_pattern(_CARD),
        _parse_card_number,
        _apply_layout,
    ),
    EntityKind("iban", _generate_iban, _IBAN, _strip_separators, _apply_layout),
    EntityKind(
        "social_security",
        _generate_ssn,
        _number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _strip_separators,
        _apply_layout,
    ),
    EntityKind(
        "phone",
        _generate_phone,
        _number_pattern(_PHONE),
        lambda mention: _strip_separators(_strip_country_code(mention)),
        _format_phone,
    ),
    EntityKind(
        "street", _generate_street, f"(?![a-z])(?:{_STREET})", F.lower, _match_case
    ),
    EntityKind("female_name", _make_given_name_generator("female")),
    EntityKind("male_name", _make_given_name_generator("male")),
    EntityKind("surname", _generate_family_name),
)


_FEMALE = _any_of(*(script.female_names for script in SCRIPTS))
_MALE = _any_of(*(script.male_names for script in SCRIPTS))
_TITLE = _any_of(FEMALE_TITLES, MALE_TITLES, NEUTRAL_TITLES)
_TITLES = rf"(?:{_TITLE}\.? ){{1,3}}+"
_GIVEN_NAMES = rf"(?:(?:{_FEMALE}|{_MALE}) ){{1,3}}(?:\p{{Lu}}\. )?(?:(?:de|van|von) )?"
_PATTERNS = "|".join(kind.pattern for kind in ENTITY_KINDS if kind.pattern)

# A title or known given name, followed by capitalised words. The lookahead lets it fail fast.
PERSON = (
    rf"(?![a-z]){_WORD_START}(?=\pL++\.? \p{{Lu}})"
    rf"(?:(?:{_TITLES})?{_GIVEN_NAMES}|{_TITLES}(?:{_NAME_WORD} )?){_NAME_WORD}{_WORD_END}"
)
# Most words are all lowercase, so reject those in one scan before trying the entity patterns.
_MENTION_START = rf"(?<![a-z])(?![a-zß-ÿ]*+[.,]?+\s)(?<![{_ALPHANUMERIC}])"
MENTION = f"{_MENTION_START}(?:{_PATTERNS}){_WORD_END}"
# In a text that names a person, any capitalised word may be another mention of that person.
MENTION_OR_NAME = f"{_MENTION_START}(?:{_PATTERNS}|{_NAME_WORD}){_WORD_END}"


def name_words(person: Column) -> Column:
    """Return the `mention` and `kind` of each word in a PERSON match, excluding titles."""
    words = F.regexp_extract_all(
        F.regexp_replace(person, f"^{_TITLES}", ""), F.lit(_NAME_WORD), 0
    )

    def classify(word: Column) -> Column:
        kind = (
            F.when(word.rlike(f"^{_FEMALE}$"), "female_name")
            .when(word.rlike(f"^{_MALE}$"), "male_name")
            .when(person.endswith(word), "surname")
            .when(person.rlike(rf"^{_any_of(FEMALE_TITLES)}\.? "), "female_name")
            .when(person.rlike(rf"^{_any_of(MALE_TITLES)}\.? "), "male_name")
        )
        return F.struct(word.alias("mention"), kind.otherwise("surname").alias("kind"))

    return F.transform(words, classify)


def classify_mention(mention: Column) -> Column:
    """Return the first kind that matches the entire mention, or null for a capitalised word."""
    regex_kinds = (kind for kind in ENTITY_KINDS if kind.pattern)
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{k.pattern})$"), k.name) for k in regex_kinds)
    )


def dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Apply `build_expr` to the entity kind named by each row's `kind`."""
    return F.coalesce(*(F.when(kind == k.name, build_expr(k)) for k in ENTITY_KINDS))
