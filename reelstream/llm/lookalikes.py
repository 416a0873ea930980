"""Making up a value that looks like a given one, with built-in expressions only.

An entity is a kind and a :func:`canonical` value, which all its spellings share. :func:`lookalike`
makes another canonical value, and :func:`spelled_like` writes that the way one mention was written.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from reelstream.llm.entities import API_KEY_PREFIX_PATTERN, NAME_KINDS
from reelstream.llm.names import SCRIPTS, Script
from reelstream.llm.text import index_range, let

# After so many collisions, a format is taken to be running out of values, and is loosened.
STRICT_ATTEMPTS = 8

_GROUPED_KINDS = ("iban", "card", "ssn", "phone")
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


def _character_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# A character is replaced by one from the first class that it fits, and keeps its case.
_ALPHABETS = {
    r"\p{N}": digits,
    "[aeiou]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфх",
    "[αεηιουω]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _character_range("ب", "غ"),
    r"\p{IsHebrew}": _character_range("א", "ת"),
    r"\p{IsDevanagari}": _character_range("क", "ह"),
    r"\p{IsThai}": _character_range("ก", "ฮ"),
    r"\p{IsHiragana}": _character_range("か", "も"),
    r"\p{IsKatakana}": _character_range("カ", "モ"),
    r"\p{IsHangul}": "가나다라마바사아자하민서준지현우",
    r"\p{IsHan}": "安白春东方高海华江金林明宁平山天文新阳云",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """A mention without what varies between spellings: case, grouping and a country code."""
    national = regexp_replace(mention, f"{_COUNTRY_CODE_PATTERN}|[^A-Z0-9]", "")
    return (
        when(kind.isin(*_GROUPED_KINDS), national)
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )


def generate_surrogate(
    kind: Column, value: Column, seed: Column, domain_seed: Column, attempt: Column
) -> Column:
    """A canonical value of the same kind, gender, script and format, drawn by a seed.

    Card and account numbers get valid check digits. A mail domain is drawn by a seed of its own.
    Later attempts draw from more values: names get longer, and at last formats do too.
    """
    extra = repeat(lit("0"), greatest(attempt - STRICT_ATTEMPTS + 1, lit(0)))
    longer = concat(value, extra)
    return (
        when(kind.isin(*NAME_KINDS), _generate_name(kind, value, seed, attempt))
        .when(kind == "email", _generate_email(value, extra, seed, domain_seed))
        .when(kind == "ipv4", _generate_ipv4(value, seed, attempt < STRICT_ATTEMPTS))
        .when(kind == "card", _generate_card_number(longer, seed))
        .when(kind == "iban", _generate_iban(longer, seed))
        .when(
            kind.isin("ssn", "phone"),
            _randomize_characters(longer, seed, {"[0-9]": digits}),
        )
        .when(
            kind.isin("mac", "ipv6"),
            _randomize_characters(value, seed, {"[0-9a-f]": digits + "abcdef"}),
        )
        .otherwise(_generate_secret(longer, seed))
    )


def restore_formatting(kind: Column, mention: Column, surrogate: Column) -> Column:
    """A canonical value with the case, grouping and country code of a mention."""
    capitalised = replace(initcap(translate(surrogate, "-", " ")), lit(" "), lit("-"))
    cased = zip_with(split(surrogate, ""), split(mention, ""), _match_case)
    grouped = _restore_grouping(mention, canonicalize_mention(kind, mention), surrogate)
    return (
        when(kind.isin(*_GROUPED_KINDS), grouped)
        .when(kind == "secret", surrogate)
        .when(
            (mention == upper(mention)) & (mention != F.lower(mention)),
            upper(surrogate),
        )
        .when(kind.isin(*NAME_KINDS), capitalised)
        .otherwise(array_join(cased, ""))
    )


def _restore_grouping(mention: Column, value: Column, surrogate: Column) -> Column:
    def place(i: Column) -> Column:
        later = regexp_count(substr(mention, i + 2), lit("[A-Z0-9]"))
        return length(value) - later

    def character(own: Column, i: Column) -> Column:
        replaced = own.rlike("[A-Z0-9]") & (place(i) > 0)
        return when(replaced, substr(surrogate, place(i), lit(1))).otherwise(own)

    overhang = substr(surrogate, length(value) + 1)
    return concat_ws("", transform(split(mention, ""), character), overhang)


def _generate_name(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    added = index_range((attempt / 2).cast("int"))

    def drawn(words: Column, place: Column | int) -> Column:
        choices = split(words, " ")
        return choices[_seeded_index(seed, lit(place), size(choices))]

    def in_script(script: Script) -> Column:
        endings = when(value.rlike(script.feminine), script.feminine_endings)
        family = concat_ws(
            "",
            drawn(lit(script.stems), -1),
            transform(added, lambda place: drawn(lit(script.middles), place)),
            drawn(endings.otherwise(script.endings), -2),
        )
        pool = when(kind == "female", script.female).when(kind == "male", script.male)
        pool = pool.otherwise(script.given)
        names = transform(array_prepend(added, -1), lambda place: drawn(pool, place))
        return when(kind == "family", family).otherwise(array_join(names, "-"))

    return F.lower(
        coalesce(*(when(value.rlike(s.letters), in_script(s)) for s in SCRIPTS))
    )


def _generate_email(
    value: Column, extra: Column, seed: Column, domain_seed: Column
) -> Column:
    user, domain, ending = (
        regexp_extract(value, r"(.*)(@.*)(\.[^.]*)", i) for i in (1, 2, 3)
    )
    return concat(
        _randomize_characters(concat(user, extra), seed),
        _randomize_characters(domain, domain_seed),
        ending,
    )


def _generate_ipv4(value: Column, seed: Column, same_widths: Column) -> Column:
    def octet(own: Column, place: Column) -> Column:
        width = when(same_widths, length(own)).otherwise(0)
        lowest = lit([0, 0, 10, 100])[width]
        count = lit([256, 10, 90, 156])[width]
        return (lowest + _seeded_index(seed, place, count)).cast("string")

    return array_join(transform(split(value, r"\."), octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """The first digit, which tells the network, stays; the last is the Luhn check."""

    def with_check_digit(body: Column) -> Column:
        def weighted(digit: Column, place: Column) -> Column:
            doubled = translate(digit, digits, "0246813579")
            return when(place % 2 == 0, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(body), ""), weighted)
        check = pmod(
            aggregate(terms, lit(0), lambda total, term: total - term), lit(10)
        )
        return concat(body, check.cast("string"))

    middle = _randomize_characters(substr(value, lit(3)), seed, {"[0-9]": digits})
    return let(concat(left(value, lit(1)), middle), with_check_digit)


def _generate_iban(value: Column, seed: Column) -> Column:
    """The country stays; the next two digits make the whole leave 1 when divided by 97."""
    country = left(value, lit(2))

    def remainder(so_far: Column, character: Column) -> Column:
        return concat(so_far.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        rearranged = split(concat(account, country, lit("00")), "")
        check = 98 - aggregate(rearranged, lit(0), remainder)
        return format_string("%s%02d%s", country, check, account)

    return let(_randomize_characters(substr(value, lit(5)), seed), with_check_digits)


def _generate_secret(value: Column, seed: Column) -> Column:
    prefix = regexp_extract(value, f"^{API_KEY_PREFIX_PATTERN}(?=.{{16}})", 0)
    hexadecimal = _randomize_characters(
        value, seed, {"[0-9]": digits, "[a-f]": "abcdef"}
    )
    other = concat(
        prefix, _randomize_characters(substr(value, length(prefix) + 1), seed)
    )
    return when(value.rlike("^[0-9A-Fa-f]+$"), hexadecimal).otherwise(other)


def _randomize_characters(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """A text with each character of the given classes drawn anew from its own class."""

    def character(own: Column, place: Column) -> Column:
        def drawn(alphabet: Column) -> Column:
            return substr(
                alphabet, 1 + _seeded_index(seed, place, length(alphabet)), lit(1)
            )

        lower = F.lower(own)
        alphabet = coalesce(
            *(when(lower.rlike(fits), alphabets[fits]) for fits in alphabets)
        )
        return coalesce(
            let(alphabet, lambda found: _match_case(drawn(found), own)), own
        )

    return array_join(transform(split(text, ""), character), "")


def _match_case(character: Column, model: Column) -> Column:
    return when(model != F.lower(model), upper(character)).otherwise(character)


def _seeded_index(seed: Column, place: Column, count: Column) -> Column:
    return pmod(xxhash64(seed, place), count).cast("int")
