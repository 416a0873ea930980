"""Detecting personal data and credentials in texts, with built-in expressions only.

Identifiers are found by their format. A person is found by a form of address, or by a known given
name before another capitalised word; the parts of that name are then found anywhere in the same
text. Every repetition in the patterns is bounded, so scanning takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from reelstream.llm.names import SCRIPTS, TITLES
from reelstream.llm.text import let

NAME_KINDS = ("female", "male", "given", "family")

# How well-known kinds of access keys begin.
API_KEY_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|sk-|eyJ)"
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{1,4}"

# The first format that fits a mention tells its kind.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "mac": r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?!:\w)",
    "ipv6": (
        rf"[0-9A-Fa-f]{{4}}(?=:)(?<![A-Za-z]{{4}})(?:(?::{_HEX_GROUP_PATTERN}){{7}}"
        rf"|(?::{_HEX_GROUP_PATTERN}){{0,5}}:(?::{_HEX_GROUP_PATTERN}){{1,6}})"
    ),
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?=[\d+(])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?![.-]\d))"
    ),
    "secret": rf"{API_KEY_PREFIX_PATTERN}(?=[\w-]{{0,63}}[A-Z\d])[\w-]{{16,4096}}(?:\.[\w-]{{8,4096}}){{0,2}}",
}

# The value given to something like ``password``. After a bare colon it needs a digit, since
# that is also how prose goes on.
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=[=:"']|[=:] )"""
    r"""(?<=(?i:password|passwd|pwd|secret|token|[_-]key|apikey)["']? ?[=:] ?["']?)"""
    r"""(?:(?<=[="'])|(?=\S{0,63}\d))[^\s"',;&]{5,4096}[\p{L}\p{N}]"""
)

# Extracted text often loses the space after a value, so only a further digit rules one out.
_IDENTIFIER_PATTERN = (
    "(?:"
    + "|".join([_ASSIGNED_SECRET_PATTERN, *ENTITY_PATTERNS.values()])
    + r")(?!\p{N})"
)
_BEFORE = r"(?<![\p{L}\p{N}_])"
_AFTER = r"(?![\p{L}\p{N}_])"

_KNOWN_GIVEN_NAMES = {
    "female": [name for script in SCRIPTS for name in script.known_female.split()],
    "male": [name for script in SCRIPTS for name in script.known_male.split()],
}
_TITLE_PATTERN = "(?:" + " ".join(TITLES.values()).replace(" ", "|") + r")\.?"
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(_KNOWN_GIVEN_NAMES["female"] + _KNOWN_GIVEN_NAMES["male"]) + ")"
)
_INITIAL_PATTERN = r"\p{Lu}\."
_NAME_PATTERN = rf"(?!{_TITLE_PATTERN} )(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-?\p{{Lu}}\p{{Ll}}{{1,30}})?"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_BEFORE}(?=\S{{2,12}} \p{{Lu}})"
    rf"(?:(?:{_TITLE_PATTERN} ){{1,3}}(?:{_NAME_PATTERN} )?|{_GIVEN_NAME_PATTERN} )(?:(?:{_GIVEN_NAME_PATTERN}|{_INITIAL_PATTERN}) )?{_NAME_PATTERN}{_AFTER}"
)


def extract_mentions(text: Column) -> Column:
    """Every ``mention`` of an entity with its ``kind``, in the order of the text."""

    def classified(names: Column) -> Column:
        return transform(
            regexp_extract_all(text, _build_mention_pattern(names), 0),
            lambda found: struct(
                _classify_mention(found, names).alias("kind"), found.alias("mention")
            ),
        )

    return let(_extract_name_parts(text), classified)


def split_on_mentions(text: Column) -> Column:
    """The stretches of a text before, between and after those of :func:`mentions_in`."""
    return split(text, _build_mention_pattern(_extract_name_parts(text)))


def _build_mention_pattern(names: Column) -> Column:
    spellings = concat(
        names["word"], transform(names["word"], lambda word: upper(word))
    )
    # In descending order, a double name comes before its first half.
    choices = array_join(sort_array(spellings, asc=False), "|")
    or_name = when(size(names) > 0, concat(lit("|(?:"), choices, lit(f"){_AFTER}")))
    return concat_ws("", lit(f"{_BEFORE}(?:{_IDENTIFIER_PATTERN}"), or_name, lit(")"))


def _classify_mention(mention: Column, names: Column) -> Column:
    by_format = [
        when(mention.rlike(f"^(?:{form})$"), kind)
        for kind, form in ENTITY_PATTERNS.items()
    ]
    spelled = F.filter(
        names, lambda name: mention.isin(name["word"], upper(name["word"]))
    )
    return coalesce(*by_format, get(spelled, 0)["kind"], lit("secret"))


def _extract_name_parts(text: Column) -> Column:
    """Each ``word`` of the full names in a text, with its ``kind``."""

    def parts(person: Column) -> Column:
        words = F.filter(
            split(person, " "),
            lambda w: ~w.rlike(f"^(?:{_TITLE_PATTERN}|{_INITIAL_PATTERN})$"),
        )
        title = regexp_extract(person, r"^\p{L}+", 0)

        def kind(word: Column, place: Column) -> Column:
            is_last = place == size(words) - 1
            return coalesce(
                when(is_last & (place > 0), "family"),
                *(
                    when(word.isin(*known), gender)
                    for gender, known in _KNOWN_GIVEN_NAMES.items()
                ),
                when(is_last, "family"),
                *(
                    when(title.isin(*TITLES[gender].split()), gender)
                    for gender in _KNOWN_GIVEN_NAMES
                ),
                lit("given"),
            )

        return transform(
            words, lambda w, i: struct(w.alias("word"), kind(w, i).alias("kind"))
        )

    people = array_distinct(regexp_extract_all(text, lit(_PERSON_PATTERN), 0))
    return flatten(transform(people, parts))
