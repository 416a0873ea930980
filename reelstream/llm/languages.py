"""Reference character-class and word frequencies for typical prose in each language."""

from collections.abc import Mapping
from typing import NamedTuple

# Each character is assigned to the first matching class. Caseless scripts count as lowercase.
CHARACTER_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\x20\x09-\x0D]",
    "upper": r"\p{L}",
    "punctuation": r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿„…、。，！？]""",
    "digit": r"\p{N}",
    "symbol": r"[\s\S]",
}


class LanguageProfile(NamedTuple):
    """Relative frequencies of a language's character classes and most common words."""

    characters: Mapping[str, float]
    words: Mapping[str, float]


def _build_profile(
    class_percentages: tuple[float, ...], word_percentages: str
) -> LanguageProfile:
    entries = (entry.split() for entry in word_percentages.split(","))
    return LanguageProfile(
        {
            name: percent / 100
            for name, percent in zip(CHARACTER_CLASSES, class_percentages, strict=True)
        },
        {word: float(percent) / 100 for word, percent in entries},
    )


# Approximate percentages for edited prose. ``fit_language_profiles`` measures them on a trusted corpus.
LANGUAGE_PROFILES = {
    "de": _build_profile(
        (77.7, 14.0, 5.0, 2.6, 0.6, 0.1),
        "der 3.1, die 3.1, und 2.4, in 1.7, den 1.1, von 1.0, zu 0.9, das 0.9, mit 0.8, sich 0.8,"
        "des 0.7, auf 0.7, für 0.7, ist 0.7, im 0.7, dem 0.6, nicht 0.6, ein 0.6, eine 0.5, es 0.5",
    ),
    "en": _build_profile(
        (77.0, 16.8, 2.8, 2.7, 0.6, 0.1),
        "the 6.2, of 3.1, and 2.8, to 2.6, a 2.2, in 1.9, is 1.0, that 1.0, it 0.9, for 0.9,"
        "was 0.8, on 0.7, with 0.7, as 0.6, be 0.6, by 0.5, at 0.5, this 0.5, are 0.5, from 0.4",
    ),
    "es": _build_profile(
        (78.0, 16.4, 2.5, 2.4, 0.6, 0.1),
        "de 6.5, la 4.1, que 3.1, el 3.0, en 2.8, y 2.7, a 2.1, los 1.7, se 1.3, del 1.2,"
        "las 1.1, un 1.1, por 1.0, con 1.0, no 1.0, una 0.9, su 0.7, para 0.7, es 0.7, al 0.6",
    ),
    "fr": _build_profile(
        (77.7, 15.9, 2.2, 3.5, 0.6, 0.1),
        "de 5.0, la 2.8, le 2.2, et 2.1, à 1.8, les 1.7, des 1.5, en 1.4, un 1.1, du 1.1,"
        "une 0.9, que 0.8, est 0.8, pour 0.8, qui 0.7, dans 0.7, par 0.6, au 0.6, sur 0.6, pas 0.5",
    ),
    "it": _build_profile(
        (78.6, 15.3, 2.5, 2.9, 0.6, 0.1),
        "di 3.9, e 2.6, il 2.0, la 1.9, che 1.9, in 1.5, a 1.5, per 1.3, un 1.2, è 1.1,"
        "del 1.0, non 1.0, i 0.8, una 0.8, si 0.8, della 0.8, con 0.8, le 0.8, da 0.7, al 0.6",
    ),
    "nl": _build_profile(
        (78.4, 15.7, 2.7, 2.5, 0.6, 0.1),
        "de 6.0, van 3.3, het 2.8, een 2.5, en 2.4, in 2.2, is 1.2, dat 1.2, op 1.2, te 1.1,"
        "voor 1.0, met 0.9, zijn 0.9, die 0.8, niet 0.7, aan 0.6, er 0.6, om 0.6, ook 0.5, als 0.5",
    ),
    "pt": _build_profile(
        (77.6, 16.1, 2.8, 2.8, 0.6, 0.1),
        "de 4.8, a 3.5, o 3.2, que 2.5, e 2.5, do 1.8, da 1.6, em 1.3, para 1.2, os 1.0,"
        "com 1.0, um 0.9, no 0.9, não 0.9, é 0.8, uma 0.8, na 0.8, por 0.6, as 0.6, se 0.6",
    ),
}
