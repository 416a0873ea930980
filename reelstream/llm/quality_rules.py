"""Quality rules: reject texts that are too short, too repetitive, or unlike any known language.

A text's character class and common word histograms are compared with each language profile by
Jensen-Shannon distance. All rules are row-level built-in expressions, so they need no shuffle or
Python UDF, and a document's result never depends on other documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    map_from_arrays,
    nvl,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelstream.functions.evaluation import evaluate_once
from reelstream.llm.languages import (
    CHARACTER_CLASSES,
    LANGUAGE_PROFILES,
    LanguageProfile,
)
from reelstream.llm.text import (
    WORD_PATTERN,
    nested_literal,
    index_range,
    let,
    null_to_empty,
    split_on_whitespace,
)

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_CLOSING_PUNCTUATION = ".,;:!?"
_NON_WORD_SHARE = 0.005
_PROFILES_SCHEMA = (
    "array<struct<language: string, characters: array<double>,"
    " words: array<string>, word_shares: array<double>>>"
)
_POOLED_WORDS_SCHEMA = (
    "array<struct<words: array<string>, share: double, noise: double>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    Histograms with fewer than ``min_chars_compared`` characters or ``min_words_compared`` words
    are too small to compare. Above that, sampling noise still inflates the squared distance in
    inverse proportion to the length, so the squared threshold is raised by ``noise`` / length.

    That adjustment alone would let a short text pass with no common words at all. A second check
    therefore pools all common words into one bin and allows only one bin's share of the noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.25
    max_word_distance: float = 0.30
    min_chars_compared: int = 100
    min_words_compared: int = 30
    char_noise: float = 16.0
    word_noise: float = 6.0


def evaluate_quality(
    documents: DataFrame,
    *,
    thresholds: QualityThresholds = QualityThresholds(),
    references: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each document.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters among ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once.
    - ``base_failed``: whether the text is too short or too repetitive. True for empty texts.
    - ``kept`` and ``reason``: whether the document passes and, if not, the first rule it fails.
    - ``language``: the nearest profile (ties broken by name), with its ``char_distance`` and
      ``word_distance``. A distance is null if the text is too short to compare. ``word_distance``
      is also null if the optional ``lang`` column names a language that has no profile.
    """
    evaluated = _apply_quality_rules(documents, thresholds, references)
    return evaluated.select("row.doc_id", *evaluated.columns[1:])


def drop_low_quality(
    documents: DataFrame,
    *,
    thresholds: QualityThresholds = QualityThresholds(),
    references: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    evaluated = _apply_quality_rules(documents, thresholds, references).select(
        "row", evaluate_once(ok=col("kept"))
    )
    return evaluated.filter("ok").select("row.*")


def fit_language_profiles(
    corpus: DataFrame, languages: Sequence[str], *, common_words: int = 20
) -> dict[str, LanguageProfile]:
    """Fit language profiles on an entire corpus of high-quality ``text`` labelled with ``lang``.

    Languages with no words in the corpus are omitted.
    """
    texts = corpus.filter(col("lang").isin(*languages)).select("lang", "text")
    class_sums = array([F.sum(col("counts")[i]) for i in range(len(CHARACTER_CLASSES))])
    class_counts = texts.select(
        "lang", evaluate_once(counts=_count_character_classes(col("text")))
    )
    class_counts = class_counts.groupBy("lang").agg(class_sums.alias("classes"))
    words = texts.select(
        "lang", explode(split_on_whitespace(col("text"))).alias("word")
    )
    word_counts = words.groupBy(
        "lang", _normalize_word(col("word")).alias("word")
    ).count()
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = word_counts.filter(~_is_non_word(col("word"))).withColumn("rank", rank)
    top_words = ranked.filter(col("rank") <= common_words)
    word_lists = top_words.groupBy("lang").agg(
        collect_list(struct("rank", "word", "count")).alias("top")
    )
    return {
        row.lang: LanguageProfile(
            {
                name: count / sum(row.classes)
                for name, count in zip(CHARACTER_CLASSES, row.classes)
            },
            {word: count / row.total for _, word, count in sorted(row.top)},
        )
        for row in word_lists.join(totals, "lang")
        .join(class_counts, "lang")
        .take(len(languages))
    }


def jensen_shannon_distance(counts: Column, expected: Column) -> Column:
    """Return the Jensen-Shannon distance between a histogram and an expected distribution.

    The result is 0 if they match, 1 if they are disjoint, and null if the histogram is empty.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(counts: Column, total: Column) -> Column:
        observed = transform(counts, lambda count: count / total)
        terms = zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
        return when(total > 0, sqrt(greatest(_array_sum(terms) / 2, lit(0.0))))

    return let(
        counts,
        lambda counts: let(_array_sum(counts), lambda n: compute_distance(counts, n)),
    )


def _apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds,
    references: Mapping[str, LanguageProfile],
) -> DataFrame:
    """Return each input ``row`` as a struct, followed by its metrics and pass/fail result."""
    if not references:
        raise ValueError("at least one language reference is needed")
    declared_lang = col("lang") if "lang" in documents.columns else lit(None)
    text = col("text")
    words = col("words")
    class_counts = col("classes")
    parsed = documents.select(
        struct("*").alias("row"),
        coalesce(declared_lang.cast("string").isin(*references), lit(True)).alias(
            "has_reference"
        ),
        null_to_empty(text).alias("text"),
    ).select(
        "*",
        evaluate_once(
            words=split_on_whitespace(text), classes=_count_character_classes(text)
        ),
    )
    n_spaces = class_counts[list(CHARACTER_CLASSES).index("space")]
    base_metrics = {
        "n_words": size(words),
        "word_chars": F.length(text) - n_spaces,
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words),
    }
    vocabulary = sorted(
        {word for profile in references.values() for word in profile.words}
    )
    metrics = parsed.select(
        "row",
        "has_reference",
        "classes",
        evaluate_once(
            **{name: count.cast("bigint") for name, count in base_metrics.items()},
            length=F.length(text),
            common=_count_vocabulary_words(words, vocabulary),
            non_words=size(F.filter(words, _is_non_word)),
        ),
    )
    nearest = _nearest_language_profile(references)
    lacks_common_words = _lacks_common_words(references, thresholds)
    metrics = metrics.select(
        "*", evaluate_once(nearest=nearest, lacking=lacks_common_words)
    )

    n_words = col("n_words")
    length = col("length")
    can_compare_words = col("has_reference") & (
        n_words >= thresholds.min_words_compared
    )
    char_distance = when(
        length >= thresholds.min_chars_compared, col("nearest.characters")
    )
    word_distance = when(can_compare_words, col("nearest.words"))
    char_threshold = _noise_adjusted_threshold(
        thresholds.max_char_distance, thresholds.char_noise, length
    )
    word_threshold = _noise_adjusted_threshold(
        thresholds.max_word_distance, thresholds.word_noise, n_words
    )
    is_too_short = n_words < thresholds.min_words
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    reason = (
        when(is_too_short, "too short")
        .when(is_repetitive, "repetitive")
        .when(char_distance > char_threshold, "unusual characters")
        .when(
            (word_distance > word_threshold) | (can_compare_words & col("lacking")),
            "unusual words",
        )
    )
    return metrics.select(
        "row",
        *base_metrics,
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        when(n_words > 0, col("nearest.language")).alias("language"),
        char_distance.alias("char_distance"),
        word_distance.alias("word_distance"),
    )


def _nearest_language_profile(references: Mapping[str, LanguageProfile]) -> Column:
    """Find the ``language`` that minimizes the sum of the ``characters`` and ``words`` distances.

    The word histogram has one bin per common word, one for tokens without letters or digits, and
    one for everything else.
    """
    profile_rows = [
        {
            "language": language,
            "characters": [profile.characters[name] for name in CHARACTER_CLASSES],
            "words": list(profile.words),
            "word_shares": [*profile.words.values(), _NON_WORD_SHARE],
        }
        for language, profile in references.items()
    ]

    def add_other_bin(bins: Column, total: Column) -> Column:
        return let(
            bins, lambda b: array_append(b, greatest(total - _array_sum(b), lit(0)))
        )

    def compute_distances(profile: Column) -> Column:
        vocabulary = profile["words"]
        counts = transform(
            vocabulary, lambda word: zeroifnull(try_element_at("common", word))
        )
        observed = array_append(counts, col("non_words")).cast("array<double>")
        bins = add_other_bin(observed, col("n_words")), add_other_bin(
            profile["word_shares"], lit(1)
        )
        return struct(
            profile["language"].alias("language"),
            jensen_shannon_distance(col("classes"), profile["characters"]).alias(
                "characters"
            ),
            jensen_shannon_distance(*bins).alias("words"),
        )

    distances = transform(
        nested_literal(profile_rows, _PROFILES_SCHEMA), compute_distances
    )
    scored = transform(
        distances, lambda d: struct(d["characters"] + d["words"], d.alias("found"))
    )
    return array_min(scored)["found"]


def _lacks_common_words(
    references: Mapping[str, LanguageProfile], thresholds: QualityThresholds
) -> Column:
    """Check whether the pooled count of common words is too low for every language."""
    profile_rows = [
        {
            "words": list(profile.words),
            "share": min(sum(profile.words.values()), 1.0),
            "noise": thresholds.word_noise / (len(profile.words) + 1),
        }
        for profile in references.values()
    ]
    n_words = col("n_words")

    def lacks_profile_words(profile: Column) -> Column:
        vocabulary = profile["words"]
        share = profile["share"]
        threshold = _noise_adjusted_threshold(
            thresholds.max_word_distance, profile["noise"], n_words
        )

        def is_too_low(n_common: Column) -> Column:
            bins = array(n_common, n_words - n_common), array(share, 1 - share)
            return (n_common < share * n_words) & (
                jensen_shannon_distance(*bins) > threshold
            )

        counts = transform(
            vocabulary, lambda word: zeroifnull(try_element_at("common", word))
        )
        return let(_array_sum(counts), is_too_low)

    return forall(
        nested_literal(profile_rows, _POOLED_WORDS_SCHEMA), lacks_profile_words
    )


def _noise_adjusted_threshold(
    threshold: float, noise: float | Column, length: Column
) -> Column:
    return sqrt(threshold**2 + try_divide(lit(noise), length))


def _count_character_classes(
    text: Column, patterns: Sequence[str] = (*CHARACTER_CLASSES.values(),)
) -> Column:
    """Count the characters in each class.

    Classes are stripped one at a time, so only the first pass scans the whole text.
    """
    if len(patterns) == 1:
        return array(F.length(text))
    return let(
        regexp_replace(text, f"{patterns[0]}+", ""),
        lambda rest: concat(
            array(F.length(text) - F.length(rest)),
            _count_character_classes(rest, patterns[1:]),
        ),
    )


def _count_vocabulary_words(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each vocabulary word present in ``words`` to its count."""
    max_bytes = max((len(word.encode()) for word in vocabulary), default=0)

    def is_in_vocabulary(word: Column) -> Column:
        return (octet_length(word) <= max_bytes) & lower(word).isin(*vocabulary)

    def run_length_encode(sorted_words: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            return ~sorted_words[i].eqNullSafe(get(sorted_words, i + 1))

        return let(
            F.filter(index_range(size(sorted_words)), is_run_end),
            lambda run_ends: map_from_arrays(
                transform(run_ends, lambda end: sorted_words[end]),
                transform(
                    run_ends, lambda end, i: end - nvl(get(run_ends, i - 1), lit(-1))
                ),
            ),
        )

    matches = F.filter(transform(words, _strip_trailing_punctuation), is_in_vocabulary)
    return let(
        sort_array(transform(matches, lambda word: lower(word))), run_length_encode
    )


def _is_non_word(word: Column) -> Column:
    """Check whether a token has no letters or digits.

    Testing the first character short-circuits the regex for most words.
    """
    return ~F.ascii(word).between(ord("a"), ord("z")) & ~word.rlike(r"[\p{L}\p{N}]")


def _strip_trailing_punctuation(word: Column) -> Column:
    return rtrim(word, lit(_CLOSING_PUNCTUATION))


def _normalize_word(word: Column) -> Column:
    return lower(_strip_trailing_punctuation(word))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    A hash check rules out most texts, so only the rest need their n-grams sorted.
    """
    starts = index_range(size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        return _array_sum(
            transform(
                positions,
                lambda start, i: least(get(positions, i + 1) - start, ngram_size),
            )
        )

    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(ngram_at(start)))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(distinct_hashes) < size(starts), exact_count).otherwise(0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
