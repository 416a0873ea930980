"""License scans by ordered signature rules, with built-in functions only.

A text is reduced to its words, with A-Z lower-cased, so that layout, comment marks and punctuation
don't matter. Only the rules whose keyword is among those words run, which for most texts is none.
Where detections overlap, one that lies inside another is suppressed; of two on the same words, the
higher priority stays, then the earlier rule. Of the rest, one that overlaps another of higher
priority is suppressed.

All of this happens within a text's own row, so nothing is shuffled and no key can be hot.
"""

from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    inline,
    lit,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from reelstream.functions.evaluation import evaluate_once
from reelstream.llm.text import (
    nested_literal,
    index_range,
    let,
    lower_ascii,
    null_to_empty,
    running_maximum,
)

# The kinds of evidence by rising priority, and how sure each makes a finding.
CONFIDENCE_BY_EVIDENCE = {
    "base": 0.3,
    "mention": 0.5,
    "name": 0.8,
    "wording": 0.95,
    "tag": 1.0,
}

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULES_SCHEMA = (
    "array<struct<rule: int, label: string, evidence: string, priority: int, confidence: double,"
    " keyword: string, pattern: string>>"
)


class Rule(NamedTuple):
    """A pattern over words joined by single spaces, all of whose matches contain the keyword."""

    label: str
    evidence: str
    keyword: str
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Read lines of label, keyword and pattern under ``[evidence]`` headings, skipping comments."""
    rules, evidence = [], None
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("["):
            evidence = line.strip("[]")
        elif not line.startswith("#"):
            if evidence not in CONFIDENCE_BY_EVIDENCE:
                raise ValueError(
                    f"{line!r} is not under one of the headings {list(CONFIDENCE_BY_EVIDENCE)}"
                )
            label, keyword, pattern = line.split(maxsplit=2)
            rules.append(Rule(label, evidence, keyword, pattern))
    return rules


RULES = parse_rules(
    resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
)


def detect_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A row for each detection that stands, from ``first_word`` to ``last_word``, counted from 0.

    It has the ``doc_id``, and the ``label``, ``evidence``, ``confidence`` and number of its
    ``rule``. Repeated rows repeat their detections, and null or empty texts have none.
    """
    standing = _scan_documents(documents, rules).select("doc_id", inline("standing"))
    return standing.select(
        "doc_id", "label", "evidence", "confidence", "rule", "first_word", "last_word"
    )


def summarize_licenses(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Each document's ``n_words``, ``labels`` and ``score``, and its base phrases.

    Base rules are never suppressed here: ``n_base`` counts their matches, ``first_word`` and
    ``last_word`` are the smallest and largest start, null without any, and ``base_labels`` are
    among the ``labels``. Labels are distinct, sorted and joined by commas, and empty if there are
    none. The score is the confidence of the surest detection, or 0.
    """
    base = F.filter("found", lambda detection: detection["evidence"] == "base")
    counted = concat(base, "standing")
    return _scan_documents(documents, rules).select(
        "doc_id",
        col("n_words").cast("bigint"),
        size(base).cast("bigint").alias("n_base"),
        array_min(base["first_word"]).alias("first_word"),
        array_max(base["first_word"]).alias("last_word"),
        _format_labels(base["label"]).alias("base_labels"),
        _format_labels(counted["label"]).alias("labels"),
        coalesce(array_max(counted["confidence"]), lit(0.0)).alias("score"),
    )


def _scan_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each document's ``n_words``, all detections ``found`` in it, and those left ``standing``."""
    padded = concat(lit(" "), lower_ascii(null_to_empty("text")), lit(" "))
    plain = regexp_replace(
        padded, f"{_SEPARATOR_PATTERN}{{2,}}|[{_SEPARATOR_PATTERN}&&[^ ]]", " "
    )
    return (
        documents.select("doc_id", evaluate_once(plain=plain))
        .select("*", split("plain", " ").alias("words"))
        .select(
            "doc_id",
            evaluate_once(n_words=size("words") - 2, found=_match_rules(rules)),
        )
        .select(
            "*",
            evaluate_once(
                standing=let(
                    _drop_nested_detections(col("found")), _resolve_overlaps_by_priority
                )
            ),
        )
    )


def _match_rules(rules: Sequence[Rule]) -> Column:
    """The matches in the text ``plain`` of the rules that its ``words`` let through."""
    listing = [
        rule._asdict()
        | {
            "rule": number,
            "priority": list(CONFIDENCE_BY_EVIDENCE).index(rule.evidence),
            "confidence": CONFIDENCE_BY_EVIDENCE[rule.evidence],
            "pattern": f" ({rule.pattern})(?= )",
        }
        for number, rule in enumerate(rules)
    ]
    keywords = nested_literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def matching(present: Column) -> Column:
        def fires(rule: Column) -> Column:
            return array_contains(present, rule["keyword"]) & rlike(
                "plain", rule["pattern"]
            )

        return F.filter(nested_literal(listing, _RULES_SCHEMA), fires)

    def spans(rule: Column, marked: Column) -> Column:
        places = index_range(size(marked))
        return zip_with(
            F.filter(places, lambda i: marked[i].startswith("<")),
            F.filter(places, lambda i: marked[i].endswith(">")),
            lambda first, last: rule.dropFields("keyword", "pattern")
            .withField("first_word", first.cast("bigint") - 1)
            .withField("last_word", last.cast("bigint") - 1),
        )

    def matches(rule: Column) -> Column:
        # Angle brackets separate words, so none is left in the text to confuse with these.
        marked = split(regexp_replace("plain", rule["pattern"], lit(" <$1>")), " ")
        return let(marked, lambda marked: spans(rule, marked))

    return flatten(
        transform(let(array_intersect("words", keywords), matching), matches)
    )


def _drop_nested_detections(detections: Column) -> Column:
    """The detections inside no other, in order: each reaches further than all before it."""

    def with_rank(found: Column) -> Column:
        rank = (
            found["first_word"],
            -found["last_word"],
            -found["priority"],
            found["rule"],
        )
        return struct(*rank, found.alias("found"))

    def reaching_further(ordered: Column) -> Column:
        return let(
            array_prepend(running_maximum(ordered["last_word"]), -1),
            lambda reached: F.filter(
                ordered, lambda found, i: found["last_word"] > reached[i]
            ),
        )

    return let(sort_array(transform(detections, with_rank))["found"], reaching_further)


def _resolve_overlaps_by_priority(outermost: Column) -> Column:
    """Those that overlap none of higher priority.

    No two start or end on the same word, so rivals are fewer places away than one has words.
    """

    def stands(own: Column, place: Column) -> Column:
        first, last = own["first_word"], own["last_word"]

        def outranks(other: Column) -> Column:
            overlaps = (other["first_word"] <= last) & (other["last_word"] >= first)
            return overlaps & (other["priority"] > own["priority"])

        reach = (last - first).cast("int")
        nearby = F.slice(outermost, greatest(place - reach, lit(0)) + 1, 2 * reach + 1)
        return ~exists(nearby, outranks)

    return F.filter(outermost, stands)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
