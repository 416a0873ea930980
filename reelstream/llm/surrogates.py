"""Pseudonymize PII and credentials with keyed surrogates, using only built-in functions.

Each distinct entity in the corpus gets a format-preserving surrogate seeded by an HMAC of its
value. A candidate that collides with any detected real value or another entity's surrogate is
rejected and regenerated. The mapping is therefore one-to-one and consistent across all documents.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring_index,
    unhex,
    when,
    zip_with,
)

from reelstream.functions.evaluation import evaluate_once
from reelstream.llm.corpus import (
    ROW_KEY,
    ScratchStore,
    pack_with_row_key,
    join_key_counts,
    join_on_row_key,
    unpack_with_text,
)
from reelstream.llm.entities import split_on_mentions, extract_mentions
from reelstream.llm.lookalikes import (
    canonicalize_mention,
    generate_surrogate,
    restore_formatting,
)

_ENTITY_KEY = ["kind", "value"]
_MAX_ATTEMPTS = 64
_HMAC_BLOCK_BYTES = 64


def replace_personal_data(
    documents: DataFrame, key: str, *, report_as: str | None = None
) -> DataFrame:
    """Replace names, identifiers and credentials with format-preserving surrogates.

    Covers email addresses, phone, card, bank account and social security numbers, IP and MAC
    addresses, access keys, password assignments, and personal names (preserving gender and
    script). Everything else, including null texts, is unchanged. Output is deterministic for a
    given corpus and ``key``; across corpora, only entities with colliding candidates can differ.
    ``report_as`` names an optional output column of each replacement's ``kind`` and ``surrogate``.

    Anyone with the key can test guesses of the original values, and query plans expose equivalent
    key material. Tables of real values are deleted from the shared folder on success or failure.
    """
    if not key:
        raise ValueError("surrogates need a key")
    rows = pack_with_row_key(documents)
    scratch = ScratchStore(documents.sparkSession, "surrogates")
    try:
        edits = scratch.store("edits", _build_edits(rows, key, scratch))
    finally:
        scratch.discard_all_but("edits")

    text = col("row.text")
    unchanged_parts = split_on_mentions(text)
    surrogates = col("edits.surrogate")
    parts = zip_with(
        unchanged_parts,
        surrogates,
        lambda prefix, surrogate: concat_ws("", prefix, surrogate),
    )
    rewritten = when(col("edits").isNull(), text).otherwise(array_join(parts, ""))
    report = coalesce("edits", array())
    return unpack_with_text(join_on_row_key(rows, edits), rewritten, report, report_as)


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string column."""
    key_bytes = key.encode()
    if len(key_bytes) > _HMAC_BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_bytes.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, digest), 256)


def _build_edits(rows: DataFrame, key: str, scratch: ScratchStore) -> DataFrame:
    """Build the ordered ``edits`` (kind and surrogate) for each document that has mentions."""
    text = col("row.text")
    kind = col("kind")
    mention = col("mention")
    extracted = rows.select(
        *ROW_KEY, posexplode(extract_mentions(text)).alias("place", "found")
    )
    extracted = extracted.select(*ROW_KEY, "place", "found.*").withColumn(
        "value", canonicalize_mention(kind, mention)
    )
    mentions = scratch.store("mentions", extracted.distinct())

    replacement = struct(
        kind, restore_formatting(kind, mention, col("surrogate")).alias("surrogate")
    )
    sorted_edits = sort_array(
        collect_list(struct("place", replacement.alias("replacement")))
    )
    with_surrogates = join_key_counts(
        mentions, _assign_surrogates(mentions, key, scratch), _ENTITY_KEY
    )
    return with_surrogates.groupBy(ROW_KEY).agg(
        sorted_edits["replacement"].alias("edits")
    )


def _assign_surrogates(
    mentions: DataFrame, key: str, scratch: ScratchStore
) -> DataFrame:
    """Return each entity's unique ``surrogate`` and mention ``count``, retrying on collisions."""
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    entities = scratch.store("entities", mentions.groupBy(_ENTITY_KEY).count())
    seeds = evaluate_once(
        seed=hmac_sha256(key, concat_ws(":", kind, attempt, value)),
        domain_seed=hmac_sha256(
            key, concat(lit("domain:"), substring_index(value, "@", -1))
        ),
    )
    surrogate = generate_surrogate(
        kind, value, col("seed"), col("domain_seed"), attempt
    )

    pending = entities
    reserved = entities.select(value.alias("surrogate"))
    assigned = []
    for attempt_number in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn("attempt", lit(attempt_number)).select("*", seeds)
        candidates = seeded.select(*_ENTITY_KEY, "count", surrogate.alias("surrogate"))
        candidates = scratch.store(f"draws-{attempt_number}", candidates)
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct(*_ENTITY_KEY, "count")).alias("entity")
        )
        accepted = deduplicated.join(reserved, "surrogate", "left_anti").select(
            "entity.*", "surrogate"
        )
        accepted = scratch.store(f"winners-{attempt_number}", accepted)
        assigned.append(accepted)
        if accepted.count() == candidates.count():
            return reduce(DataFrame.union, assigned)
        pending = candidates.join(accepted, _ENTITY_KEY, "left_anti").drop("surrogate")
        reserved = reserved.union(accepted.select("surrogate"))
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )
