"""Pseudonymization of PII with keyed, format-preserving surrogates, using only Spark built-ins.

Each distinct entity in the corpus gets a surrogate derived from a hash of the secret key and its
value. A candidate that collides with a real entity or another surrogate is regenerated, so distinct
entities stay distinct and all mentions of an entity stay consistent. Texts without PII are only
scanned.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import array_literal
from civicdesk.llm.common.documents import document_key, settle, with_findings
from civicdesk.llm.common.expressions import map_span_gaps, let, array_or_empty
from civicdesk.llm.common.sieve import join_sparse_findings
from civicdesk.llm.entities import (
    GIVEN_NAMES,
    ENTITY_TYPES,
    NAME_ENTITY_TYPE,
    NAME_WORD,
    STRUCTURED_ENTITY_TYPES,
    TITLES,
    WORD_START,
    randomize_characters,
    rotate_given_names,
    match_mention_format,
)
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.joins import salted_join

MAX_FORMAT_PRESERVING_ATTEMPTS = 8

# Every structured entity type has a digit or one of these symbols in its first word. The lookahead
# rejects almost all words without trying each type's pattern.
_STRUCTURED_PATTERN = (
    r"(?=[\p{Ll}\p{Lu}._%-]{0,64}+[0-9@:+(])"
    f"(?:{'|'.join(entity_type.pattern for entity_type in STRUCTURED_ENTITY_TYPES)})"
)
_TOKEN_PATTERN = f"{WORD_START}(?:{_STRUCTURED_PATTERN}|{NAME_WORD})"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
    draws_in_format: int = MAX_FORMAT_PRESERVING_ATTEMPTS,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list them with their types in ``surrogates``.

    Email and IP addresses and phone, card, bank and social security numbers are detected by pattern
    and check digits. A name is detected as a known given name with a surname, or by a preceding
    title; its words are then replaced throughout that text. Surrogates preserve gender, script,
    case, separators and valid check digits. An entity gets a longer surrogate only if no unused one
    is found in ``draws_in_format`` attempts. If several entities generate the same candidate, it is
    assigned to the one with the smallest value.

    Null, empty and PII-free texts are unchanged, and duplicate rows get the same text. The ``key``
    appears in Spark query plans, so treat the logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    mentions = _extract_mentions(docs, given_names)
    entities = mentions.select("kind", "value").distinct()
    surrogate_lookup = _assign_surrogates(entities, key, given_names, draws_in_format)
    is_grouped = F.col("kind").isin(
        [entity_type.name for entity_type in ENTITY_TYPES if entity_type.grouped]
    )
    replacement = match_mention_format(
        F.col("mention"), F.col("value"), F.col("surrogate"), is_grouped
    )
    # Tokens are interleaved with the text between them, so each token has an odd part index.
    part_idx = 2 * F.col("token") + 1
    edit = F.struct(
        part_idx.alias("start"),
        (part_idx + 1).alias("end"),
        "kind",
        replacement.alias("text"),
    )
    edits = (
        salted_join(mentions, surrogate_lookup, ["kind", "value"], "doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )

    def derive_columns(findings: Column) -> dict[str, Column]:
        text = F.when(findings.isNull(), F.col("text")).otherwise(
            _apply_edits(findings["edits"])
        )
        surrogates = F.transform(
            findings["edits"], lambda x: x.dropFields("start", "end")
        )
        return {"text": text, "surrogates": array_or_empty(surrogates)}

    return join_sparse_findings(
        docs, edits, partial(with_findings, derive=derive_columns)
    )


def _extract_mentions(
    docs: DataFrame, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each ``mention`` with its ``doc``, ``token`` index, ``kind`` and ``value``."""
    given_name_pattern = "|".join(
        re.escape(name) for names in given_names.values() for name in names
    )
    name_start_pattern = (
        rf"(?:{TITLES}) |(?=\p{{Lu}})(?=(?:{given_name_pattern}) {NAME_WORD})"
    )
    full_name_pattern = f"(?:{name_start_pattern})({NAME_WORD}(?: {NAME_WORD})?)"
    full_names = F.regexp_extract_all("text", F.lit(WORD_START + full_name_pattern), 1)
    names = F.array_distinct(F.split(F.array_join(full_names, " "), " "))
    mention = F.col("mention")
    candidates = settle(
        docs.filter(
            F.col("text").rlike(
                f"{WORD_START}(?:{_STRUCTURED_PATTERN}|{full_name_pattern})"
            )
        )
        .select(document_key(), names.alias("names"), "text")
        .select("doc", "names", F.posexplode(_tokens()).alias("token", "mention"))
        .filter(F.array_contains("names", mention) | ~NAME_ENTITY_TYPE.fits(mention))
        .drop("names")
    )
    entity = F.coalesce(
        *[
            F.when(
                entity_type.fits(mention),
                F.struct(
                    F.lit(entity_type.name).alias("kind"),
                    entity_type.value(mention).alias("value"),
                ),
            )
            for entity_type in ENTITY_TYPES
        ]
    )
    return settle(candidates.select("*", F.inline(F.array_compact(F.array(entity)))))


def _tokens() -> Column:
    return F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)


def _apply_edits(edits: Column) -> Column:
    parts = F.flatten(
        F.zip_with(
            F.split("text", _TOKEN_PATTERN), _tokens(), lambda a, b: F.array(a, b)
        )
    )
    unedited_spans = let(
        parts,
        lambda all_parts: map_span_gaps(
            edits,
            F.size(all_parts),
            lambda start, length: F.array_join(F.slice(all_parts, start, length), ""),
        ),
    )
    return F.array_join(
        F.zip_with(unedited_spans, edits["text"], lambda a, b: F.concat_ws("", a, b)),
        "",
    )


def _assign_surrogates(
    entities: DataFrame,
    key: str,
    given_names: Mapping[str, Sequence[str]],
    draws_in_format: int,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``value``) pair and known given name."""
    name_mapping = rotate_given_names(given_names, key)
    old_names = array_literal(name_mapping, "string")
    new_names = array_literal(name_mapping.values(), "string")
    name_pairs = F.explode(F.map_from_arrays(old_names, new_names)).alias(
        "value", "surrogate"
    )
    name_surrogates = entities.sparkSession.range(0, 1, 1, 1).select(
        F.lit(NAME_ENTITY_TYPE.name).alias("kind"), name_pairs
    )
    is_known_name = (F.col("kind") == NAME_ENTITY_TYPE.name) & F.col("value").isin(
        list(name_mapping)
    )
    real_entities = pending = settle(entities.filter(~is_known_name))
    assigned = [name_surrogates]
    for attempt in count():
        if pending.isEmpty():
            break
        join_keys = ["kind", "surrogate"]
        reserved = union_pages(
            real_entities.toDF(*join_keys), *[df.select(join_keys) for df in assigned]
        )
        candidates = pending.withColumn(
            "surrogate",
            _generate_surrogate(key, attempt, attempt + 1 - draws_in_format),
        )
        available = candidates.join(reserved, join_keys, "left_anti")
        accepted = settle(
            available.groupBy(join_keys).agg(F.min("value").alias("value"))
        )
        assigned.append(accepted)
        pending = settle(pending.join(accepted, ["kind", "value"], "left_anti"))
    return union_pages(*assigned)


def _generate_surrogate(key: str, attempt: int, extra_characters: int) -> Column:
    kind, value = F.col("kind"), F.col("value")

    def generate_from_seed(seed: Column) -> Column:
        candidate = F.coalesce(
            *[
                F.when(kind == entity_type.name, entity_type.draw(value, seed))
                for entity_type in ENTITY_TYPES
            ]
        )
        padding = F.repeat(F.right(value, F.lit(1)), extra_characters)
        return F.concat(candidate, randomize_characters(padding, F.reverse(seed)))

    hash_input = F.concat_ws("\0", kind, value, F.lit(str(attempt)), F.lit(key))
    return let(F.sha2(hash_input, 256), generate_from_seed)
