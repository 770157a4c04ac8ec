"""Rule-based classification of request outcomes from English resolution descriptions.

Matching on verbs alone is ambiguous: "was repaired", "could not be repaired" and "will be repaired"
are three different outcomes. Each clause is therefore split at its first negation or future marker,
and each rule is matched only against the affirmed ("done"), negated ("denied") or future
("planned") text.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.projection import compute_once

NEGATIONS = (
    "no not never none nothing nobody neither nor without unable failed refused".split()
)

_NEGATION_PATTERN = rf"\b(?:{'|'.join(NEGATIONS)})\b"
_FUTURE_PATTERN = r"\b(?:will|shall|would|should|must|may|be|being|scheduled|needs?|awaiting|until|if)\b"
# "And" is a clause boundary, except before a bare participle as in "will be cleaned and repaired".
_CLAUSE_END_PATTERN = (
    r"[.,;:!?]|\b(?:but|so|because|however|although)\b"
    r"|\band\b(?! \w+ed\b(?! (?:the|an?|it|them)\b))"
)
_FIXED_PATTERN = (
    r"\b(?:fixed|repaired|corrected|cleaned|cleared|removed|restored|replaced|resolved|remedied"
    r"|abated)\b|\bput\b.{0,40}\bright\b"
)
_FIX_VERB_PATTERN = rf"{_FIXED_PATTERN}|\b(?:fix|repair|correct|clean|remove|restore|replace|resolve)s?\b"


class OutcomeRule(NamedTuple):
    """A rule that assigns ``outcome`` when ``pattern`` matches the text in the given ``mood``."""

    outcome: str
    mood: Literal["done", "denied", "planned"]
    pattern: str


# Rules are evaluated in order; the first match takes precedence.
DEFAULT_OUTCOME_RULES = (
    OutcomeRule("not fixed", "denied", _FIX_VERB_PATTERN),
    OutcomeRule(
        "not fixed",
        "done",
        r"\b(?:unresolved|unrepaired|uncorrected|persists|still exists)\b",
    ),
    OutcomeRule("fixed", "done", _FIXED_PATTERN),
    OutcomeRule(
        "enforced",
        "done",
        r"\b(?:a fine|fined|warn(?:ed|ing)|summons|cited|citation|issued)\b",
    ),
    OutcomeRule(
        "nothing found",
        "denied",
        r"\b(?:sign|evidence|violation|find|found|observe|locate)",
    ),
    OutcomeRule(
        "nothing found", "done", r"\bunfounded\b|(?m)\b(?:found|observed|saw) $"
    ),
    OutcomeRule(
        "not reached",
        "denied",
        r"\b(?:access|entry|enter|reach|contact|answer|open|home)",
    ),
    OutcomeRule(
        "not reached", "done", r"\b(?:insufficient|incomplete|vague|inaccessible)\b"
    ),
    OutcomeRule(
        "duplicate",
        "done",
        r"duplicate|\b(?:earlier|previous|already).* (?:report|complaint)",
    ),
    OutcomeRule(
        "referred",
        "done",
        r"\b(?:referred|forwarded|transferred|redirected|(?:passed|handed) )",
    ),
    OutcomeRule("referred", "denied", r"\b(?:jurisdiction|responsib)"),
    OutcomeRule(
        "pending", "planned", rf"{_FIX_VERB_PATTERN}|\b(?:will|scheduled|awaiting)\b"
    ),
    OutcomeRule(
        "pending",
        "done",
        r"\b(?:pending|queued?|in progress|under (?:review|investigation))\b",
    ),
)


def normalise_text(description: Column) -> Column:
    """Lowercase a description and expand negative contractions."""
    return F.regexp_replace(F.lower(description), r"n['’]t\b|(?<=\bcan)not\b", " not")


def with_outcome(
    df: DataFrame,
    description_col: str,
    rules: Sequence[OutcomeRule] = DEFAULT_OUTCOME_RULES,
) -> DataFrame:
    """Add ``outcome`` from the first rule matching ``description_col``, defaulting to 'unclear'."""
    normalised = F.regexp_replace(normalise_text(F.col(description_col)), r"\s+", " ")
    clauses_df = compute_once(
        df, _clauses=F.regexp_replace(normalised, _CLAUSE_END_PATTERN, "\n")
    )

    def extract_clause_suffixes(marker: str) -> Column:
        return F.array_join(
            F.regexp_extract_all("_clauses", F.lit(f"{marker}.*"), 0), "\n"
        )

    mood_cols = {
        "_done": F.regexp_replace(
            "_clauses", f"(?:{_NEGATION_PATTERN}|{_FUTURE_PATTERN}).*", ""
        ),
        "_denied": extract_clause_suffixes(_NEGATION_PATTERN),
        "_planned": extract_clause_suffixes(_FUTURE_PATTERN),
    }
    matches = [
        F.when(F.col(f"_{rule.mood}").rlike(rule.pattern), rule.outcome)
        for rule in rules
    ]
    outcome = F.coalesce(*matches, F.lit("unclear"))
    return (
        compute_once(clauses_df, **mood_cols)
        .withColumn("outcome", outcome)
        .drop("_clauses", *mood_cols)
    )
