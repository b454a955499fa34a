"""Finding licence statements by sentence rules (German et al. 2010), with SQL functions only.

A text is cut into sentences, each normalised sentence is mapped to the identifier of a known one,
and the sequence of identifiers is matched against ordered rules. It all happens within the row, in
one scan without a shuffle.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.llm import license_rules as known

UNKNOWN = "Unknown"

# Stands for a sentence about something else, which no rule can reach across.
_NON_LICENSE_ID = "-"

_ABBREVIATION_PATTERN = r"(?i)\b(v|ver|no|e\.g|i\.e)\.(?=\s)"
_COMMENT_MARKER_PATTERN = r"(?m)^[ \t]*(?:[#*;%]+|/[/*]+|--|<!--)"
_LIST_MARKER_PATTERN = r"^\W*+\w{0,2}\W*+$"
# Notices are often wrapped, so a lone line break ends a sentence only before a typical opening.
_SENTENCE_END_PATTERN = (
    r"[.!?][\"')]*\s+|(?<=met|conditions):\s+|\n[ \t\r]*\n"
    r"|\n(?=[ \t]*(?:Copyright|©|SPDX|Licen[cs]ed|Released|Permission|Redistribution"
    r"|All [Rr]|This ))"
)
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"[^\p{L}\p{N}]+", " "),
    ("licenc", "licens"),
    (r"(?:(?<=gpl)| )(?:v|ver) ?(?=\d)", " version "),
)


def scan_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: the id, ``licenses``, ``category``, ``sentence_ids`` and ``n_unknown``.

    ``licenses`` lists each licence stated anywhere in the text once, in order of appearance, and
    ``category`` is that of the strictest. ``sentence_ids`` is the evidence. ``n_unknown`` counts
    the sentences that speak of licensing in words that are not known. A text with such evidence but
    no licence has the category "unknown"; any other, null and empty included, has "none". Every row
    is scanned whole and on its own, even if its id is null or repeated.
    """
    text = F.col(text_column)
    identifiers = F.when(
        _has_keyword(text), F.transform(_split_sentences(text), _classify_sentence)
    )
    recognised = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(identifiers, F.array()).alias("sentences"),
    )
    matched = recognised.select(
        "id",
        _match_licenses(F.col("sentences")).alias("licenses"),
        F.array_remove("sentences", _NON_LICENSE_ID).alias("sentence_ids"),
    )
    return matched.select(
        F.col("id").alias(id_column),
        "licenses",
        _categorize_licenses(F.col("licenses"), F.col("sentence_ids")).alias(
            "category"
        ),
        "sentence_ids",
        F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN)).alias(
            "n_unknown"
        ),
    )


def _has_keyword(text: Column) -> Column:
    def has_any(lowered: Column) -> Column:
        return reduce(or_, map(lowered.contains, known.KEYWORDS))

    # As the one element of an array, the text is lowered once and not once per keyword.
    return F.exists(F.array(F.lower(text)), has_any)


def _split_sentences(text: Column) -> Column:
    """The text's sentences: normalised if they have a keyword, and otherwise null."""
    plain = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_MARKER_PATTERN, ""), _ABBREVIATION_PATTERN, "$1"
    )

    def normalised(sentence: Column) -> Column:
        spelled = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
        for pattern, replacement in _NORMALIZATION_RULES:
            spelled = F.regexp_replace(spelled, pattern, replacement)
        return F.when(_has_keyword(sentence), spelled)

    worded = F.filter(
        F.split(plain, _SENTENCE_END_PATTERN),
        lambda sentence: ~sentence.rlike(_LIST_MARKER_PATTERN),
    )
    return F.transform(worded, normalised)


def _classify_sentence(sentence: Column) -> Column:
    def first_fitting(wordings: Mapping[str, str]) -> Column:
        return F.coalesce(
            *(F.when(sentence.rlike(text), name) for name, text in wordings.items())
        )

    return F.coalesce(
        F.when(sentence.isNull(), _NON_LICENSE_ID),
        F.when(
            sentence.rlike(known.GRANT_PREFIX_PATTERN),
            first_fitting(known.GRANT_PATTERNS),
        ),
        first_fitting({**known.CLAUSE_PATTERNS, UNKNOWN: known.LICENSE_HINT_PATTERN}),
        F.lit(_NON_LICENSE_ID),
    )


def _match_licenses(identifiers: Column) -> Column:
    """Each rule in turn rewrites its sentences as ``=LICENCE``; those marks are the result."""
    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    for name, sentences in known.RULES:
        sequence = F.regexp_replace(
            sequence, f"(?<= ){known.PREAMBLE_PATTERN}{sentences}(?= )", f"={name}"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"=(\S+)")))


def _categorize_licenses(licenses: Column, evidence: Column) -> Column:
    listed = F.array_join(licenses, " ")
    strictest = (
        F.when(listed.rlike(f"(^| )({beginnings})"), category)
        for category, beginnings in known.CATEGORY_PATTERNS.items()
    )
    return F.coalesce(
        *strictest, F.when(F.size(evidence) > 0, "unknown").otherwise("none")
    )
