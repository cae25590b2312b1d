"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences. Those with a legal keyword are normalised and mapped to known sentence ids,
and ordered rules then map sequences of ids to licences. No shuffle is required.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.text import map_values
from kerbstone.llm.documents import text_or_empty
from kerbstone.llm.licence_rules import (
    GRANT_PATTERN,
    GRANTS,
    LEGAL_STEMS,
    LICENSING_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenceRule,
)
from kerbstone.operators.columns import evaluate_once

UNKNOWN = "unknown"
NO_LICENCE = "none"

# Notices are hard-wrapped, so a single line break is not a sentence boundary. Nor is a common abbreviation's full stop.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co)\.)\s|\n[^\p{L}\p{N}\n]*+\n"
# A line such as "License: MIT" is treated as a standalone grant sentence.
_LICENCE_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n]*+licen[cs]e[\"'* ]*+:([^\p{L}\n]*+\p{L}.*)"
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `licences` (in order of appearance), `terms` and `sentence_ids` for each input row.

    `terms` is the most restrictive category among the detected licences. If none is detected, it is 'unknown' when
    the text has licensing sentences that match no rule, and 'none' otherwise, including for null or empty text.
    "All rights reserved" directly before a licence is treated as part of its standard header. A licence that never
    appears with a known version is reported by family, such as 'GPL'. Duplicate rows are scanned independently.
    """
    texts = docs.select("doc_id", F.lower(text_or_empty()).alias("text"))
    with_sentence_ids = evaluate_once(
        texts, {"sentence_ids": _extract_sentence_ids(F.col("text"))}
    )
    with_licences = evaluate_once(
        with_sentence_ids, {"licences": _licences(F.col("sentence_ids"))}
    )

    strictness = {rule.licence: TERMS.index(rule.terms) for rule in RULES}
    max_strictness = F.array_max(
        F.transform("licences", lambda name: map_values(name, strictness))
    )
    has_licensing_sentence = F.exists(
        "sentence_ids",
        lambda sentence_id: ~sentence_id.isin("copyright", "no-warranty"),
    )
    terms = F.coalesce(
        F.get(F.lit(list(TERMS)), max_strictness),
        F.when(has_licensing_sentence, UNKNOWN).otherwise(NO_LICENCE),
    )
    versioned_families = F.transform(
        "licences", lambda name: F.regexp_extract(name, r"\A(.+?)-\d", 1)
    )
    licences = F.array_except("licences", versioned_families)
    return with_licences.select(
        "doc_id", licences.alias("licences"), terms.alias("terms"), "sentence_ids"
    )


def _extract_sentence_ids(text: Column) -> Column:
    def with_grant_text(sentence: Column) -> Column:
        return F.struct(
            sentence.alias("whole"),
            F.regexp_extract(sentence, f"{GRANT_PATTERN}(.*)", 1).alias("granted"),
        )

    rewritten_text = F.regexp_replace(
        text, _LICENCE_LINE_PATTERN, "\n\nlicensed under $1\n\n"
    )
    sentences = F.transform(
        F.filter(F.split(rewritten_text, _SENTENCE_END_PATTERN), _has_legal_keywords),
        _normalise_sentence,
    )
    sentence_ids = F.flatten(
        F.transform(F.transform(sentences, with_grant_text), _classify_sentence)
    )
    return F.when(_has_legal_keywords(text), sentence_ids).otherwise(F.array())


def _has_legal_keywords(text: Column) -> Column:
    return reduce(or_, map(text.contains, LEGAL_STEMS))


def _normalise_sentence(sentence: Column) -> Column:
    standardised = F.regexp_replace(
        F.replace(sentence, F.lit("licenc"), F.lit("licens")), r"(?<=\d)\+", " or later"
    )
    return F.trim(
        F.regexp_replace(
            F.replace(standardised, F.lit("©"), F.lit(" copyright ")),
            r"[^\p{L}\p{N}]+",
            " ",
        )
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the matching sentence ids in order of appearance. There can be several if full stops are missing."""

    def find_match(sentence_id: str, pattern: str, text: Column) -> Column:
        start = F.nullifzero(F.regexp_instr(text, F.lit(rf"\b(?:{pattern})\b")))
        return F.struct(
            (start - F.length(text)).alias("from_end"), F.lit(sentence_id).alias("name")
        )

    candidates = [
        find_match(sentence_id, pattern, sentence["whole"])
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    candidates += [
        find_match(sentence_id, pattern, sentence["granted"])
        for sentence_id, pattern in GRANTS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*candidates), lambda match: match["from_end"].isNotNull())
    )["name"]
    fallback_ids = F.array_compact(
        F.array(F.when(sentence["whole"].rlike(LICENSING_KEYWORD_PATTERN), UNKNOWN))
    )
    return F.flatten(
        F.slice(
            F.filter(F.array(matched_ids, fallback_ids), lambda ids: F.size(ids) > 0),
            1,
            1,
        )
    )


def _licences(sentence_ids: Column) -> Column:
    """Serialise the ids as "<a><b>", replace each rule's matches with "[licence]" in order, and extract the licences."""

    def build_replacement(rule: LicenceRule) -> Column:
        pattern = "(?:<rights-reserved>)?" + "".join(
            f"<{re.escape(sentence_id)}>" for sentence_id in rule.sentences
        )
        return F.struct(
            F.lit(pattern).alias("run"), F.lit(f"[{rule.licence}]").alias("licence")
        )

    serialised_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        F.array(*map(build_replacement, RULES)),
        serialised_ids,
        lambda acc, rule: F.regexp_replace(acc, rule["run"], rule["licence"]),
    )
    licences = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.+?)\]"), 1))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())
