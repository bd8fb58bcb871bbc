"""Licence scanning by canonical digest: texts with only legally insignificant differences have the same hash.

Each document is looked up as a whole to detect licence files, and by paragraph and line to detect headers and
notices. Only complete segments match, so modified terms and passing mentions are never reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import evaluate_once
from skyledger.llm.frames import join_lookup, clean_text_col
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage

_LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\n©(]*+"
# Match a copyright statement up to the end of the line or the start of the licence terms.
# Wrapped licence text that happens to start with "copyright" is excluded.
_COPYRIGHT_PATTERN = (
    r"(?:copyright\b(?!\W+(?:notice|holder|owner|law|and|licen))|©|\(c\) *\d{4})"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released) under|$)"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?=\s+\p{L})"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# Equivalent spellings in licence text, as they appear after removing whitespace and punctuation.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def compute_canonical_digests(catalogue: DataFrame) -> DataFrame:
    """Return a catalogue's distinct `licence` and hex `digest` pairs. The result is itself a valid catalogue.

    Each catalogue row has a `licence` with its `text`, a precomputed `digest`, or both. Rows with a null
    `licence`, and texts that are empty after canonicalisation, are skipped.
    """
    canonical_text = (
        evaluate_once(_to_canonical_text(_normalise_lines(clean_text_col("text"))))
        if "text" in catalogue.columns
        else F.lit("")
    )
    provided_digest = F.lower("digest") if "digest" in catalogue.columns else F.lit("")
    entries = catalogue.select(
        "licence", provided_digest.alias("given"), canonical_text.alias("unit")
    ).dropna(subset="licence")
    computed_digest = F.when(
        F.col("unit") != "", F.lower(F.hex(_hash_text(F.col("unit"))))
    )
    digests = entries.select(
        "licence", F.explode(F.array("given", computed_digest)).alias("digest")
    )
    return digests.where(F.col("digest").rlike(r"\A[0-9a-f]{64}\z")).distinct()


def scan_licences(
    docs: DataFrame, catalogue: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add the sorted `licences` found in each text, and an `is_licence_text` flag for whole-text matches.

    If the whole text matches, paragraph and line matches are ignored. `catalogue` is interpreted as in
    `compute_canonical_digests`; a text listed under several licences matches all of them. Null and empty texts
    match nothing, duplicate rows are preserved, and output columns overwrite input columns of the same name.
    Texts are never truncated, and only the digests of matches are shuffled.
    """
    digests = stage(
        compute_canonical_digests(catalogue).withColumn("digest", F.unhex("digest"))
    )

    text_key = F.unhex(F.sha2(clean_text_col(text_col), 256))
    normalised = docs.select(
        text_key.alias("text_key"),
        evaluate_once(_normalise_lines(clean_text_col(text_col))).alias("lines"),
    )
    segment_array = F.concat(
        F.array("lines"), F.split("lines", r"\n\n+"), F.split("lines", r"\n")
    )
    segments = normalised.select(
        "text_key", F.posexplode(F.array_distinct(segment_array)).alias("place", "part")
    )
    hashed = segments.select(
        "text_key",
        "place",
        evaluate_once(_hash_text(_to_canonical_text(F.col("part")))).alias("digest"),
    )
    is_full_match = F.min("place") == 0
    full_match_licences = F.collect_set(F.when(F.col("place") == 0, F.col("licence")))
    licences = F.sort_array(
        F.when(is_full_match, full_match_licences).otherwise(F.collect_set("licence"))
    )
    matches = lookup_join(hashed, digests, ["digest"]).groupBy("text_key")
    licences_by_text = matches.agg(
        licences.alias("licences"), is_full_match.alias("is_licence_text")
    )
    scanned = join_lookup(docs, {"text_key": text_key}, stage(licences_by_text))
    defaults = {
        "licences": F.array().cast("array<string>"),
        "is_licence_text": F.lit(False),
    }
    return scanned.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _normalise_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright statements and list numbers, and keep only letters, digits and newlines."""
    lowered = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    terms = F.regexp_replace(
        lowered,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})|[.:;] +{_LIST_NUMBER_PATTERN}",
        "",
    )
    return F.regexp_replace(terms, r"[^\p{L}\p{N}\n]+", "")


def _to_canonical_text(lines: Column) -> Column:
    """Concatenate normalised lines into one string.

    "All rights reserved" followed by further lines is treated as part of the copyright statement and removed.
    """
    terms = F.replace(lines, F.lit(f"{_RIGHTS_RESERVED_TEXT}\n"), F.lit(""))
    return F.replace(terms, F.lit("\n"), F.lit(""))


def _hash_text(text: Column) -> Column:
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.unhex(F.sha2(text, 256))
