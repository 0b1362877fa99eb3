"""Text cleaning, classification and matching."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that exporters write in place of a missing value.
NULL_STRINGS = ("None", "nan")


def normalize_place(name: Column) -> Column:
    """Normalise a place name: take the part after the last slash, strip accents and lower-case it.

    Spark SQL has no Unicode normalisation, so NFKD comes from the ICU library bundled with Spark.
    """
    last_part = F.substring_index(name, "/", -1)
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), last_part, F.lit(True)
    )
    unaccented = F.lower(F.regexp_replace(decomposed, r"\p{Mn}", ""))
    return F.when(
        name.isNotNull(), F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))
    )


def classify_keywords(
    text: Column, classes: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first class with a pattern matching the lower-cased text, or the default."""
    lower_text = F.lower(text)
    matches = (
        F.when(lower_text.rlike("(?U)" + "|".join(patterns)), label)
        for label, patterns in classes.items()
    )
    return F.coalesce(*matches, F.lit(default))


def extract_first_pattern(text: Column, patterns: Iterable[str]) -> Column:
    """Return the leftmost match of the first matching pattern, or null if none matches."""
    return F.coalesce(*(F.regexp_substr(text, F.lit(pattern)) for pattern in patterns))


def nullify_null_strings(text: Column) -> Column:
    """Replace the placeholders in ``NULL_STRINGS`` with null."""
    return F.when(~text.isin(*NULL_STRINGS), text)


def clean_phone(phone: Column) -> Column:
    """Remove spaces, hyphens and parentheses from a phone number."""
    return nullify_null_strings(F.translate(phone, " -()", ""))


def fuzzy_match_word(text: Column, words: Iterable[str], max_edits: int) -> Column:
    """Return the closest word by Levenshtein distance, or null if none is within ``max_edits``.

    Ties go to the word that sorts first.
    """
    vocabulary = F.from_json(F.lit(json.dumps(list(words))), "array<string>")
    candidates = F.filter(
        vocabulary, lambda word: F.abs(F.length(word) - F.length(text)) <= max_edits
    )
    scored = F.transform(
        candidates,
        lambda word: F.struct(
            F.levenshtein(text, word).alias("edits"), word.alias("word")
        ),
    )
    return F.array_min(F.filter(scored, lambda score: score["edits"] <= max_edits))[
        "word"
    ]
