"""Test data helpers for the corpus tests. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from gaintree.operators.staging import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """id key label n n_uses size score rule host path plan taken draw weight vector secrets
    token_ids decoded bucket root epoch _w_ _w_size _w_0""".split()


def generate_text(seed, n_words):
    """Generate ``n_words`` pronounceable pseudo-words from a random seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, sources=None):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", sources[i], len(text or "")) for i, text in enumerate(texts)
    ]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df):
    """Add columns whose names could collide with those an operator uses."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {i: min(component) for i, component in components.items()}
