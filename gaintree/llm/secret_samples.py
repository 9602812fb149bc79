"""Synthetic training data for the secret scanner, for teams with no real credentials to train on.

Keys are random by definition, so they can be generated. Non-secret identifiers are built from
words in the corpus, which adapts the scanner to the corpus's languages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sequence,
    shiftrightunsigned,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    xxhash64,
)

from gaintree.functions.values import column
from gaintree.llm.training import balanced_sample

# Alphabets of common key encodings: hexadecimal and base 32, 36, 62 and 64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words that are common in code identifiers, regardless of the language of the surrounding text.
_CODE_WORDS = """
    abstract add array buffer build by cache check class client config connection context count
    create data default delete element error event factory file find for from get handler http id
    index input item json key length list load manager max message model name node number object of
    output parse path process query read request response result service session set size source
    start state string system table test text time to type update url user value version with write
""".split()

_GENERATED_ROWS = 8000
_PHRASES_PER_DOCUMENT = 20


def training_samples(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_docs: int = 2000,
) -> DataFrame:
    """Return ``(sample, is_secret)`` rows of synthetic keys and identifiers in common styles.

    Identifiers are built from programming terms and from phrases in up to ``max_docs`` sampled
    documents. If there is no text, only the programming terms are used.
    """
    seeds = docs.sparkSession.range(_GENERATED_ROWS)
    seed = col("id")
    texts = docs.select(
        column(id_col).alias("id"),
        column(text_col).alias("text"),
        lit(0).alias("label"),
    )
    phrases = regexp_extract_all("text", lit(r"(?<!\S)([a-z]+ [a-z]+ [a-z]+)(?!\S)"))
    corpus_phrases = balanced_sample(texts, max_docs, "text").select(
        explode(F.slice(array_distinct(phrases), 1, _PHRASES_PER_DOCUMENT)).alias(
            "phrase"
        )
    )
    code_phrase = concat_ws(
        " ", *(_choose_by_hash(lit(_CODE_WORDS), seed, lit(i)) for i in range(3))
    )
    negatives = corpus_phrases.union(seeds.select(code_phrase)).select(
        _generate_identifier(col("phrase")), lit(False)
    )
    return negatives.union(seeds.select(_key(seed), lit(True))).toDF(
        "sample", "is_secret"
    )


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return get(choices, pmod(F.hash(*seeds), size(choices)))


def _key(seed: Column) -> Column:
    alphabet = _choose_by_hash(
        array(*(split(lit(chars), "") for chars in _KEY_ALPHABETS)), seed
    )
    positions = sequence(lit(1), lit(40))
    return array_join(
        transform(positions, lambda pos: _choose_by_hash(alphabet, seed, pos)), ""
    )


def _generate_identifier(phrase: Column) -> Column:
    pascal = translate(initcap(phrase), " ", "")
    camel = concat(left(phrase, lit(1)), substr(pascal, lit(2)))
    snake, kebab, path, joined = (
        translate(phrase, " ", sep) for sep in ("_", "-", "/", "")
    )
    serial = shiftrightunsigned(xxhash64(phrase), 1).cast("string")
    numbered = concat_ws(" ", phrase, right(serial, lit(4)), substring(serial, 5, 2))
    styles = array(
        *(
            pascal,
            camel,
            snake,
            kebab,
            path,
            joined,
            upper(snake),
            upper(joined),
            serial,
        ),
        translate(initcap(phrase), " ", "-"),
        replace(numbered, lit(" "), _choose_by_hash(lit(["-", "_", "/"]), serial)),
        concat(camel, right(serial, lit(2))),
    )
    return _choose_by_hash(styles, phrase)
