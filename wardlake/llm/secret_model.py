"""Character-level Markov models that distinguish random strings from identifiers, and their training data."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from wardlake.llm.columns import create_literal_df
from wardlake.llm.samples import SAMPLE_TASKS, distinct_sample

# Character classes used in keys and identifiers. The last is a single catch-all symbol for any other character.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    "\0",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(code)) % len(_ALPHABET) for code in range(256)]
)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)

# Interpolation weight of the class-level model. This smoothing stops unseen words from being scored as random.
_CLASS_WEIGHT = 0.3

# Common source code words, so identifiers can be generated even from a tiny or prose-only corpus.
_CODE_WORDS = """
abstract access account add address application array async auth base buffer build cache callback change check
class client close column component config connection content context controller count create current data
database default delete display document element enable error event exception execute factory field file filter
format function get group handler header helper image index input instance interface item key length line list
load local manager max message method min model module name network number object option output page parse path
pool process product property provider query read remove request resource response result server service session
set settings size source start state status stream string system table target test text time timeout type update
user util validate value version view window worker write
"""


@dataclass(frozen=True)
class SecretModel:
    """``bits[a, b]`` is the log2 likelihood ratio of ``b`` following ``a`` in a random string versus an identifier."""

    bits: np.ndarray

    def log_ratio(self, token: str) -> float:
        """Return the token's total log-likelihood ratio in bits. Positive values suggest a random string."""
        symbols = _BYTE_TO_SYMBOL[
            np.frombuffer(token.encode("ascii", "replace"), np.uint8)
        ]
        return float(self.bits[symbols[:-1], symbols[1:]].sum())


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit first-order Markov models of identifiers and random strings on all ``samples`` (``token``, ``is_random``).

    Transitions are counted in Spark, so fewer than 10,000 rows are collected. Samples containing a null are
    skipped. With no samples, the two models are identical and no token is scored as random.
    """
    token = regexp_replace("token", r"[^A-Za-z0-9+/_-]", "?").alias("token")
    transitions = (
        samples.select(col("is_random").cast("int"), token)
        .filter(col("is_random").isNotNull() & (length("token") > 1))
        .withColumn("at", explode(sequence(lit(1), length("token") - 1)))
        .groupBy("is_random", substring("token", col("at"), 2))
        .count()
    )
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (prev_char, next_char), count in transitions.collect():
        counts[
            is_random, _BYTE_TO_SYMBOL[ord(prev_char)], _BYTE_TO_SYMBOL[ord(next_char)]
        ] += count
    identifier_probs, random_probs = map(_transition_probabilities, counts)
    return SecretModel(np.log2(random_probs / identifier_probs))


def generate_labelled_samples(
    documents: DataFrame,
    text_column: str = "text",
    *,
    max_documents: int = 1_000,
    max_word_trigrams: int = 12_000,
    random_strings: int = 4_000,
) -> DataFrame:
    """Generate synthetic training samples (``token``, ``is_random``) for a corpus without manual labels.

    Negative samples are identifiers in common naming styles, built from up to ``max_word_trigrams`` word
    trigrams from up to ``max_documents`` texts, both sampled by hash. Positive samples are
    ``random_strings`` digests, each encoded in the common key alphabets.
    """
    spark = documents.sparkSession
    texts = distinct_sample(
        documents.select(col(text_column).cast("string").alias("text")).dropna(),
        max_documents,
    )
    pattern = lit(r"(?<!\S)[a-z]{2,20}\s[a-z]{2,20}\s[a-z]{2,20}(?!\S)")
    trigram = explode(regexp_extract_all(lower("text"), pattern, 0)).alias("triple")
    corpus_trigrams = (
        texts.select(trigram)
        .orderBy(xxhash64("triple"))
        .limit(max_word_trigrams)
        .repartition(SAMPLE_TASKS)
    )
    code_trigrams = create_literal_df(
        spark, [{"text": _CODE_WORDS}], "text string"
    ).select(trigram)
    identifier = explode(_generate_identifiers(split("triple", r"\s"))).alias("token")
    negative_samples = corpus_trigrams.union(code_trigrams).select(
        identifier, lit(False).alias("is_random")
    )
    return negative_samples.union(
        spark.range(random_strings).select(
            explode(_generate_random_keys(col("id"))), lit(True)
        )
    )


def _generate_identifiers(words: Column) -> Column:
    capitalised = transform(words, lambda word: initcap(word))
    number = pmod(xxhash64(words), lit(100_000)).cast("string")
    version = left(number, pmod(F.hash(words), lit(3)) + 1)
    return array(
        *(
            array_join(words, separator)
            for separator in ("", "_", "-", "/", "___", "--+--")
        ),
        array_join(capitalised, ""),
        concat(words[0], capitalised[1], version, capitalised[2]),
        concat(words[0], version, words[1], lit("_"), words[2]),
        upper(concat_ws("_", words[0], concat(words[1], version), words[2])),
        concat(capitalised[0], lit("_"), number, lit("/"), words[1]),
        concat_ws("-", number, reverse(number), words[2]),
    )


def _generate_random_keys(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = rtrim(F.base64(unhex(hex_digest)), lit("="))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    return array(
        hex_digest,
        upper(hex_digest),
        base64,
        url_safe,
        base62,
        lower(base62),
        upper(base62),
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return character transition probabilities, interpolated with class-level transition probabilities."""
    class_membership = (
        _SYMBOL_TO_CLASS[:, None] == np.arange(len(_CHAR_CLASSES))
    ).astype(float)
    class_transitions = class_membership.T @ counts @ class_membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    class_probs = (
        class_membership
        @ (class_transitions / class_membership.sum(axis=0))
        @ class_membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _CLASS_WEIGHT) * char_probs + _CLASS_WEIGHT * class_probs
