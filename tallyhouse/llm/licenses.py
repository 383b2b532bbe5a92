"""Detect each file's license from its header, falling back to the nearest ancestor license file.

Passages containing license keywords are compared with license templates by cosine similarity of
sparse TF-IDF vectors over word unigrams and bigrams. IDF is computed from the templates alone, so
a file's match never depends on the other files being scanned. Passages are deduplicated across
files so that each is scored once. Everything runs inside the JVM.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    named_struct,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.arrays import any_of
from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.operators.joins import lookup
from tallyhouse.session import prepare
from tallyhouse.sources.scratch import materialize

# Assigned to a license file that matches no template. It overrides licenses in parent directories.
UNKNOWN_LICENSE = "NOASSERTION"

# Limit on the total template text, since the template vectors are broadcast.
MAX_TEMPLATE_CHARS = 4 << 20

# Only passages containing a keyword are scored. A template with none of these adds its own keyword.
_LICENSE_KEYWORDS = "licen,rights,permission,redistribut,unencumbered,commons,cc by,cc-by,cc0,gpl".split(
    ","
)
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying)([-._][^/]*)?\z"
_SENTENCE_END_PATTERN = r"[.!?]\s++|\n[^\n\p{L}\p{N}]*+\n"
# IDF for out-of-vocabulary terms (those in no template), such as names or years.
_OOV_TERM_IDF = 1.0


def _collect_keywords(templates: Sequence[tuple[str, str]]) -> list[str]:
    """Return the default keywords plus the longest word of each template they do not cover."""
    texts = (text.lower() for _, text in templates)
    uncovered_texts = (
        text
        for text in texts
        if not any(keyword in text for keyword in _LICENSE_KEYWORDS)
    )
    longest_words = {max(re.split(r"\W+", text), key=len) for text in uncovered_texts}
    return [*_LICENSE_KEYWORDS, *sorted(longest_words - {""})]


def _extract_candidate_passages(text: Column, keywords: Sequence[str]) -> Column:
    """Return every line and sentence containing a keyword, plus those sentences concatenated."""

    def has_keyword(lower_text: Column) -> Column:
        return any_of(lower_text.contains(keyword) for keyword in keywords)

    def split_passages(lower_text: Column) -> Column:
        sentences = F.filter(split(lower_text, _SENTENCE_END_PATTERN), has_keyword)
        lines = F.filter(split(lower_text, "\n"), has_keyword)
        return concat(lines, sentences, array(array_join(sentences, " ")))

    return array_distinct(
        flatten(transform(F.filter(array(lower(text)), has_keyword), split_passages))
    )


def _compute_term_frequencies(texts_df: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in ``text``, per key."""
    # Normalize "licence" to "license" and version "2.0" to "2".
    us_spelling = replace(lower("text"), lit("licenc"), lit("licens"))
    normalized = regexp_replace(us_spelling, r"\.0\b", "")
    words = col("words")
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return (
        texts_df.withColumn(
            "words", regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
        )
        .select(
            *key_columns, explode(array_compact(concat(words, bigrams))).alias("term")
        )
        .groupBy(*key_columns, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _l2_norm() -> Column:
    return sqrt(F.sum(col("weight") ** 2)).alias("norm")


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's terms with their ``idf`` and L2-normalized weight (``share``)."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Give templates of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    template_array = arrays_zip(*(lit(list(column)) for column in zip(*templates)))
    texts_df = (
        spark.tvf.posexplode(template_array)
        .select("pos", "col.*")
        .toDF("template", "license", "text")
    )
    tf_df = _compute_term_frequencies(texts_df, "template", "license")
    idf_df = tf_df.groupBy("term").agg(
        log((len(templates) + 1) / count("*")).alias("idf")
    )
    tfidf_df = tf_df.join(broadcast(idf_df), "term").withColumn(
        "weight", expr("tf * idf")
    )
    return materialize(
        tfidf_df.join(
            broadcast(tfidf_df.groupBy("template").agg(_l2_norm())), "template"
        ).select(
            "template",
            "license",
            "term",
            "idf",
            (col("weight") / col("norm")).alias("share"),
        )
    )


def _match_templates(
    passages_df: DataFrame, vectors_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template ``match`` for each ``passage`` that reaches ``min_similarity``."""
    tfidf_df = materialize(
        _compute_term_frequencies(passages_df, "passage")
        .join(broadcast(vectors_df.select("term", "idf").distinct()), "term", "left")
        .select(
            "passage",
            "term",
            expr(f"tf * coalesce(idf, {_OOV_TERM_IDF})").alias("weight"),
        )
    )
    dot_products_df = (
        tfidf_df.join(broadcast(vectors_df), "term")
        .groupBy("passage", "template", "license")
        .agg(F.sum(col("weight") * col("share")).alias("evidence"))
    )
    similarity = F.round(col("evidence") / col("norm"), 6).alias("similarity")
    match = struct(F.round("evidence", 6).alias("evidence"), "license", similarity)
    return (
        dot_products_df.join(tfidf_df.groupBy("passage").agg(_l2_norm()), "passage")
        .where(similarity >= min_similarity)
        .groupBy("passage")
        .agg(max_by(match, struct(similarity, match)).alias("match"))
    )


def _directory_parts() -> Column:
    """Return the directory components of ``path`` as an array, excluding the file name."""
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _resolve_inherited_licenses(classified_df: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file in or above each ``directory``, along with its match."""
    license_files_df = (
        classified_df.where(col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max(struct("match", "path")).alias("declared"))
    )
    depths = sequence(lit(0), size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    ancestors_df = (
        classified_df.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    return (
        lookup(ancestors_df, license_files_df, "ancestor")
        .groupBy("directory")
        .agg(max_by("declared", size("ancestor")).alias("nearest"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``path`` with the ``license`` that applies to its ``text``.

    ``similarity`` is the cosine similarity to the template, and ``declared_in`` is the path of the
    declaring file. If the text declares no license, it is ``inherited`` from the nearest directory
    with a file named like LICENSE or COPYING, or is null if there is none. When a text or directory
    has several licenses, the one with the most matching text is used; ties go to the last by name.

    Null or empty text declares no license, and a null path inherits none. Null ids and duplicate
    rows are preserved, and other columns are ignored.
    """
    vectors_df = _build_template_vectors(prepare(files.sparkSession), templates)
    scanned_df = materialize(
        files.select(
            monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _extract_candidate_passages(
                col("text"), _collect_keywords(templates)
            ).alias("passages"),
        )
    )
    passages_df = scanned_df.select("file", explode("passages").alias("text"))
    passages_df = passages_df.withColumn("passage", xxhash64("text"))
    matches_df = _match_templates(
        passages_df.drop("file").distinct(), vectors_df, min_similarity
    )
    file_matches_df = (
        lookup(passages_df, matches_df, "passage")
        .groupBy("file")
        .agg(F.max("match").alias("match"))
    )
    unknown_match = named_struct(
        *map(lit, ("evidence", 0.0, "license", UNKNOWN_LICENSE, "similarity", None))
    )
    match = coalesce(
        "match", when(col("path").rlike(_LICENSE_FILE_PATTERN), unknown_match)
    )
    classified_df = materialize(
        scanned_df.join(file_matches_df, "file", "left").select(
            "doc_id",
            "path",
            _directory_parts().alias("directory"),
            match.alias("match"),
        )
    )
    effective_license = when(col("match").isNull(), col("nearest")).otherwise(
        struct("match", "path")
    )
    return lookup(
        classified_df, _resolve_inherited_licenses(classified_df), "directory", "left"
    ).select(
        "doc_id",
        "path",
        effective_license["match"]["license"].alias("license"),
        effective_license["match"]["similarity"].alias("similarity"),
        effective_license["path"].alias("declared_in"),
        (col("match").isNull() & col("nearest").isNotNull()).alias("inherited"),
    )
