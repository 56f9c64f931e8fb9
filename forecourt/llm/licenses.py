"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Every word n-gram in the corpus is hashed and joined to the template n-grams. Each match votes for a
*diagonal*: its position in the document minus its position in the template. A verbatim copy puts
all its votes on one diagonal. Each inserted or deleted word shifts subsequent votes by one, so
nearby diagonals are merged into bands. Each band's span is then verified by its word-level edit
distance to the template.

Only matches are shuffled, never full texts, and group size is bounded by the matches per document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    ROW_KEY,
    row_key,
    text_or_empty,
    join_document_results,
)
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.words import PLAIN_WORD, plain_words, split_plain
from forecourt.operators.rows import create_literal_df
from forecourt.scratch import checkpoint_to_parquet

# Caps the broadcast size: each template word adds one row of about 200 bytes.
MAX_TEMPLATE_WORDS = 250_000
# Maximum number of consecutive inserted or deleted words across which diagonals are merged.
_MAX_DIAGONAL_DRIFT = 8
# For edit distance, each distinct template word is encoded as one character from this code point up.
_BASE_CODE_POINT = 0x10000
_UNKNOWN_WORD_CHAR = "?"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of verified spans sorted by start position.

    Each span has ``start`` and ``end`` (zero-based ``plain_words`` offsets, end exclusive), the
    ``template`` index, ``label`` and ``similarity``. Spans may overlap, and every occurrence of an
    exact-match template is reported. Null or empty text has no words or spans. Results depend only
    on each row's text, so null ids and duplicate rows are allowed.
    """
    template_df = _build_template_table(documents.sparkSession, templates, ngram_size)
    widths = sorted(
        {min(ngram_size, len(_tokenize_template(template))) for template in templates}
    )
    tokenized = documents.select(row_key(), plain_words(text_or_empty()).alias("words"))
    template_ngrams = _explode_ngrams(
        template_df.select("template", "width", "drift", "words"), widths
    )
    template_ngrams = template_ngrams.filter("width = gram_width").drop("gram_width")
    template_ngrams = template_ngrams.withColumnsRenamed(
        {"place": "offset", "run": "wanted"}
    )

    matches = _explode_ngrams(tokenized, widths).join(
        F.broadcast(template_ngrams), "gram"
    )
    for index in range(widths[-1]):
        same_word = F.col(f"run.word{index}") == F.col(f"wanted.word{index}")
        matches = matches.filter((F.col("width") <= index) | same_word)

    spans = _verify_bands(_merge_diagonals(_aggregate_diagonals(matches)), template_df)
    span = F.struct("start", "end", "template", "label", "similarity")
    sorted_spans = F.sort_array(F.collect_list(span)).alias("licenses")
    licenses_by_row = checkpoint_to_parquet(spans.groupBy(ROW_KEY).agg(sorted_spans))
    n_words = F.regexp_count(text_or_empty(), F.lit(PLAIN_WORD)).cast("long")
    with_word_counts = documents.withColumn("n_words", n_words)
    return join_document_results(
        with_word_counts,
        licenses_by_row,
        lambda licenses: {"licenses": F.coalesce(licenses, F.array())},
    )


def _tokenize_template(template: Template) -> list[bytes]:
    return split_plain(template.text.encode())


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template, with its words and ``spelling`` (one character per word)."""
    lengths = [len(_tokenize_template(template)) for template in templates]
    if ngram_size < 1 or not all(lengths) or not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"k-grams and templates need words, at most {MAX_TEMPLATE_WORDS} in all"
        )
    rows = []
    for template_id, template in enumerate(templates):
        words = _tokenize_template(template)
        word_to_char = {
            word: chr(_BASE_CODE_POINT + index) for index, word in enumerate(words)
        }
        max_edits = math.floor(round((1 - template.min_similarity) * len(words), 9))
        encoded = "".join(word_to_char[word] for word in words)
        width = min(ngram_size, len(words))
        drift = min(max_edits, _MAX_DIAGONAL_DRIFT)
        rows.append((template_id, *template, width, drift, encoded))
    schema = (
        "template int, label string, text string, min_similarity double, width int, drift int, "
        "spelling string"
    )
    return create_literal_df(spark, rows, schema).withColumn(
        "words", plain_words(F.col("text"))
    )


def _explode_ngrams(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and width, hashed as ``gram``."""
    other_cols = [name for name in tokenized.columns if name != "words"]
    word_fields = [f"word{index}" for index in range(widths[-1])]
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(word_fields)
    )
    word_windows = tokenized.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )

    def build_ngram_columns(width: int) -> list[Column]:
        return [
            F.lit(width),
            F.xxhash64(F.lit(width), *(f"run.{name}" for name in word_fields[:width])),
        ]

    ngrams = F.stack(
        F.lit(len(widths)),
        *(column for width in widths for column in build_ngram_columns(width)),
    )
    return word_windows.select("*", ngrams.alias("gram_width", "gram"))


def _aggregate_diagonals(matches: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal, bounded by the template's word count."""
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    votes = F.collect_set(F.struct("place", "offset")).alias("votes")
    return matches.groupBy(ROW_KEY, "template", "drift", diagonal).agg(votes)


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of consecutive diagonals that are at most the template's ``drift`` apart."""
    window = Window.partitionBy(ROW_KEY, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    bands = diagonals.withColumn("is_apart", gap > F.col("drift"))
    bands = bands.withColumn("band", F.count_if("is_apart").over(window))
    votes = F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    return bands.groupBy(ROW_KEY, "template", "band").agg(votes)


def _verify_bands(bands: DataFrame, template_df: DataFrame) -> DataFrame:
    """Keep the bands whose span meets the template's similarity threshold.

    Each vote's words have already been checked against the template, so the span is reconstructed
    from the votes. Words outside any matching n-gram count as edits, which can only lower the
    similarity.
    """
    width = F.col("width")
    min_similarity = F.col("min_similarity")
    template_length = F.length("spelling")
    start = F.col("votes")[0]["place"]
    end = F.element_at("votes", -1)["place"] + width
    spans = (
        bands.join(F.broadcast(template_df.drop("text", "words")), "template")
        .withColumns({"start": start.cast("long"), "end": end.cast("long")})
        .filter(
            (F.size("votes") * width >= min_similarity * template_length)
            & (min_similarity * (end - start) <= template_length)
        )
    )

    def append_ngram(acc: Column, vote: Column) -> Column:
        prefix = F.rpad(
            acc, (vote["place"] - F.col("start")).cast("int"), _UNKNOWN_WORD_CHAR
        )
        return F.concat(prefix, F.substring("spelling", vote["offset"] + 1, width))

    max_length = F.greatest(template_length, end - start)
    distance = F.levenshtein(F.aggregate("votes", F.lit(""), append_ngram), "spelling")
    spans = spans.withColumn("similarity", (max_length - distance) / max_length)
    return spans.filter(F.col("similarity") >= min_similarity)
