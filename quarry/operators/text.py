"""Text-corpus operators: tokens, counts, postings and inverted indexes.

A corpus is a DataFrame with one row per line and at least the columns
``file_uri`` (the file the line came from) and ``line``.  The file identity is
taken at the scan, before any shuffle, so it always names the line's own file.

Aggregations are plain ``groupBy`` so Spark combines map-side before it
shuffles: a word that makes up a large share of all tokens is reduced to one
row per task before the exchange, which keeps hot words from swamping a
single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    alnum_tokens,
    alpha_tokens,
    base_name,
    is_blank,
    phrase_tokens,
    posting_list,
    tokenize_query,
    utf8_weight,
)
from quarry.operators.ordering import global_row_number, ordered_prefix_sum, small_row_number
from quarry.session import stored


def token_occurrences(corpus: DataFrame, file_col: str = "file_uri") -> DataFrame:
    """One row ``(file_uri, word)`` per alphanumeric token occurrence."""
    return corpus.select(F.col(file_col), F.explode(alnum_tokens("line")).alias("word"))


def alpha_token_occurrences(corpus: DataFrame, file_col: str = "file_uri") -> DataFrame:
    """One row ``(file_uri, word)`` per letter-only token occurrence."""
    return corpus.select(F.col(file_col), F.explode(alpha_tokens("line")).alias("word"))


def term_frequencies(corpus: DataFrame) -> DataFrame:
    """``(file, word, count)``: occurrences of each word in each file."""
    return (
        token_occurrences(corpus)
        .groupBy(F.col("file_uri").alias("file"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count(corpus: DataFrame) -> DataFrame:
    """``(word, total_occurrences)`` over the whole corpus, straight from the tokens."""
    return token_occurrences(corpus).groupBy("word").agg(F.count(F.lit(1)).alias("total_occurrences"))


def word_count_from_frequencies(frequencies: DataFrame) -> DataFrame:
    """Sum per-file ``(file, word, count)`` rows up to ``(word, total_occurrences)``."""
    return frequencies.groupBy("word").agg(F.sum("count").cast("long").alias("total_occurrences"))


def word_collocations(corpus: DataFrame) -> DataFrame:
    """``(first_word, second_word, occurrences, lift)`` of neighbouring words on a line.

    ``lift`` is how many times as often the second word follows the first as it
    would if words followed each other by chance: well above 1 for names that a
    word count tears apart.  Pairs are counted before they are shuffled, and
    everything else comes from the counts, which are written once.
    """
    words = corpus.select(alnum_tokens("line").alias("words")).filter(F.size("words") > 1)
    pairs = F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("first_word"), F.slice("words", 2, F.size("words") - 1).alias("second_word")
    )
    counts = words.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = stored(counts, "word-pairs")
    total = counts.agg(F.sum("occurrences").cast("double")).scalar()
    first = counts.groupBy("first_word").agg(F.sum("occurrences").alias("as_first"))
    second = counts.groupBy("second_word").agg(F.sum("occurrences").alias("as_second"))
    lift = F.col("occurrences") * total / (F.col("as_first").cast("double") * F.col("as_second"))
    joined = counts.join(first, "first_word").join(second, "second_word")
    return joined.select("first_word", "second_word", "occurrences", lift.alias("lift"))


def word_count_alpha(corpus: DataFrame) -> DataFrame:
    """``(word, count)`` of letter-only tokens; digits separate tokens."""
    return alpha_token_occurrences(corpus).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_postings(corpus: DataFrame) -> DataFrame:
    """``(word, file)`` once per word and file base name containing it."""
    named = corpus.select(base_name("file_uri").alias("file"), "line")
    return named.select(F.explode(alnum_tokens("line")).alias("word"), "file").distinct()


def index_from_pairs(pairs: DataFrame, file_col: str = "file") -> DataFrame:
    """``(word, file_list)`` from distinct ``(word, file)`` pairs.

    The list of one word is bounded by the number of files, never by the
    number of lines or tokens, because the pairs are distinct.
    """
    return pairs.groupBy("word").agg(posting_list(F.collect_list(file_col)).alias("file_list"))


def word_totals_and_postings(frequencies: DataFrame) -> DataFrame:
    """``(word, total_occurrences, file_count, file_list)`` from ``(file, word, count)`` in one aggregation.

    The frequencies hold each ``(file, word)`` once, so the list of a word is
    bounded by the number of files.
    """
    return frequencies.groupBy("word").agg(
        F.sum("count").cast("long").alias("total_occurrences"),
        F.count("file").alias("file_count"),
        posting_list(F.collect_list("file")).alias("file_list"),
    )


def inverted_index_uris(corpus: DataFrame) -> DataFrame:
    """``(word, file_list)`` with the word's distinct full URIs, sorted and comma-joined."""
    pairs = term_frequencies(corpus).select("word", "file")
    return index_from_pairs(pairs)


def inverted_index_sorted(corpus: DataFrame) -> DataFrame:
    """``(word, file_list)`` with the word's distinct file base names, sorted and comma-joined."""
    return index_from_pairs(distinct_postings(corpus))


def term_occurrences_by_file(corpus: DataFrame, term: str = "juntos") -> DataFrame:
    """``(file, count, rank)`` of one term per file, highest count first.

    The term is lower-cased like the corpus and compared with the tokens
    before anything is shuffled, so only its occurrences reach the exchange.
    """
    word = term.lower()
    per_file = (
        token_occurrences(corpus)
        .where(F.col("word") == F.lit(word))
        .groupBy(F.col("file_uri").alias("file"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = global_row_number(per_file, [F.desc("count"), F.asc("file")])
    return ranked.select("file", "count", F.col("rank").cast("int").alias("rank"))


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank the whole vocabulary: ``(word, total_occurrences, rank)``.

    The rank is computed with a distributed sort, so the vocabulary never has
    to fit into one task.
    """
    return global_row_number(
        counts.select("word", "total_occurrences"),
        [F.desc("total_occurrences"), F.asc("word")],
    ).select("word", "total_occurrences", "rank")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with ``rank`` 1 to k (ties by word)."""
    order: list[Column] = [F.desc("total_occurrences"), F.asc("word")]
    head = counts.select("word", "total_occurrences").orderBy(*order).limit(k)
    return small_row_number(head, order).select(
        "word", "total_occurrences", F.col("rank").cast("int").alias("rank")
    )


def document_frequency(corpus: DataFrame) -> DataFrame:
    """``(word, file_count, base_name_count)``: distinct URIs and base names per word."""
    pairs = token_occurrences(corpus).select("word", "file_uri").distinct()
    per_base = pairs.groupBy("word", base_name("file_uri").alias("file")).agg(
        F.count(F.lit(1)).alias("uris")
    )
    return per_base.groupBy("word").agg(
        F.sum("uris").cast("long").alias("file_count"),
        F.count(F.lit(1)).alias("base_name_count"),
    )


def file_token_totals(corpus: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, token occurrences, distinct words and UTF-8 bytes.

    One scan and one tokenization.  Every line is exploded into its tokens
    (a line without tokens keeps one row with a null word), and the line's
    own figures ride on its first row only.  A first aggregation by file and
    word folds repeats map-side; a second by file adds up lines, bytes and
    tokens and counts the distinct words.  Files without tokens keep a row.
    """
    per_line = corpus.select(
        "file_uri",
        is_blank("line").cast("int").alias("blank"),
        utf8_weight("line").alias("bytes"),
        F.posexplode_outer(alnum_tokens("line")).alias("pos", "word"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_word = per_line.groupBy("file_uri", "word").agg(
        F.count("word").alias("n"),
        F.sum(F.when(first, 1).otherwise(0)).alias("lines"),
        F.sum(F.when(first, F.col("blank")).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(first, F.col("bytes")).otherwise(0)).alias("utf8_bytes"),
    )
    return per_word.groupBy("file_uri").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("blank_lines").cast("long").alias("blank_lines"),
        F.sum("n").cast("long").alias("tokens"),
        F.count("word").alias("distinct_words"),
        F.sum("utf8_bytes").cast("long").alias("utf8_bytes"),
    )


def term_tfidf(corpus: DataFrame) -> DataFrame:
    """``(file_uri, word, count, tfidf)`` with ``tfidf = count * ln(n / df)``.

    ``n`` counts every file of the corpus, with or without tokens; it is a
    scalar subquery, not a join.  ``df`` is counted over the per-file
    counts of each word, so the corpus is tokenized once.
    """
    tf = term_frequencies(corpus).withColumnRenamed("file", "file_uri")
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    n_files = corpus.select(F.count_distinct("file_uri")).scalar()
    return tf.withColumn("df", df).select(
        "file_uri",
        "word",
        "count",
        (F.col("count") * F.ln(n_files.cast("double") / F.col("df"))).alias("tfidf"),
    )


def index_search_all_terms(corpus: DataFrame, query: str = "Juntos por la Quebrada") -> DataFrame:
    """``(file_uri, hits)`` of files containing every query word, with their total occurrences."""
    words = tokenize_query(query)
    if not words:
        return corpus.sparkSession.createDataFrame([], "file_uri string, hits bigint")
    per_word = (
        token_occurrences(corpus)
        .where(F.col("word").isin(words))
        .groupBy("file_uri", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_word.groupBy("file_uri")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum("n").cast("long").alias("hits"))
        .where(F.col("matched") == F.lit(len(words)))
        .select("file_uri", "hits")
    )


def phrase_search(corpus: DataFrame, phrase: str = "Juntos por la Quebrada") -> DataFrame:
    """``(file_uri, hits)``: files where the phrase's tokens occur consecutively on one line.

    The phrase is tokenized like the corpus, keeping repeats and order.  Each
    line's tokens are joined with single spaces and padded with one space on
    each side, so a phrase occurrence is the padded phrase as a substring; a
    zero-width look-ahead counts every start position, overlapping ones
    included (``a a`` occurs twice in ``a a a``).  Lines are tested and
    counted where they are read; only per-file sums reach the shuffle.
    """
    words = phrase_tokens(phrase)
    if not words:
        return corpus.sparkSession.createDataFrame([], "file_uri string, hits bigint")
    needle = " " + " ".join(words) + " "
    padded = F.concat(F.lit(" "), F.array_join(alnum_tokens("line"), " "), F.lit(" "))
    lines = corpus.select("file_uri", padded.alias("padded")).where(F.col("padded").contains(needle))
    hits = F.size(F.regexp_extract_all("padded", F.lit(f"(?=\\Q{needle}\\E)"), 0))
    return lines.groupBy("file_uri").agg(F.sum(hits).cast("long").alias("hits"))


def vocabulary_growth_by_file(corpus: DataFrame) -> DataFrame:
    """``(file_uri, new_words, vocabulary_size)`` with files taken in URI order.

    ``new_words`` counts the words whose first file is this one;
    ``vocabulary_size`` is the number of distinct words in this file and all
    files before it.  Every file of the corpus has a row, with 0 new words
    when it adds none (or has no tokens); a null URI sorts last, so a word it
    shares with a named file counts for the named file.

    Each word's first file is a ``min`` per word, folded map-side; the new
    words are then counted per file, and the running total over the files
    is a distributed prefix sum, so a corpus with very many files is never
    ranked in one task.
    """
    first_file = token_occurrences(corpus).groupBy("word").agg(F.min("file_uri").alias("file_uri"))
    new_per_file = first_file.groupBy("file_uri").agg(F.count(F.lit(1)).alias("new_words"))
    files = corpus.select("file_uri").distinct()
    # A null URI never equals itself in a join, so the files are matched null-safely.
    per_file = files.join(
        new_per_file.withColumnRenamed("file_uri", "__first"),
        files["file_uri"].eqNullSafe(F.col("__first")),
        "left",
    ).select("file_uri", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    before = ordered_prefix_sum(per_file, [F.asc_nulls_last("file_uri")], "new_words", "__before")
    return before.select(
        "file_uri", "new_words", (F.col("__before") + F.col("new_words")).alias("vocabulary_size")
    )


def duplicate_corpus_lines(corpus: DataFrame) -> DataFrame:
    """``(line, copies, files)`` for non-blank lines stored more than once.

    Repeated lines are found by their hashes first, so that only lines whose
    hash occurs twice are grouped by their whole text.  Counting per line and
    file first keeps a line repeated many times inside one file down to one
    row per task before the shuffle on the line.
    """
    hashed = corpus.where(~is_blank("line")).select("line", "file_uri", F.xxhash64("line").alias("hash"))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    per_file = (
        hashed.join(repeated, "hash", "left_semi")
        .groupBy("line", "file_uri")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


# Spanish letters with a diacritic, lower and upper case.  The tokenizers keep
# only ASCII letters, so each of these splits the word it stands in.
SPANISH_ACCENTED_LETTERS = "áéíóúüñÁÉÍÓÚÜÑ"
# A letter outside the Latin script (Cyrillic, Greek, CJK and so on).
OTHER_SCRIPT_LETTER = "[^\\P{L}\\p{IsLatin}]"
# Any character that is not a letter, or an ASCII letter: removing these leaves
# the letters the ASCII tokenizers cannot keep.
KEPT_OR_NON_LETTER = "[^\\p{L}]|[A-Za-z]"


def line_language_profile(corpus: DataFrame) -> DataFrame:
    """Per file, how much of its text the ASCII tokenizers lose or misread.

    ``(file_uri, lines, accented_lines, other_script_lines, separator_lines,
    non_ascii_letters, accented_share, other_script_share, separator_share)``:
    lines holding a Spanish accented letter, lines holding a letter of another
    script, lines holding the ``;`` separator, the number of letters outside
    ``A-Za-z``, and each line count as a share of the file's lines.  A null
    line counts as a line and matches nothing.

    Every figure is a per-line flag or count summed by file, so each task
    folds its rows before the shuffle and a file with most of the corpus
    costs no more than its share of the scan.
    """
    flags = corpus.select(
        "file_uri",
        F.coalesce(F.col("line").rlike(f"[{SPANISH_ACCENTED_LETTERS}]"), F.lit(False)).cast("int").alias("accented"),
        F.coalesce(F.col("line").rlike(OTHER_SCRIPT_LETTER), F.lit(False)).cast("int").alias("other"),
        F.coalesce(F.col("line").contains(";"), F.lit(False)).cast("int").alias("separator"),
        F.length(F.regexp_replace("line", KEPT_OR_NON_LETTER, "")).alias("non_ascii"),
    )
    per_file = flags.groupBy("file_uri").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("accented").cast("long").alias("accented_lines"),
        F.sum("other").cast("long").alias("other_script_lines"),
        F.sum("separator").cast("long").alias("separator_lines"),
        F.coalesce(F.sum("non_ascii"), F.lit(0)).cast("long").alias("non_ascii_letters"),
    )
    return per_file.select(
        "*", _share("accented_lines"), _share("other_script_lines"), _share("separator_lines")
    )


def _share(lines_col: str) -> Column:
    """``<kind>_lines`` as a share of all lines, named ``<kind>_share``."""
    return (F.col(lines_col) / F.col("lines")).alias(lines_col.replace("_lines", "_share"))
