"""Rule-based text quality, with boilerplate lines found across documents.

A line that many documents of a host contain is boilerplate: a menu, a notice, a
footer.  Such lines are removed.  Documents that keep too few words are rejected,
besides those that fail the rules on the single text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import read_table

SPACE = r"[ \t\n\x0B\f\r]+"
WORD = r"[^ \t\n\x0B\f\r]+"
SYMBOL = r"[#*$%&|<>]"
RUN = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of RUN words that the text has twice or more."""

    def cover(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

        def add(done: Column, place: Column) -> Column:
            end = place + RUN
            return F.struct(end.alias("end"), (done["n"] + end - F.greatest(place, done["end"])).alias("n"))

        return F.aggregate(places, start, add, lambda done: done["n"])

    def places(runs: Column) -> Column:
        def same(k: Column, other: Column) -> Column:
            return F.get(runs, other)["run"].eqNullSafe(F.get(runs, k)["run"])

        numbers = F.sequence(F.lit(0), F.size(runs) - 1)
        repeated = F.filter(numbers, lambda k: same(k, k - 1) | same(k, k + 1))
        return F.array_sort(F.transform(repeated, lambda k: F.get(runs, k)["at"]))

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            cover(bind(F.sort_array(numbered), places))
        )

    def runs(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - RUN)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)]))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < RUN, 0).otherwise(bind(bind(hashed, runs), count))


def line_key(line: Column) -> Column:
    """Lines count as equal whatever their case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\x0b\f\r"))))


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def find_common_lines(docs: DataFrame, host: str, text: str, least: int) -> DataFrame:
    """``_key`` of every text that loses lines, and ``_common``, the keys of these lines.

    A line is common in ``least`` of a host's different texts.  Equal texts count
    once, so the copies of a document do not make its lines common.  One text of
    each host keeps the line, so of texts that differ little one stays whole.
    """
    keys = F.array_distinct(F.transform(lines_of(F.col(text)), line_key))
    lines = docs.select(text_key(host, text).alias("copy"), host_of(host).alias("host"), F.explode(keys).alias("line"))
    lines = lines.select("copy", "line", F.xxhash64("host", "line").alias("place")).distinct()
    common = lines.groupBy("place").agg(F.count("*").alias("n"), F.min("copy").alias("holder")).where(F.col("n") >= least)
    # Hashed again, the keys are dealt anew, and a frequent line or text can be split over tasks.
    common = common.select(F.xxhash64("place").alias("at"), "holder")
    lost = lines.withColumn("at", F.xxhash64("place")).join(common, "at").where("copy != holder")
    return lost.groupBy("copy").agg(F.collect_list("line").alias("_common")).select(F.xxhash64("copy").alias("_key"), "_common")


def host_of(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def text_key(host: str, text: str) -> Column:
    return F.xxhash64(host_of(host), F.coalesce(F.col(text), F.lit("")))


def strip_common_lines(docs: DataFrame, host: str = "source", text: str = "text", least: int = 20) -> DataFrame:
    """Add ``_rest``, the text without its host's common lines (see ``find_common_lines``)."""
    common = find_common_lines(docs, host, text, least)
    marked = docs.withColumn("_key", F.xxhash64(text_key(host, text))).join(common, "_key", "left")
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common", line_key(line)))
    rest = F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))
    return marked.withColumn("_rest", rest).drop("_key", "_common")


def is_rejected(n_words: Column, n_repeated: Column, fewest_words: int, most_repeated: int) -> Column:
    return (n_words < fewest_words) | (100 * n_repeated > most_repeated * n_words)


def count_words(text: Column) -> Column:
    return F.size(words_of(F.coalesce(text, F.lit(""))))


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    least: int = 20,
    fewest_words: int = 10,
    most_repeated: int = 20,
) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``base_failed`` holds for texts with fewer than ``fewest_words`` words, or
    with more than ``most_repeated`` percent of them in repeated runs.  A
    document is kept if it passes and has at least ``fewest_words`` words
    outside its host's common lines, those in ``least`` or more of its texts.
    ``text`` is the text without these lines.

    Null and empty texts have no words and fail.  Documents with a null host
    form a host of their own.  Rows are judged one by one, repeated ids too.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    measures = bind(
        words_of(content),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    judged = strip_common_lines(docs, host, text, least).select(
        F.col(doc_id).alias("doc_id"),
        measures.alias("m"),
        F.regexp_count(content, F.lit(SYMBOL)).alias("n_symbols"),
        bind(lines_of(content), lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        count_words(F.col("_rest")).alias("n_left"),
        F.col("_rest").alias("text"),
    )
    n_words = F.col("m.n_words")
    failed = is_rejected(n_words, F.col("m.n_repeat_words"), fewest_words, most_repeated)
    return judged.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.col("m.word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("m.n_repeat_words").cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("n_left") >= fewest_words)).alias("kept"),
        (n_words - F.col("n_left")).cast("long").alias("n_common_words"),
        "text",
    )


def keep_good(
    docs: DataFrame, host: str = "source", text: str = "text", least: int = 20, fewest_words: int = 10, most_repeated: int = 20
) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their texts without common lines.

    Null and empty texts have too few words, so they go.
    """
    repeated = bind(words_of(F.col(text)), lambda words: is_rejected(F.size(words), repeated_words(words), fewest_words, most_repeated))
    good = strip_common_lines(docs.where(F.col(text).isNotNull()), host, text, least)
    good = good.where((count_words(F.col("_rest")) >= fewest_words) & ~repeated)
    return good.withColumn(text, F.col("_rest")).select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures, the verdict and the text without common lines for every document."""
    return judge_documents(read_table(spark, root, "documents"))
