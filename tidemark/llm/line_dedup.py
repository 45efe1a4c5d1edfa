"""Repeated runs of lines across documents, found by winnowing line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns, staged

MIN_WORDS = 50


def _keyed(documents: DataFrame) -> DataFrame:
    """Add ``doc``, a key that equal rows share and different rows don't."""
    return documents.withColumn("doc", F.xxhash64("doc_id", "text"))


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that has a word: its document, its number among these lines
    (``at``) and among all lines (``line``), its hash, and how many words the
    document has before it and in it."""
    lines = documents.select("doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.withColumn("content", F.trim(F.regexp_replace("content", r"\s+", " "))).filter("content <> ''")
    gaps = F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit("")))
    lines = lines.select("doc", "doc_id", "line", F.xxhash64("content").alias("hash"), (gaps + 1).alias("words"))
    lines = lines.repartition("doc").dropDuplicates(["doc", "line"])
    order = Window.partitionBy("doc").orderBy("line")
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return lines.withColumns({"at": F.row_number().over(order), "before": F.coalesce(before, F.lit(0)).cast("long")})


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of lines with ``min_words`` words: one from each line
    onwards and one back from each line, unless the two are the same. Each has
    its first and last line, a hash of its content, and its fingerprint: the
    smallest line hash in it, with the place of that line."""
    lines = lines.withColumn("end", F.col("before") + F.col("words"))
    onwards = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)
    runs = [
        F.struct(
            F.min("at").over(window).alias("low"),
            F.max("at").over(window).alias("high"),
            F.min(F.struct("hash", "at")).over(window).alias("least"),
            F.xxhash64(F.collect_list("hash").over(window)).alias("content"),
            (F.sum("words").over(window) - spare).alias("total"),
        )
        for window, spare in ((onwards, F.lit(0)), (back, F.col("words")))
    ]
    both = lines.select("doc", "doc_id", F.array(*runs).alias("runs"))
    found = both.select("doc", "doc_id", F.inline("runs")).filter(F.col("total") >= min_words)
    return found.select("doc", "doc_id", "low", "high", "content", F.col("least.hash").alias("print"), F.col("least.at").alias("print_at"))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, since a run of lines that holds them came earlier.

    A run is a sequence of lines with at least ``min_words`` words in all, and
    "earlier" is by ``doc_id``, then by place in the document. Returns ``doc``
    (see ``_keyed``), ``line`` (0-based) and ``first_doc_id``, a document that
    holds the line in such a run earlier.

    Winnowing: the fingerprint of a window is its smallest line hash. Whatever
    run two documents share, every line of it lies in a window within the run,
    and that window selects the same line in both. Windows with a fingerprint
    that occurs once in the corpus can't repeat and drop out. The others meet
    their first occurrence in an aggregation, not in a join of all pairs, so a
    passage that very many documents hold costs no more than other text. Every
    match extends from the fingerprint both ways to the ends of its window, and
    overlapping ones cover the whole run. So the work grows with the number of
    lines, also where one text repeats the same line over and over.
    """
    lines = staged(_lines(documents), "lines")
    windows = staged(_windows(lines, min_words), "windows")
    spot = F.struct("doc", "print_at")
    shared = windows.groupBy("print").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a <> b").select("print")
    candidates = windows.join(shared, "print", "left_semi")
    place = F.struct("doc_id", "doc", "low")
    first = candidates.groupBy("print", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    matches = candidates.join(first.filter("first <> last").drop("last"), ["print", "content"]).filter(place != F.col("first"))
    reach = F.max(F.struct("high", F.col("first.doc_id").alias("first_doc_id"))).alias("reach")
    opened = matches.groupBy("doc", F.col("low").alias("at")).agg(reach)
    so_far = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    covered = lines.select("doc", "at", "line").join(opened, ["doc", "at"], "left").withColumn("reach", F.max("reach").over(so_far))
    return covered.filter(F.col("reach.high") >= F.col("at")).select("doc", "line", "reach.first_doc_id")


def _left_over(cut: Column) -> Column:
    """``text`` without the lines numbered in ``cut``, which ascend. The gaps
    between them give one flag per line, so each line is looked at once."""
    before = F.slice(F.concat(F.array(F.lit(-1)), cut), 1, F.size(cut))
    gaps = F.zip_with(cut, before, lambda line, last: line - last - 1)
    kept = F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(True), gap), F.array(F.lit(False)))))
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), kept.alias("kept"))
    left = F.filter(lines, lambda line: F.coalesce(line.kept, F.lit(True)))
    return F.array_join(F.transform(left, lambda line: line.line), "\n")


def deduplicate_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of runs of lines from ``text``.

    ``documents`` has ``doc_id`` and ``text``; other columns pass unchanged,
    whatever their names. A run of lines counts from ``min_words`` words, and
    its first occurrence stays. Rows that are equal in id and text share one
    outcome, so neither counts as a copy of the other. Null and empty texts
    stay as they are, and a text of repeated runs alone becomes empty or blank.
    """
    doubled = repeated_lines(_keyed(documents.select("doc_id", "text")), min_words)
    cut = doubled.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("cut"))
    key, cut_lines = "__line_dedup_doc", "__line_dedup_cut"
    cut = cut.select(F.col("doc").alias(key), F.col("cut").alias(cut_lines))
    text = F.when(F.col(cut_lines).isNull(), F.col("text")).otherwise(_left_over(F.col(cut_lines)))
    joined = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(cut, key, "left")
    return joined.withColumn("text", text).select(*documents.columns)


def documents_with_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that lose lines: ``doc_id``, ``lines`` (numbers of the
    deleted lines, from 0, ascending), ``first_doc_ids`` (the documents that
    keep these runs, ascending) and ``text``, what is left."""
    keyed = _keyed(documents.select("doc_id", "text"))
    cut = repeated_lines(keyed, min_words)
    cut = cut.groupBy("doc").agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"),
    )
    return keyed.join(cut, "doc").select("doc_id", "lines", "first_doc_ids", _left_over(F.col("lines")).alias("text"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` that repeat runs of lines of earlier ones."""
    return documents_with_repeats(read_columns(spark, data_dir, "documents"))
