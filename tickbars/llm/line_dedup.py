"""Repeated passages of lines, found by hashes of lines and line pairs, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.tables import written

# A line of so many characters or bytes is a passage of its own. Any line of over 50 words is
# that long; bytes count for scripts that write a word in one or two characters.
LONG_CHARS, LONG_BYTES = 100, 200
# Shorter runs of repeated lines stay: closing brackets, greetings and single imports repeat by
# chance. So many bytes hold about twelve words.
LEAST_BYTES = 72
# Column of the places to cut, named so that no table has it already.
_REMOVED = "_places_of_repeated_lines"


def _is_long(line: Column) -> Column:
    return (F.length(line) >= LONG_CHARS) | (F.octet_length(line) >= LONG_BYTES)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, lines``: place, hash, size and length class of each text's lines that are not blank."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("place"), F.trim(line).alias("line")))
    lines = F.transform(F.filter(lines, lambda x: F.length(x["line"]) > 0), lambda x: F.struct(
        x["place"].alias("place"), F.xxhash64(x["line"]).alias("hash"), F.octet_length(x["line"]).alias("bytes"),
        _is_long(x["line"]).alias("long")))
    return docs.where((F.instr("text", "\n") > 0) | _is_long(F.col("text"))).select("doc_id", lines.alias("lines"))


def _passages(lines: Column) -> Column:
    """``print, at, place, bytes, before``: every long line, and every pair of lines that follow each other.

    ``at`` counts lines that are not blank. It is that of the last line, as are ``place`` and
    ``bytes``; ``before`` holds place and bytes of a pair's first. A line that only goes on a
    run of equal lines repeats its own text: it has a null ``print``.
    """
    def at(i: Column) -> Column:
        line, last, second_last = F.get(lines, i), F.get(lines, i - 1), F.get(lines, i - 2)
        same = F.coalesce(line["hash"] == last["hash"], F.lit(False))
        run = same & (line["long"] | F.coalesce(last["hash"] == second_last["hash"], F.lit(False)))
        none = F.lit(None).cast("struct<place:int,bytes:int>")

        def passage(hashed: Column, before: Column) -> Column:
            return F.struct(hashed.alias("print"), i.alias("at"), line["place"].alias("place"), line["bytes"].alias("bytes"),
                            before.alias("before"))

        pair = F.when(last.isNotNull(), passage(F.xxhash64(last["hash"], line["hash"]), F.struct(
            last["place"].alias("place"), last["bytes"].alias("bytes"))))
        return F.when(run, F.array(passage(F.lit(None).cast("long"), none))).otherwise(
            F.array(F.when(line["long"], passage(line["hash"], none)), pair))

    places = F.when(F.size(lines) > 0, F.sequence(F.lit(0), F.size(lines) - 1))
    return F.filter(F.flatten(F.transform(places, at)), lambda p: p.isNotNull())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, removed``: places, from 0, of the lines that repeat an earlier passage.

    Texts count in order of ``doc_id``. A passage is a long line or two lines that follow each
    other, so longer runs are found pair by pair. Each is matched with its first appearance
    only, and each match is a row of its own, however often a text repeats itself. Runs of
    repeated lines with fewer than ``LEAST_BYTES`` bytes are left out.
    """
    prints = written(_lines(docs).select("doc_id", F.explode(_passages(F.col("lines"))).alias("p"))
                     .select("doc_id", "p.*"), "passages")
    first = (prints.where("print is not null").groupBy("print")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
             .where("n > 1").select("print", "first"))
    later = prints.join(first, "print").where(F.struct("doc_id", "place") != F.col("first"))
    columns = ["doc_id", "at", "place", "bytes", "before"]
    repeated = later.select(*columns).unionByName(prints.where("print is null").select(*columns))
    lines = (repeated.select("doc_id", F.explode(F.array(
        F.struct("at", "place", "bytes"),
        F.when(F.col("before").isNotNull(), F.struct((F.col("at") - 1).alias("at"), "before.place", "before.bytes")))).alias("line"))
        .where("line is not null").select("doc_id", "line.*").distinct())
    # Along a run of lines, line and row numbers grow alike.
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at"))
    return (lines.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.collect_list("place").alias("places"), F.sum("bytes").alias("bytes")).where(F.col("bytes") >= LEAST_BYTES)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("removed")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeats of passages cut from ``text``, and ``removed_lines`` counted.

    The first appearance of every passage stays, and so do short runs. Lines are compared without surrounding
    blanks; blank lines are neither compared nor removed. Short lines that repeat alone stay.
    Of equal lines in a row, one long line or two short ones stay. Null and empty texts are
    unchanged. Rows must not repeat a ``doc_id``. A column named ``removed_lines`` is
    replaced, others are kept; an empty table gives no rows.
    """
    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), _REMOVED)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # As the variable of a lambda, the lines are split once for a text and not once for a line.
    text = F.when(F.col(_REMOVED).isNull(), F.col("text")).otherwise(
        F.get(F.transform(F.array(F.split("text", "\n")), left), F.lit(0)))
    return (docs.drop("removed_lines").join(repeated_lines(docs).withColumnRenamed("removed", _REMOVED), "doc_id", "left")
            .withColumn("text", text)
            .withColumn("removed_lines", F.coalesce(F.size(_REMOVED), F.lit(0)))
            .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))
