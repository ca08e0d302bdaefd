"""Drops lines that recur across documents, found as templates of a fixed-depth parse tree.

As in a log parser (He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree", 2017),
a line walks down a tree by its number of tokens and then by its leading tokens; numbers count as
a variable field from the start. The lines that meet in a leaf vote on a template, token by
token. Lines that agree with enough of it belong to the template, and the tokens in which they
differ are its variable fields; any other line is a template of its own.

A template recurs if lines of two or more documents belong to it. Its lines stay in the document
with the lowest id and are dropped from all others, so no text is lost entirely.

DataFrame functions only. Voting sees each distinct line once, however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmesh.session import materialize

DEPTH = 3
SIMILARITY = 0.7
_NO_ID = (1 << 63) - 1


def _parse(line: Column) -> Column:
    """The tokens of a line, every run of digits replaced by one mark."""
    return F.split(F.trim(F.regexp_replace(line, "[0-9]+", "0")), " ")


def _document() -> Column:
    """Documents by id, null ids last; different texts are different documents under any id."""
    return F.struct(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text"))


def _lines_at(text: Column, places: Column) -> Column:
    """The lines of ``text`` at some places, null beyond its end. The text is split once, not once
    per line, because the lines are bound to a variable first."""
    bound = F.array(F.struct(F.split(text, "\n").alias("lines"), places.alias("places")))
    return F.transform(bound, lambda b: F.transform(b["places"], lambda place: F.get(b["lines"], place)))[0]


def _parsed(lines: DataFrame, depth: int) -> DataFrame:
    """Non-blank ``line`` values with their tokens, leaf, and the hash that equal lines share."""
    return (lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("tokens", _parse(F.col("line"))).drop("line")
            .withColumns({"leaf": F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth)), "same": F.xxhash64("tokens")}))


def _templates(documents: DataFrame, distinct: DataFrame, depth: int, similarity: float) -> DataFrame:
    """``leaf, same`` of the lines that belong to the voted template of their leaf. Only leaves
    with several distinct lines have anything to vote on, and each distinct line is read from the
    first document that has it."""
    crowded = distinct.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("leaf")
    places = (distinct.join(crowded, "leaf", "left_semi").groupBy(F.col("first.document").alias("document"))
              .agg(F.collect_set("first.place").alias("places")))
    first_lines = (documents.select(_document().alias("document"), "text").join(places, "document")
                   .select(F.explode(_lines_at(F.col("text"), F.col("places"))).alias("line")))
    voters = materialize(_parsed(first_lines, depth)
                         .select("leaf", "same", F.transform("tokens", lambda t: F.xxhash64(t)).alias("tokens"))
                         .dropDuplicates(["leaf", "same"]), "voters")
    votes = (voters.select("leaf", F.posexplode("tokens").alias("at", "token"))
             .groupBy("leaf", "at", "token").agg(F.count(F.lit(1)).alias("n")))
    winners = votes.groupBy("leaf", "at").agg(F.max_by("token", F.struct("n", "token")).alias("token"))
    voted = winners.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("at", "token"))).alias("voted"))
    agreeing = F.aggregate(F.zip_with("tokens", "voted", lambda own, best: (own == best["token"]).cast("int")),
                           F.lit(0), lambda total, one: total + one)
    free = F.size("tokens") - depth
    return voters.join(voted, "leaf").filter((free > 0) & (agreeing - depth >= similarity * free)).select("leaf", "same")


def drop_recurring_lines(documents: DataFrame, depth: int = DEPTH, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with recurring lines removed from ``text``, and ``dropped_lines``, their number.

    Lines end at line feeds; blank lines stay. Rows with the same id and text are one document;
    different texts under one id, or without an id, are documents of their own. Null ids come
    last. A null text stays null.
    Existing columns ``dropped_lines``, ``line_document`` and ``line_places`` are replaced.
    """
    documents = documents.drop("dropped_lines", "line_document", "line_places")
    every = documents.select(_document().alias("document"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = materialize(_parsed(every, depth).drop("tokens"), "lines")
    distinct = materialize(lines.groupBy("leaf", "same").agg(
        F.min(F.struct("document", "place")).alias("first"), F.max("document").alias("last")), "distinct-lines")
    voted = _templates(documents, distinct, depth, similarity).withColumn("voted", F.lit(True))
    template = F.when(F.col("voted"), F.struct(F.lit(True).alias("voted"), F.col("leaf").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("voted"), F.col("same").alias("id")))
    named = materialize(distinct.join(voted, ["leaf", "same"], "left").withColumn("template", template).drop("voted"), "templates")
    owners = (named.groupBy("template").agg(F.min("first.document").alias("owner"), F.max("last").alias("last"))
              .filter(F.col("owner") < F.col("last")).select("template", "owner"))
    recurring = named.join(owners, "template").select("leaf", "same", "owner")
    dropped = (lines.join(recurring, ["leaf", "same"]).filter(F.col("document") != F.col("owner"))
               .groupBy(F.col("document").alias("line_document")).agg(F.collect_set("place").alias("line_places")))
    every_place = F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1)
    rest = F.array_join(_lines_at(F.col("text"), F.array_except(every_place, F.col("line_places"))), "\n")
    return (documents.withColumn("line_document", _document())
            .join(dropped, "line_document", "left")
            .withColumn("text", F.when(F.col("line_places").isNull(), F.col("text")).otherwise(rest))
            .withColumn("dropped_lines", F.when(F.col("line_places").isNull(), 0).otherwise(F.size("line_places")))
            .drop("line_document", "line_places"))
