"""Removal of repeated passages of several lines, in DataFrame functions only.

A rolling hash goes over the hashes of each two neighbouring lines. A chunk
begins where it is no larger than at a place beside it, so that the lines
themselves choose the chunks, wherever they stand: of any three lines, two make
a chunk. Repeated chunks are then extended over the equal lines beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Repeated passages with fewer words stay: list items, short dialogue, closing brackets.
MIN_WORDS = 12
#: Two neighbouring lines with as many bytes are always a chunk.
LONG_CHUNK = 250


def _once(column: F.Column) -> F.Column:
    """``column`` as a row of its own array: the optimizer can't copy it into the functions that go over it."""
    return F.explode(F.array(column))


def _with_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``lines`` of its text and ``full``, the places of those that aren't blank."""
    lines = docs.select("*", _once(F.split("text", "\n", -1)).alias("lines"))
    return lines.select("*", _once(F.expr(r"filter(sequence(0, size(lines) - 1), i -> lines[i] rlike '\\S')")).alias("full"))


def _pair(position: str, lines: str = "lines") -> str:
    """The line at ``position`` of those that aren't blank, up to the next such line; null if there is none."""
    return f"slice({lines}, get(full, {position}) + 1, get(full, {position} + 1) - get(full, {position}) + 1)"


def _text(position: str) -> str:
    return f"array_join({_pair(position)}, '\n')"


def _rolling_hash(position: str) -> str:
    return f"xxhash64(transform({_pair(position)}, line -> xxhash64(line)))"


def _chunks(texts: DataFrame) -> DataFrame:
    """(doc_id, position, chunk_hash) of the chunks that the rolling hash chooses."""
    hashed = _with_lines(texts).select("doc_id", "lines", "full", _once(F.expr(
        f"transform(slice(full, 1, greatest(size(full) - 1, 0)), (x, k) -> {_rolling_hash('k')})")).alias("hashes"))
    return hashed.select("doc_id", F.inline(F.expr(f"""
        filter(transform(hashes, (h, k) -> struct(k as position, h as chunk_hash)), c ->
            c.chunk_hash <= coalesce(get(hashes, c.position - 1), c.chunk_hash)
            or c.chunk_hash <= coalesce(get(hashes, c.position + 1), c.chunk_hash)
            or octet_length(lines[full[c.position]]) + octet_length(lines[full[c.position + 1]]) >= {LONG_CHUNK})""")))


def remove_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, rest, text, n_removed) for each row of ``docs`` (doc_id, text and any other columns, which rest holds).

    A passage with three or more lines that aren't blank, or two long ones, and
    ``min_words`` words stays only where it occurs first, by doc_id and
    position; two short lines may stay elsewhere too. n_removed counts the lines taken out.
    Equal hashes only propose a removal, equal bytes decide. A null text stays
    null, and a text of which nothing is left becomes empty. Rows that repeat a
    doc_id are versions of one document and don't remove each other's chunks
    at the same position.
    """
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        (F.struct(*others) if others else F.lit(None)).alias("rest"))
    places = _chunks(texts.select("doc_id", "text")).select("chunk_hash", F.struct("doc_id", "position").alias("place"))
    repeated = places.groupBy("chunk_hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    firsts = repeated.groupBy(F.col("first.doc_id").alias("id")).agg(F.collect_list(F.struct("chunk_hash", "first")).alias("firsts"))
    kept = (
        _with_lines(texts.select("doc_id", "text").join(firsts, F.col("doc_id").eqNullSafe(F.col("id"))))
        .select(F.inline(F.expr(f"""
            transform(filter(firsts, f -> {_rolling_hash('f.first.position')} = f.chunk_hash), f -> struct(
                f.chunk_hash as chunk_hash, f.first as first, struct({_text('f.first.position')} as chunk,
                    {_text('f.first.position - 1')} as before, {_text('f.first.position + 1')} as after) as kept))""")))
        .groupBy("chunk_hash").agg(F.min("kept").alias("kept"), F.min("first").alias("first"))
    )
    # In the document that has the first occurrence, none of its lines may go.
    free = F.expr("if(place.doc_id <=> first.doc_id, first.position + 2, 0)").alias("free")
    repeats = (
        places.join(kept, "chunk_hash").where("not place <=> first")
        .groupBy(F.col("place.doc_id").alias("id")).agg(F.collect_set(F.struct("place.position", free, "kept")).alias("repeats"))
    )
    found = _with_lines(texts.join(repeats, F.col("doc_id").eqNullSafe(F.col("id")), "left")).select(
        "doc_id", "rest", "text", "lines", _once(F.expr(f"""
            array_sort(array_distinct(flatten(transform(
                filter(repeats, r -> {_text('r.position')} = r.kept.chunk),
                r -> sequence(
                    full[greatest(r.free, r.position - int({_text('r.position - 1')} <=> r.kept.before and r.kept.before is not null))],
                    full[r.position + 1 + int({_text('r.position + 1')} <=> r.kept.after and r.kept.after is not null)])))))""")).alias("found"))
    # Neighbouring lines form passages, each from a line without one before it to a line without one after it.
    passages = """zip_with(array_except(found, transform(found, i -> i + 1)), array_except(found, transform(found, i -> i - 1)),
                           (a, b) -> struct(a as begin, b as end))"""
    judged = found.select("doc_id", "rest", "text", "lines", _once(F.expr(f"""
        flatten(transform(
            filter({passages}, p -> regexp_count(array_join(slice(lines, p.begin + 1, p.end - p.begin + 1), ' '), '\\\\S+') >= {min_words}),
            p -> sequence(p.begin, p.end)))""")).alias("gone"))
    return judged.select(
        "doc_id", "rest",
        F.expr("if(coalesce(size(gone), 0) < 1, text, array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n'))").alias("text"),
        F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).alias("n_removed"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the passages of several lines that an earlier document has."""
    return remove_repeated_chunks(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "n_removed")
