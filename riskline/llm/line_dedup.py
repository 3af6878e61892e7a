"""Removing lines that repeat an earlier line of the corpus, exactly or up to a few edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.tables import stored

#: Shorter lines are allowed fewer edits, in proportion to their length.
FULL_EDITS_CHARS = 40
DENSE_SEGMENT = 20
BROADCAST_KEYS = 200_000


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """True if two arrays of characters are at most ``edits`` insertions, deletions or substitutions apart.

    Bit-parallel and banded: only the ``2 * edits + 1`` diagonals next to the
    main one matter. For every number of errors, one integer holds a bit for
    each diagonal that is reachable with it, and all diagonals advance by one
    character at once.
    """
    diagonals, full = range(2 * edits + 1), (1 << (2 * edits + 1)) - 1

    def matches(char: Column, i: Column) -> Column:
        """The diagonals on which character ``i`` of ``a`` meets an equal one."""
        return reduce(Column.bitwiseOR, [
            F.when(F.get(b, i + (d - edits)) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in diagonals])

    def advance(state: Column, same: Column) -> Column:
        levels = [state["e0"].bitwiseAND(same)]
        for k in range(1, edits + 1):
            old, fewer = state[f"e{k}"], state[f"e{k - 1}"]
            levels.append(
                old.bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
                .bitwiseOR(F.shiftleft(levels[-1], 1)).bitwiseAND(F.lit(full)))
        return F.struct(*[level.alias(f"e{k}") for k, level in enumerate(levels)])

    start = F.struct(*[F.lit(((2 << k) - 1) << edits & full).alias(f"e{k}") for k in range(edits + 1)])
    reached = F.aggregate(F.transform(a, matches), start, advance, lambda state: state[f"e{edits}"])
    longer = F.size(b) - F.size(a)
    return F.when(F.abs(longer) <= edits, reached.bitwiseAND(
        F.element_at(F.array(*[F.lit(1 << d) for d in diagonals]), F.greatest(
            F.least(longer, F.lit(edits)), F.lit(-edits)) + edits + 1)) != 0).otherwise(F.lit(False))


def _segments(line: Column, edits: int) -> Column:
    """Keys under which a line is found and those it looks up.

    A line is cut into ``edits + 1`` segments of even length, one of which any
    line within ``edits`` edits contains unchanged. A line therefore looks up,
    for each length that a partner of at most its own length can have, the
    substrings that can be such a segment: those whose shift can be undone
    with the edits left on either side.
    """
    size, parts = F.char_length(line), edits + 1

    def key(part: int, length: Column, shift: int) -> Column:
        start, end = F.floor(length * part / parts), F.floor(length * (part + 1) / parts)
        return F.xxhash64(F.lit(part), length, F.substring(line, start.cast("int") + 1 + shift, (end - start).cast("int")))

    own = [F.struct(key(part, size, 0).alias("segment"), F.lit(False).alias("looks")) for part in range(parts)]
    looked_up = [
        F.struct(key(part, size - less, shift).alias("segment"), F.lit(True).alias("looks"))
        for less in range(parts) for part in range(parts)
        for shift in range(max(-part, less - edits + part), min(part, less + edits - part) + 1)]
    return F.array(*own, *looked_up)


def _by_class(line: Column, classes: int) -> Column:
    """Hashes of a line reduced to one class of characters, for each class; classes deal out all code points.

    An edit touches at most two classes.
    """
    def reduced(chars: Column, k: int) -> Column:
        return F.xxhash64(F.lit(k), F.array_join(F.filter(chars, lambda c: F.ascii(c) % classes == k), ""))

    return F.get(F.transform(F.array(F.split(line, "")), lambda chars: F.array(
        *[reduced(chars, k) for k in range(classes)])), F.lit(0))


def _signature(line: Column) -> Column:
    """Four bits of the hash of each of 16 classes."""
    return F.aggregate(_by_class(line, 16), F.lit(0).cast("long"),
                       lambda bits, part: F.shiftleft(bits, 4).bitwiseOR(part.bitwiseAND(F.lit(15))))


def _classes_apart(a: Column, b: Column) -> Column:
    """In how many classes two signatures differ: at most twice the number of edits between their lines."""
    bits = a.bitwiseXOR(b)
    for shift in (1, 2):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def _letter_difference(a: Column, b: Column) -> Column:
    """How far the counts of some common letters are apart in all; an edit changes this by two at most."""
    def count(line: Column, letter: str) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))

    return reduce(Column.__add__, [F.abs(count(a, letter) - count(b, letter)) for letter in "etaoinsr"])


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place and hashes."""
    return (
        docs.select("id", "doc_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"(?U)\S"))
        .withColumn("key", F.xxhash64("line")).withColumn("crc", F.crc32(F.col("line").cast("binary"))))


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The text of each line in ``keys``; a small set is broadcast, so that only its lines are moved."""
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return lines.join(keys, "key", "left_semi").select("key", "crc", "line").distinct()


def _near(pairs: DataFrame, texts: DataFrame, edits: int, full_chars: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of keys whose lines in ``texts`` are near each other, as (key, crc) of either side."""
    sides = [texts.select(F.col("key").alias(s), F.col("crc").alias(f"crc_{s}"), F.col("line").alias(f"line_{s}"))
             for s in ("a", "b")]
    # The split lines are bound once by the lambda, not split again for every character.
    split = F.array(F.struct(F.split("line_a", "").alias("a"), F.split("line_b", "").alias("b")))

    def within(most: int) -> Column:
        return F.exists(split, lambda chars: within_edits(chars["a"], chars["b"], most))

    share, near = F.least(F.char_length("line_a"), F.char_length("line_b")) * edits, within(edits)
    for fewer in range(edits - 1, 0, -1):
        near = F.when(share < full_chars * (fewer + 1), within(fewer)).otherwise(near)
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .where(_letter_difference(F.col("line_a"), F.col("line_b")) <= 2 * edits)
        .where(near)
        .select("a", "crc_a", "b", "crc_b"))


def similar_lines(lines: DataFrame, edits: int, full_chars: int = 0, firsts: DataFrame | None = None) -> DataFrame:
    """Pairs of different lines within ``edits`` edits, as (key, crc) of either side.

    If the shorter line of a pair has fewer than ``full_chars`` characters, it
    is allowed its share of the edits, rounded down; lines without any are left out.

    Where more than ``DENSE_SEGMENT`` lines meet in a segment, such as variants
    of one template, they are matched by what is left of them without most
    characters instead: of ``2 * edits + 1`` classes of characters, two near
    lines have one in common. Everywhere, signatures of finer classes rule out
    most lines that are further apart before any pair is made.

    With ``firsts`` (``key``, ``crc`` and the place ``first``), each line that has
    an earlier partner is sure to be in a pair with one, but not with all: lines
    near the earliest of those they are matched with are not compared with each
    other. A template with many variants then costs a few pairs a line.
    """
    lines = lines.where(F.char_length("line") * edits >= full_chars)
    keyed = (
        lines.groupBy("line").agg(F.first("key").alias("key"))
        .select("key", F.explode(_segments(F.col("line"), edits)).alias("s")).select("key", "s.*"))
    meet = Window.partitionBy("segment")
    met = stored(
        keyed.withColumn("found", F.count(F.when(~F.col("looks"), 1)).over(meet))
        .withColumn("seekers", F.count(F.when(F.col("looks"), 1)).over(meet))
        .withColumn("lines", F.max("key").over(meet) != F.min("key").over(meet))
        .where("found > 0 and seekers > 0 and lines"), "line-segments")
    texts = _texts(lines, met.select("key").distinct())
    texts = texts.join(firsts.select("key", "crc", "first"), ["key", "crc"]) if firsts else texts.withColumn("first", F.lit(0))
    texts = stored(texts.withColumns({"size": F.char_length("line"), "signature": _signature(F.col("line"))}), "line-texts")
    crowded = F.greatest("found", "seekers") > DENSE_SEGMENT
    sparse = met.where(~crowded).join(texts, "key")
    left = stored(
        texts.join(met.where(crowded).select("key").distinct(), "key", "left_semi")
        .select("key", "first", "signature", "size", F.explode(_by_class(F.col("line"), 2 * edits + 1)).alias("left")), "line-letters")

    def sides(on: str, seekers: DataFrame, found: DataFrame) -> list[DataFrame]:
        return [rows.select(on, *[F.col(c).alias(s) for c, s in (("key", s), ("size", f"size_{s}"), ("signature", f"signature_{s}"))])
                for rows, s in ((seekers, "a"), (found, "b"))]

    allowed = F.lit(edits) if not full_chars else F.least(
        F.lit(edits), F.floor(F.least("size_a", "size_b") * edits / full_chars))
    alike = (F.abs(F.col("size_a") - F.col("size_b")) <= allowed) & (
        _classes_apart(F.col("signature_a"), F.col("signature_b")) <= 2 * allowed)
    a, b = sides("segment", sparse.where("looks"), sparse.where("not looks"))
    pairs = a.join(b, "segment").where(alike).select("a", "b")
    a, b = sides("left", left, left)
    settled = None
    if firsts:
        earliest = left.groupBy("left").agg(F.min(F.struct("first", "key", "size", "signature")).alias("earliest")).select(
            "left", F.col("earliest.key").alias("b"), F.col("earliest.size").alias("size_b"),
            F.col("earliest.signature").alias("signature_b"))
        settled = stored(_near(a.join(earliest, "left").where("a != b").where(alike).select("a", "b").distinct(),
                               texts, edits, full_chars), "lines-settled")
        a = a.join(settled.select("a").distinct(), "a", "left_anti")
    variants = a.join(b, "left").where(alike)
    found = _near(
        pairs.union(variants.select("a", "b")).where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, edits, full_chars)
    return found.union(settled) if settled else found


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("doc_key"), text.alias("text"))


def repeated_lines(docs: DataFrame, edits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus.

    All lines that are not blank are compared over all documents, in order of
    id and position. A line repeats if an equal line comes earlier, or if a
    line within ``edits`` edits first appears earlier. Lines under 40
    characters are allowed fewer edits, in proportion: of two, one from 20
    characters on and none below.

    Returns ``id``, ``doc_key`` (a hash of id and text), ``n_lines`` and
    ``repeats`` (positions from 0, sorted), once for each different row of id
    and text. Null text counts as empty, a null id comes first.
    """
    rows = _keyed(docs, id_col, text_col)
    lines = _lines(rows)
    places = stored(lines.select("id", "doc_key", "at", "key", "crc"), "line-places")
    place = F.struct("id", "doc_key", "at")
    firsts = places.groupBy("key", "crc").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    pairs = similar_lines(lines, edits, FULL_EDITS_CHARS, firsts)
    first_a, first_b = (firsts.select(F.col("key").alias(s), F.col("crc").alias(f"crc_{s}"),
                                      F.col("first").alias(f"first_{s}")) for s in ("a", "b"))
    later_b = F.col("first_a") < F.col("first_b")
    near = (
        pairs.join(first_a, ["a", "crc_a"]).join(first_b, ["b", "crc_b"])
        .select(F.when(later_b, F.col("b")).otherwise(F.col("a")).alias("key"),
                F.when(later_b, F.col("crc_b")).otherwise(F.col("crc_a")).alias("crc")).distinct()
        .withColumn("near", F.lit(True)))
    suspects = firsts.join(near, ["key", "crc"], "left").where("n > 1 or near")
    repeats = (
        places.join(suspects, ["key", "crc"]).where(F.col("near") | (place != F.col("first")))
        .groupBy("id", "doc_key").agg(F.array_sort(F.collect_set("at")).alias("repeats")))
    everyone = rows.select("id", "doc_key", F.size(F.split("text", "\n")).alias("n_lines")).distinct().alias("all")
    return everyone.join(
        repeats.alias("found"),
        F.expr("all.doc_key = found.doc_key and all.id <=> found.id"), "left",
    ).select("all.*", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of the text; all rows and columns stay."""
    found = repeated_lines(docs, edits, id_col, text_col).where(F.size("repeats") > 0).select(
        F.col("id").alias("found_id"), "doc_key", "repeats")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit(""))).alias("row_key"))
    text = F.col("doc")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("repeats", at)), "\n")
    return (
        rows.join(found, (F.col("row_key") == F.col("doc_key")) & F.col("doc")[id_col].eqNullSafe(F.col("found_id")),
                  "left")
        .select("doc", F.when(F.col("repeats").isNull(), text).otherwise(kept).alias("kept_text"))
        .select(*[F.col("kept_text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]))
