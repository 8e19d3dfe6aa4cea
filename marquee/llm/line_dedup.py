"""Removing repeated and nearly repeated lines by a deletion-neighbourhood join, in built-in functions only.

Two lines are within k edits of each other exactly if deleting tokens from both can make them equal (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). Here a deletion either closes up, for a token that
the other line lacks, or leaves a hole, for a token that it replaces. Equal variants then tell the number of
edits, so each line is joined only to the earliest holders of its variants, never to all lines that share them.

Exact repeats are folded first, and variants are made only for lines that share a piece with another line,
which all lines within k edits do. Neither step changes the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from marquee.llm.sieve import prefiltered_join, filter_to_duplicate_keys
from marquee.llm.texts import document_key, pack_row, unpack_row
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize

# Gives a line's tokens as one text, parted by single spaces, which is far cheaper to cut and hash than an array.
Tokenizer = Callable[[Column], Column]

_SPACES = " \t\r"


def words(line: Column) -> Column:
    """A line's words; how much space lies around them makes no difference."""
    irregular = line.contains("  ") | line.contains("\t") | line.contains("\r")
    return trim(
        when(irregular, regexp_replace(line, f"[{_SPACES}]+", " ")).otherwise(line)
    )


def characters(line: Column) -> Column:
    """A line's characters, without the space at its ends. A line feed, which no line has, stands for a space."""
    unspaced = replace(btrim(line, lit(_SPACES)), lit(" "), lit("\n"))
    return rtrim(regexp_replace(unspaced, "(?s).", "$0 "))


def _count_parts(parts: Column, separator: str = " ") -> Column:
    return octet_length(parts) - octet_length(replace(parts, lit(separator))) + 1


def _take_tokens(tokens: Column, count: Column) -> Column:
    """The first `count` tokens or, if it is negative, as many of the last."""
    return call_function("substring_index", tokens, lit(" "), count)


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_SPACES)) == ""


def _lines(keyed: DataFrame) -> DataFrame:
    """Every line that is not blank, with a `place` that sorts by document and line number."""
    lines = keyed.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    return lines.filter(~_is_blank(col("line"))).select(
        struct("doc", "number").alias("place"), "line"
    )


def _build_segment_keys(tokens: Column, count: Column, edits: int) -> Column:
    """Keys of which two lines within `edits` share at least one.

    Cut the shorter line into `edits + 1` pieces: one of them is untouched, and has moved in the longer line by
    no more than the edits before it allow and those after it make up for. A line may be either of the two.
    """
    keys = []
    for surplus in range(edits + 1):
        shorter = count - surplus
        cuts = [
            (shorter * piece / (edits + 1)).cast("int") for piece in range(edits + 2)
        ]
        for piece in range(edits + 1):
            for shift in range(-piece, piece + 1):
                if abs(surplus - shift) <= edits - piece:
                    up_to_end = (
                        tokens
                        if piece == edits
                        else _take_tokens(tokens, cuts[piece + 1] + shift)
                    )
                    content = (
                        _take_tokens(up_to_end, cuts[piece] - cuts[piece + 1])
                        if piece
                        else up_to_end
                    )
                    keys.append(xxhash64(shorter, lit(piece), content))
    return array_distinct(array(*keys))


def _compute_suffix_xors(hashes: Column) -> Column:
    """For each position, and one past the last, the XOR of all `hashes` from there on.

    Prepending to an array copies it, so this goes back in short blocks, each starting from the one after it.
    """

    def prepend(tails: Column, own: Column) -> Column:
        return concat(array(tails[0].bitwiseXOR(own)), tails)

    def add_block(blocks: Column, start: Column) -> Column:
        own = reverse(F.slice(hashes, start, block))
        tails = aggregate(
            own,
            F.slice(blocks[0], 1, 1),
            prepend,
            lambda made: F.slice(made, 1, size(made) - 1),
        )
        return concat(array(tails), blocks)

    block = ceil(sqrt(size(hashes))).cast("int")
    starts = reverse(sequence(lit(1), size(hashes), block))
    return flatten(aggregate(starts, array(array(lit(0).cast("bigint"))), add_block))


def _expand_deletion_variants(variants: DataFrame) -> DataFrame:
    """Each variant itself, and with each token from position `next` on closed up or made a hole.

    A key is the XOR of the hashes of the tokens and their positions. `tails[shift]` has that of every tail of the
    line when moved `shift` places left, so any key follows from three of them.
    """
    key, holes, closed, at = map(col, ("key", "holes", "closed", "at"))
    tails = col("tails")[closed]
    moved_tails = col("tails")[closed + 1]

    def onward(values: Column, offset: int, name: str) -> Column:
        return F.slice(values, col("next") + offset + 1, size(values)).alias(name)

    def variant(key: Column, holes: Column, closed: Column, position: Column) -> Column:
        return struct(
            key.alias("key"),
            holes.alias("holes"),
            closed.alias("closed"),
            position.alias("next"),
        )

    positions = sequence("next", size(tails) - 1).alias("at")
    cuts = arrays_zip(
        positions,
        onward(tails, 0, "tail"),
        onward(tails, 1, "rest"),
        onward(moved_tails, 1, "moved"),
    )
    head = key.bitwiseXOR(col("tail"))
    closed_up = variant(head.bitwiseXOR(col("moved")), holes, closed + 1, at + 1)
    holed = variant(
        head.bitwiseXOR(xxhash64(at - closed)).bitwiseXOR(col("rest")),
        holes + 1,
        closed,
        at + 1,
    )
    itself = array(variant(key, holes, closed, at))
    following = when(isnull("rest"), itself).otherwise(array(closed_up, holed))
    return variants.select("*", inline(cuts)).select(
        "place", "tails", inline(following)
    )


def _generate_deletion_variants(lines: DataFrame, edits: int) -> DataFrame:
    """The hashed `key` of every way to delete up to `edits` tokens, with its `holes` and `closed` gaps."""

    def placed(shift: int) -> Column:
        return transform("tokens", lambda token, at: xxhash64(token, at - shift))

    tails = transform(array(*map(placed, range(edits + 1))), _compute_suffix_xors)
    variants = lines.withColumn("tokens", split("tokens", " ")).withColumn(
        "tails", tails
    )
    variants = variants.selectExpr(
        "*", "tails[0][0] AS key", "0 AS holes", "0 AS closed", "0 AS next"
    )
    for _ in range(edits):
        variants = _expand_deletion_variants(variants)
    return variants.select("place", "key", "holes", "closed")


def is_within_edit_distance(one: Column, other: Column, edits: int) -> Column:
    """Whether at most `edits` insertions, deletions and replacements turn one array into the other.

    For each diagonal of the edit table, this follows the furthest position reached (Ukkonen, 1985).
    """
    diagonals = sequence(lit(-edits), lit(edits))

    def slide(start: Column, diagonal: Column) -> Column:
        ahead = sequence(least(start, size(one)), size(one))
        stops = F.filter(
            ahead,
            lambda at: ~(get(one, at) == get(other, at + diagonal)).eqNullSafe(True),
        )
        return when(start.isNotNull(), get(stops, 0))

    def one_more_edit(reached: Column, _: Column) -> Column:
        def start(at: Column) -> Column:
            return greatest(
                get(reached, at - 1), get(reached, at) + 1, get(reached, at + 1) + 1
            )

        return transform(diagonals, lambda diagonal, at: slide(start(at), diagonal))

    unedited = transform(
        diagonals, lambda diagonal: slide(when(diagonal == 0, 0), diagonal)
    )
    reached = aggregate(array_repeat(lit(0), edits), unedited, one_more_edit)
    return (get(reached, size(other) - size(one) + edits) >= size(one)).eqNullSafe(True)


def _find_near_duplicate_lines(lines: DataFrame, edits: int) -> DataFrame:
    """The `place` of each of the distinct `lines` that is within `edits` of an earlier one."""
    variants = materialize(
        filter_to_duplicate_keys(_generate_deletion_variants(lines, edits), "key"),
        "line-variants",
    )
    earliest = [
        F.min(when(col("closed") <= spare, col("place"))) for spare in range(edits + 1)
    ]
    holders = variants.groupBy("key").agg(array(*earliest).alias("earliest"))
    spare_edits = edits - col("holes") - col("closed")
    pairs = (
        lookup_join(variants, holders, ["key"], "inner")
        .select("place", col("earliest")[spare_edits].alias("earlier"))
        .filter("earlier < place")
        .distinct()
    )
    earlier_lines = lines.selectExpr("place AS earlier", "tokens AS earlier_tokens")
    compared = lookup_join(
        lookup_join(pairs, lines, ["place"], "inner"),
        earlier_lines,
        ["earlier"],
        "inner",
    )
    # As arguments of a lambda, the lines are split once and not for every token that is looked at.
    one, other = (array(split(name, " ")) for name in ("tokens", "earlier_tokens"))
    near = zip_with(
        one, other, lambda own, theirs: is_within_edit_distance(own, theirs, edits)
    )[0]
    return compared.filter(near).select("place")


def _find_first_occurrences(
    lines: DataFrame, edits: int, min_tokens: int, tokenize: Tokenizer
) -> DataFrame:
    """The `place` of every line that repeats no earlier one, exactly or nearly."""
    tokens, count = col("tokens"), col("count")
    counted = lines.withColumn("tokens", tokenize(col("line"))).withColumn(
        "count", _count_parts(tokens)
    )
    described = counted.select(
        "place",
        unhex(substring(sha2(tokens, 256), 1, 32)).alias("digest"),
        when(count >= min_tokens, _build_segment_keys(tokens, count, edits)).alias(
            "pieces"
        ),
    )
    earliest = described.groupBy("digest").agg(
        F.min("place").alias("place"), first("pieces").alias("pieces")
    )
    if not edits:
        return earliest.select("place")
    distinct = materialize(earliest.drop("digest"), "distinct-lines")
    sharing = filter_to_duplicate_keys(
        distinct.select("place", explode("pieces").alias("piece")), "piece"
    )
    suspects = prefiltered_join(
        lines,
        materialize(sharing.select("place").distinct(), "suspect-places"),
        "place",
    )
    suspects = materialize(
        suspects.select("place", tokenize(col("line")).alias("tokens")), "suspect-lines"
    )
    return distinct.select("place").join(
        _find_near_duplicate_lines(suspects, edits), "place", "left_anti"
    )


def _filter_lines(text: Column, firsts: Column) -> Column:
    """The lines of `text` that are blank or whose number is among the `firsts`."""

    def keep(lines: Column) -> Column:
        blanks = array_compact(
            transform(lines, lambda line, number: when(_is_blank(line), number))
        )
        return transform(
            sort_array(concat(firsts, blanks)), lambda number: lines[number]
        )

    # Were the lines a column, a later filter on the result would split the text again for each of them.
    return transform(
        array(when(text != "", split(text, "\n")).otherwise(array())), keep
    )[0]


def drop_duplicate_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_tokens: int = 8,
    tokenize: Tokenizer = words,
    counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Take out of each text the lines that repeat an earlier one; with `counts`, add `n_lines` and `n_removed`.

    Lines end at line feeds and are ordered by id, nulls first, then by their number. A line goes if an
    earlier one, kept or not, has the same tokens, or if both have at least `min_tokens` and are within
    `max_edits` token edits. `tokenize` is `words` or `characters`. A line of n tokens has about
    (2n)^max_edits / max_edits! variants, so bounds above 1 suit short lines.

    Blank lines stay. Every row is returned, with an empty text if nothing is left; a null text stays null, and
    like an empty one has no lines. Rows that repeat id and text are one document and get the same result.
    """
    if not 0 <= 2 * max_edits < min_tokens:
        raise ValueError(
            "max_edits must be at least 0 and less than half of min_tokens"
        )
    keyed = pack_row(
        docs, doc=document_key(id_column, text_column), text=col(text_column)
    )
    firsts = _find_first_occurrences(_lines(keyed), max_edits, min_tokens, tokenize)
    numbers = firsts.groupBy(col("place.doc").alias("doc")).agg(
        collect_list("place.number").alias("firsts")
    )

    text = col("row")[text_column]
    joined = keyed.drop("text").join(numbers.hint("shuffle_hash"), "doc", "left")
    decided = joined.withColumn(
        "kept", _filter_lines(text, coalesce("firsts", array()))
    )
    cleaned = when(text.isNotNull(), array_join("kept", "\n"))
    total = when(text != "", _count_parts(text, "\n")).otherwise(0).cast("bigint")
    added = {"n_lines": total, "n_removed": total - size("kept")} if counts else {}
    return unpack_row(decided, **{text_column: cleaned}, **added)
