"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its pairs of neighbouring words, each with its number of
occurrences. Every occurrence, a term with its turn, is ranked anew for each of the samples by a hash of
these alone, and the lowest rank is the sample. So a term is drawn in proportion to its weight, and two
documents agree on a sample with a probability equal to their generalised Jaccard similarity, the sum
of the smaller weights over that of the larger ones.

The work is plain DataFrame code. Text is shuffled once, by blocks of neighbouring ids, and all
counting and sampling happens inside a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import parts_for

#: Samples in a fingerprint. The error of a likeness is about half of one over their square root.
SAMPLES = 128

#: Only ranks in the lowest part are compared, a part in which each sample of a text expects so many.
#: That none is there, and the sample missing, has a chance of one in ten thousand million.
EXPECTED = 23

#: Compressed text in one block of neighbouring documents, and in one task.
BLOCK_BYTES, TASK_BYTES = 1 << 20, 4 << 20

#: A sample's bits; its number stands above them. Samples of the edited text are marked.
SAMPLE_BITS, EDITED = 16, 1 << 40

#: Bits of a rank.
RANK_BITS = 62


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; the last word counts once more, alone."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def _rank(occurrence: Column, sample: Column) -> Column:
    """The rank of a term's occurrence for a sample: any whole number of :data:`RANK_BITS` is as likely."""
    return F.shiftrightunsigned(F.xxhash64(occurrence, sample), 64 - RANK_BITS)


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree; 1 if both are empty, 0 if one is."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.greatest(F.size(a), F.size(b))), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string: per sample two hexadecimal digits for its number and four for itself."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lower(F.lpad(F.hex(s), 6, "0"))), "")


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every document with the one that follows: ``block, seq, guest, id, text, next_text``.

    Documents in order of id are cut into blocks of equal id range. A block's last document is
    followed by a ``guest``, a copy of the first document of the next block; after the last block
    comes the first one again.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    low, high = low or 0, high or 0
    width = (high - low) // parts_for(docs, BLOCK_BYTES) + 1
    rows = rows.withColumn("block", F.floor((F.coalesce("id", F.lit(high)) - low) / width))

    firsts = rows.groupBy("block").agg(F.min("id").alias("id"))
    previous = F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy(F.lit(0))))
    guests = rows.drop("block").join(F.broadcast(firsts.select("id", previous.alias("block"))), "id")
    everyone = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    in_block = Window.partitionBy("block").orderBy("guest", F.col("id").asc_nulls_last(), "text")
    return (everyone.repartition(parts_for(docs, TASK_BYTES), "block")
            .withColumn("seq", F.row_number().over(in_block))
            .withColumn("next_text", F.coalesce(F.lead("text").over(in_block), F.lit(""))))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edit of each, and how alike they are.

    The edited text has its last half (rounded down, in characters) replaced by as many characters,
    or all, from the start of the next document by id; the first document follows the last. Returns
    ``<id_col>, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited`` (likeness of a
    text to its edit) and ``near_next`` (to the next document).

    A null text is empty; a text without words has an empty fingerprint, which is like another empty
    one only. Ids must be whole numbers; rows without one come last, and rows that repeat an id follow
    each other in order of their text. An empty table gives an empty result.
    """
    rows = with_next_text(docs, id_col, text_col)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("block", "seq", "guest", "id", "text", edited.alias("edited"))

    texts = rows.select("block", "seq", F.posexplode(F.array("text", F.when(~F.col("guest"), F.col("edited")))))
    pairs = texts.select("block", "seq", F.col("pos").alias("side"), word_pairs(F.col("col")).alias("pairs"))
    part = F.least(F.lit(1.0), EXPECTED / F.greatest(F.size("pairs"), F.lit(1)))
    pairs = pairs.select("block", "seq", "side", (part * F.lit(float(1 << RANK_BITS))).cast("long").alias("limit"), "pairs")
    # A text without words keeps one row with a null term, which gives no sample.
    terms = pairs.select("block", "seq", "side", "limit", F.explode_outer("pairs").alias("term"))
    weighted = terms.groupBy("block", "seq", "side", "limit", "term").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    each = weighted.select("block", "seq", "side", "limit", "term", F.explode(F.sequence(F.lit(1), "weight")).alias("turn"))
    each = each.select("block", "seq", "side", "limit", F.when(F.col("term").isNotNull(), F.xxhash64("term", "turn")).alias("occurrence"))
    ranked = each.select("*", F.explode(F.array(*map(F.lit, range(SAMPLES)))).alias("number"))
    ranked = ranked.withColumn("rank", _rank(F.col("occurrence"), F.col("number"))).where("rank < limit or occurrence is null")
    sampled = ranked.groupBy("block", "seq", "side", "number").agg(
        F.min(F.when(F.col("occurrence").isNotNull(), F.col("rank"))).alias("sample"))
    sample = (F.col("side") * F.lit(EDITED) + F.shiftleft("number", SAMPLE_BITS)
              + F.col("sample").bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1)))
    both = sampled.groupBy("block", "seq").agg(F.sort_array(F.collect_list(sample)).alias("all"))
    prints = both.select(
        "block", "seq", F.filter("all", lambda s: s < EDITED).cast("array<int>").alias("own"),
        F.transform(F.filter("all", lambda s: s >= EDITED), lambda s: s - EDITED).cast("array<int>").alias("edited"))

    following = Window.partitionBy("block").orderBy("seq")
    prints = prints.withColumn("next", F.lead("own").over(following))
    empty = F.array().cast("array<int>")
    facts = rows.where("not guest").select(
        "block", "seq", F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"))
    own, changed, after = (F.coalesce(c, empty) for c in ("own", "edited", "next"))
    # An inner join lets both sides read the one shuffled text: an outer one would filter them differently.
    return facts.join(prints, ["block", "seq"]).select(
        id_col, "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, after).alias("near_next"))
