"""Document fingerprints as Merkle trees, built with SQL functions alone.

A text is cut into paragraphs at line ends, and paragraphs into phrases at punctuation or after
words with certain endings.  Hashes of phrases make the hash of a paragraph, paragraphs make
sections, sections make the root.  All cuts depend only on the text around them, so an edit
changes the branches above it and leaves the others as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A phrase ends after white space that follows punctuation or one of these letters, or after 32 characters.
_PHRASE_END = r"(?<=[.,;:!?|*&%$#drsxyz]\s)|(?<=\G.{32})"


def tree(text: Column) -> Column:
    """The leaves of a text's tree: for each paragraph the hashes of its phrases (null counts as empty).

    Everything above follows from them: ``paragraph_hashes``, ``section_hashes`` and ``root``.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(paragraphs, lambda x: F.transform(F.split(x, _PHRASE_END), lambda y: F.xxhash64(y)))


def paragraph_hashes(leaves: Column) -> Column:
    """One hash per paragraph, of its phrases' hashes."""
    return F.transform(leaves, lambda x: F.xxhash64(x))


def section_hashes(leaves: Column) -> Column:
    """One hash per section; a section ends with a paragraph whose hash is divisible by four."""
    ends = lambda x: F.when(x % 4 == 0, F.lit("/")).otherwise(F.lit(" "))  # the hashes as text, marked and cut there
    marked = F.transform(paragraph_hashes(leaves), lambda x: F.concat(F.hex(x), ends(x)))
    return F.transform(F.split(F.array_join(marked, ""), "(?<=/)(?=.)"), lambda x: F.xxhash64(x))


def root(sections: Column) -> Column:
    """128 bits that are equal for equal texts only."""
    return F.substring(F.sha2(F.array_join(F.transform(sections, lambda x: F.hex(x)), "").cast("binary"), 256), 1, 32)


def _phrases(leaves: Column) -> Column:
    return F.array_distinct(F.flatten(leaves))


def fingerprint(leaves: Column) -> Column:
    """A tree as text: the root, then its sections and its distinct phrases in short form."""
    sections = section_hashes(leaves)
    short = lambda hashes, digits: F.array_join(F.transform(hashes, lambda x: F.right(F.hex(x), F.lit(digits))), "")
    return F.concat_ws(":", root(sections), short(sections, 8), short(_phrases(leaves), 5))


def likeness(a: Column, b: Column) -> Column:
    """The phrases that two trees share, as a share of the phrases of the one that has more, 0 to 1."""
    return F.size(F.array_intersect(_phrases(a), _phrases(b))) / F.greatest(F.size(_phrases(a)), F.size(_phrases(b)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of tree ``a`` whose branch tree ``b`` does not have: where an edit lies."""
    others = paragraph_hashes(b)
    numbered = F.transform(paragraph_hashes(a), lambda x, i: F.when(~F.array_contains(others, x), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Deals documents into blocks of neighbouring ids: adds ``_block`` and ``_copy``.

    The document with the largest id of a block also goes, as a copy, to the block above, where it
    follows the smallest.  So every document meets the next smaller id in its own block, and no
    task sorts them all.  Null ids go to the lowest block; the largest id of all follows them.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(1, blocks + 1)]
    ends = docs.agg(F.percentile_approx("doc_id", shares, 100 * blocks).alias("ends")).first()["ends"]
    ends = sorted(set(ends or [0]))
    block = F.size(F.filter(F.array(*map(F.lit, ends)), lambda x: x < F.coalesce("doc_id", F.lit(ends[0]))))
    above = F.when(F.col("doc_id").isin(ends), (block + 1) % len(ends))
    homes = F.filter(F.array(block, above), lambda x: x.isNotNull())
    return docs.select("*", F.posexplode(homes).alias("_copy", "_block"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of an edited version of it, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document (the next
    smaller doc_id; after the last one the first), by as many characters or all it has.

    One row per input row: doc_id, n_chars, edited_sha256 (of the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text's and to the next
    document's fingerprint, 0 to 1).  Null texts count as empty; empty texts are alike.  Rows with a
    null doc_id come last in the order, rows with equal ids in any order.  Other columns are not read.
    """
    texts = _in_blocks(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("_block").orderBy("_copy", F.col("doc_id").desc_nulls_last())
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.left("text", n_chars - third), F.left(F.coalesce("next", F.lit("")), third))
    paired = texts.withColumn("next", F.lead("text").over(order))
    trees = paired.select("doc_id", "_block", "_copy", n_chars.cast("long").alias("n_chars"), tree(F.col("text")).alias("own"), edited.alias("edited"))
    trees = trees.withColumn("following", F.lead("own").over(order)).where("_copy = 0")
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    return trees.withColumn("changed", tree(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.coalesce(following, own)).alias("near_next"),
    )
