"""Homomorphic fingerprints of documents: a sum of wide vectors hashed from their paragraphs.

Every paragraph is hashed to a vector, and a document's fingerprint is the sum of its paragraphs'
vectors modulo powers of two. So the order of paragraphs does not matter, and inserting or deleting
a paragraph adds or subtracts its vector without reading the rest.

A paragraph's vector is itself a sum over hashes: one of the whole paragraph and one of each of its
runs of three words. Its first two components add the hashes' halves modulo 2**32 and, with the
others, decide equality. The other ``2 * LANES`` count how often one bit of a hash is set. Two of
them share a long, so ``LANES`` sums of longs carry them all. Centred, these counts are random
projections of the document's three-word runs, whose cosine estimates how much of two documents is
alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import read

LANES = 31
_PAIR = 1 | 1 << LANES
_LOW = (1 << LANES) - 1
_HALF = (1 << 32) - 1


def _paragraph_sums(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` plus ``fp``: the summed vectors of ``text``'s paragraphs (``exact``, ``lanes``, ``hashes``)."""
    paragraphs = texts.select(*keys, F.explode(F.split(text, "\n")).alias("_p")).select(*keys, "_p", F.split("_p", " ").alias("_w"))
    word = lambda i, k: F.get(F.col("_w"), i + k if k else i)
    runs = F.transform(F.sequence(F.lit(0), F.size("_w") - 1), lambda i: F.when(
        i == 0, F.xxhash64("_p")).otherwise(F.xxhash64(word(i, -1), word(i, 0), word(i, 1))))
    rows = paragraphs.select(*keys, F.explode(runs).alias("_r"))
    exact = [F.sum(F.col("_r").bitwiseAND(_HALF)), F.sum(F.shiftrightunsigned("_r", 32))]
    lanes = [F.sum(F.shiftright("_r", k).bitwiseAND(_PAIR)) for k in range(LANES)]
    return (rows.groupBy(*keys).agg(*[x.alias(f"_e{i}") for i, x in enumerate(exact)],
                                    *[x.alias(f"_l{i}") for i, x in enumerate(lanes)], F.count(F.lit(1)).alias("_n"))
            .select(*keys, F.struct(F.array(*[F.col(f"_e{i}").bitwiseAND(_HALF) for i in range(len(exact))]).alias("exact"),
                                    F.array(*[F.col(f"_l{i}") for i in range(LANES)]).alias("lanes"),
                                    F.col("_n").alias("hashes")).alias("fp")))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of two documents' paragraphs together; a null one adds nothing."""
    total = lambda field: F.zip_with(a[field], b[field], lambda x, y: x + y)
    return F.coalesce(F.when(a.isNotNull() & b.isNotNull(), F.struct(
        F.transform(total("exact"), lambda x: x.bitwiseAND(_HALF)).alias("exact"), total("lanes").alias("lanes"),
        (a["hashes"] + b["hashes"]).alias("hashes"))), a, b)


def printed(fp: Column) -> Column:
    """A fingerprint as hexadecimal digits: the exact part, then the counts modulo 2**16."""
    digits = lambda values, n: F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), n, "0")), "")
    counts = F.flatten(F.transform(fp["lanes"], lambda x: F.array(x.bitwiseAND(0xFFFF), F.shiftright(x, LANES).bitwiseAND(0xFFFF))))
    return F.concat(digits(fp["exact"], 8), digits(counts, 4))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the estimated cosine of two documents' three-word runs; 1 for equal fingerprints."""
    def dot(x: Column, y: Column) -> Column:
        def centred(fp: Column, v: Column) -> tuple[Column, Column]:
            return 2.0 * v.bitwiseAND(_LOW) - fp["hashes"], 2.0 * F.shiftright(v, LANES) - fp["hashes"]

        products = F.zip_with(x["lanes"], y["lanes"], lambda u, v: sum(
            (p * q for p, q in zip(centred(x, u), centred(y, v), strict=True)), F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda s, p: s + p)

    size = F.sqrt(dot(a, a) * dot(b, b))
    return (F.when((a["exact"] == b["exact"]) & (a["lanes"] == b["lanes"]), 1.0)
            .when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size))).otherwise(0.0))


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, fp`` for each row of ``docs``: the operator by itself, without a shuffle of texts.

    A null text counts as empty, which is one empty paragraph. Rows that repeat a ``doc_id`` each
    keep a row. Other columns are not looked at; an empty table gives an empty one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_t"), F.monotonically_increasing_id().alias("_row"))
    return _paragraph_sums(rows, ["_row", "doc_id"], "_t").drop("_row")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in ranges of ascending ``doc_id``, each row with the next one's text.

    Ranges start at ids found by an approximate percentile, and each also gets the rows that open the
    following range, marked ``borrowed``. So every row meets its successor in one shuffle, and no task
    sees more than a range. The last row's successor is the first row of all. Null ids come first;
    rows equal in id follow by text.
    """
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    found = docs.select(key.alias("k")).agg(F.min("k"), F.percentile_approx("k", [i / n for i in range(1, n)], 10_000)).first()
    low, starts = found[0], sorted({x for x in found[1] or [] if x > found[0]})
    bounds = F.array(*map(F.lit, starts)).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b <= F.col("_k")))
    place = lambda part, kind: F.struct(part.cast("int").alias("part"), F.lit(kind).alias("borrowed"))
    places = (F.when(F.col("_k") == F.lit(low), F.array(place(F.col("_own"), 0), place(F.lit(len(starts)), 2)))
              .when(F.array_contains(bounds, F.col("_k")), F.array(place(F.col("_own"), 0), place(F.col("_own") - 1, 1)))
              .otherwise(F.array(place(F.col("_own"), 0))))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("_k")).withColumn("_own", own)
            .select("doc_id", "text", "_k", F.explode(places).alias("_at")).select("doc_id", "text", "_k", "_at.*"))
    order = Window.partitionBy("part").orderBy("borrowed", "_k", "text")
    return rows.select("doc_id", "text", "part", "borrowed", F.row_number().over(order).alias("row"),
                       F.lead("text").over(order).alias("next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how like each is to the copy and to the next document.

    The edited copy replaces the last ``floor(n_chars / 2)`` code points by as many of the next
    document's first ones (all of them if it is shorter). Null texts count as empty; repeated rows
    each keep a row; a single row is its own successor; an empty table gives an empty one.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), n - half)
    rows = with_next_text(docs).select(
        "part", "row", "borrowed", "doc_id", "text", n.cast("long").alias("n_chars"), kept.alias("kept"),
        F.substring(F.col("text"), n - half + 1, half).alias("gone"), F.substring(F.col("next_text"), F.lit(1), half).alias("new"))
    # The paragraphs before the edit are in both texts: they are hashed once and added to either.
    torn = F.substring_index("kept", "\n", -1)
    same = F.when(F.contains("kept", F.lit("\n")), F.substring(F.col("kept"), F.lit(1), F.length("kept") - F.length(torn) - 1))
    pieces = F.when(F.col("borrowed") == 0, F.array(same, F.concat(torn, "gone"), F.concat(torn, "new"))).otherwise(
        F.array(F.lit(None).cast("string"), F.col("text")))
    keys = ["part", "row", "borrowed", "doc_id", "n_chars", "edited_sha256"]
    sums = _paragraph_sums(rows.select(*keys[:-1], F.sha2(F.concat("kept", "new"), 256).alias("edited_sha256"),
                                       F.posexplode(pieces).alias("piece", "t")), [*keys, "piece"], "t")
    of = lambda k: F.first(F.when(F.col("piece") == k, F.col("fp")), ignorenulls=True)
    pairs = (sums.groupBy(*keys).agg(of(0).alias("same"), of(1).alias("old"), of(2).alias("new"))
             .select(*keys, added(F.col("same"), F.col("old")).alias("fp"), added(F.col("same"), F.col("new")).alias("edited_fp")))
    pairs = pairs.withColumn("next_fp", F.lead("fp").over(Window.partitionBy("part").orderBy("row"))).where("borrowed = 0")
    return pairs.select("doc_id", "n_chars", "edited_sha256", printed(F.col("fp")).alias("fingerprint"),
                        printed(F.col("edited_fp")).alias("edited_fingerprint"),
                        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document of the folder and its edited copy."""
    return compare_with_edits(read(spark, folder, "documents"))
