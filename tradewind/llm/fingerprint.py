"""Document fingerprints: threshold-scaled sketches of five-word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
it grows with the text, and sketches of very unequal texts stay comparable and
can be merged.  Short texts would keep few hashes or none; a sketch therefore
also holds the text's 32 least hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
LEAST = 32
#: Hashes are signed longs; an eighth of them is kept.
THRESHOLD = -(1 << 63) + (1 << 61)
EVERYTHING = (1 << 63) - 1
BUCKET_ROWS, MAX_BUCKETS = 1000, 4096


def fingerprint(text: Column) -> Column:
    """Sorted shingle hashes (``array<long>``) that the sketch keeps; a text without words, or null, has none.

    Words end at white space and count in lower case.  A text of fewer than
    five words is one shingle.
    """
    words = F.transform(F.split(F.lower(F.btrim(text, F.lit(" \t\r\n"))), "[ \t\r\n]+"), lambda w: F.xxhash64(w))

    def shingled(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE))))

    def kept(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < THRESHOLD)
        ranked = F.sort_array(F.array_distinct(below))
        return F.when(F.size(ranked) >= LEAST, ranked).otherwise(F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST))

    # a lambda's argument is computed once, however often it is used
    hashed = F.transform(F.array(words), shingled)
    return F.when(F.length(F.btrim(text, F.lit(" \t\r\n"))) > 0, F.transform(hashed, kept)[0]).otherwise(F.array().cast("array<long>"))


def complete_to(sketch: Column) -> Column:
    """The hash up to which a sketch surely holds all of its text's shingles."""
    return F.when(F.size(sketch) < LEAST, F.lit(EVERYTHING)).otherwise(F.greatest(F.lit(THRESHOLD), F.element_at(sketch, -1)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches; 1 for equal sketches, also empty ones."""
    to = F.least(complete_to(a), complete_to(b))
    a_part, b_part = (F.filter(x, lambda h: h <= to) for x in (a, b))
    common = F.size(F.array_intersect(a_part, b_part))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(common / F.nullif(F.size(a_part) + F.size(b_part) - common, F.lit(0)), F.lit(0.0)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 for a part without shingles."""
    to = F.least(complete_to(part), complete_to(whole))
    held = F.filter(part, lambda h: h <= to)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(
        F.coalesce(F.size(F.array_intersect(held, whole)) / F.nullif(F.size(held), F.lit(0)), F.lit(0.0))
    )


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds ``next_<column>`` of the document that follows by descending ``doc_id``; the first follows the last.

    Documents are dealt into ranges of ids.  The first document of a range is
    also sent to the range before it, as the one that follows that range's
    last.  Documents of one id follow each other by a hash of their text;
    those without an id come last.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    count = docs.count()
    buckets = min(MAX_BUCKETS, count // BUCKET_ROWS + 1)
    shares = [i / buckets for i in range(1, buckets)] + [1.0]
    tops = sorted(set(docs.agg(F.percentile_approx(place, shares, 10 * MAX_BUCKETS)).first()[0] or [0]))
    # a range ends with its top, which its upper neighbour's last document is followed by
    bucket = F.size(F.filter(F.lit(tops), lambda t: t < place))
    guest = F.when(place == tops[-1], F.array(bucket, F.lit(0))).when(
        F.array_contains(F.lit(tops), place), F.array(bucket, bucket + 1)
    )
    dealt = docs.select("*", F.posexplode(F.coalesce(guest, F.array(bucket))).alias("_guest", "_bucket"))
    order = Window.partitionBy("_bucket").orderBy("_guest", place.desc(), F.xxhash64("text"))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where("_guest = 0").drop("_guest", "_bucket")
