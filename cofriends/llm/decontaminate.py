"""Benchmark items inside training documents, found even if their numbers or names were changed.

Texts become templates: numbers, units and names turn into typed placeholders and other
words lose their case and punctuation. Windows of five template words are joined between
documents and benchmark by their hash; those that are mostly placeholders say too little
as templates and are joined by their literal words. Matches of one item at one offset form an
alignment. There, each number or name of the item must stand for one and the same value
in the document, as it does when a question was given new parameters. A long enough run of
unchanged words counts whatever the rest of the alignment holds.

Phrases such as "which of the following is" stand in very many documents and items. An item's most
common windows, as long as they hold too few words to count on their own, therefore pair it with no
document. They are looked up only at alignments that its other windows have found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.llm.shared import written
from cofriends.llm.words import slices, window_hashes, word_ids, word_lists

WINDOW_WORDS = 5
#: An alignment counts from this many matched words, or from this share of a shorter item.
LEAST_WORDS, LEAST_SHARE = 13, 0.8
#: Words of a window that must not be placeholders for it to be compared as a template.
LEAST_PLAIN = 3
#: Sets the hashes of literal windows apart from those of templates.
_LITERAL = np.uint64(0x5851F42D4C957F2D)
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr ms px kb mb gb tb hz khz mhz ghz w kw mwh kwh v a pa bar "
    "meter meters metre metres mile miles inch inches foot feet gram grams kilogram kilograms pound pounds liter liters litre "
    "litres second seconds minute minutes hour hours day days week weeks month months year years degree degrees percent dollar "
    "dollars cent cents euro euros"
).split()
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FILTER_BITS = 1 << 24
#: The most words in a row that the sorted places of windows cover.
_LONGEST_RUN = f"""aggregate(array_sort(unchanged), named_struct('begin', -9L, 'last', -9L, 'most', 0L),
    (s, p) -> named_struct('begin', if(p <= s.last + {WINDOW_WORDS}, s.begin, p), 'last', p,
        'most', greatest(s.most, p + {WINDOW_WORDS} - if(p <= s.last + {WINDOW_WORDS}, s.begin, p))),
    s -> cast(s.most as int))"""
#: Of an item's windows, most common first, those that together cover fewer words than a match needs.
_COMMON = f"""aggregate(sort_array(collect_set(struct(n, item_place, window)), false),
    named_struct('words', cast(array() as array<bigint>), 'common', cast(array() as array<struct<item_place:bigint,window:bigint>>)),
    (s, w) -> if(size(array_union(s.words, sequence(w.item_place, w.item_place + {WINDOW_WORDS - 1}))) < first(needed),
        named_struct('words', array_union(s.words, sequence(w.item_place, w.item_place + {WINDOW_WORDS - 1})),
            'common', array_append(s.common, named_struct('item_place', w.item_place, 'window', w.window))), s),
    s -> s.common)"""


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's id in the template, its own id if it is a placeholder (else 0), where texts begin, and the same for words.

    A name is a capitalised word inside a sentence. A unit is one only right after a number.
    """
    words, starts = word_lists(texts)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, np.zeros(0, bool)
    coded = words.dictionary_encode()
    at, distinct = coded.indices.to_numpy(), coded.dictionary
    plain = pc.utf8_trim(distinct, _MARKS)
    lowered = pc.utf8_lower(plain)
    ids = word_ids(pc.if_else(pc.equal(pc.binary_length(plain), 0), "-", pc.replace_substring_regex(lowered, r"\s", "-")))[0]

    def kind(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)[at]

    number = kind(pc.match_substring_regex(plain, r"^[\p{Sc}+-]?\p{Nd}[\p{Nd}.,:/]*(?:st|nd|rd|th|%)?$"))
    unit = kind(pc.is_in(lowered, pa.array(UNITS)))
    capital = kind(pc.match_substring_regex(plain, r"^\p{Lu}\p{Ll}+$"))
    ends = kind(pc.match_substring_regex(distinct, r"[.!?:;][\"')]*$"))
    first = np.zeros(len(words), bool)
    first[starts[:-1][np.diff(starts) > 0]] = True
    unit[1:] &= number[:-1] & ~first[1:]
    unit[0] = False
    name = capital & ~first
    name[1:] &= ~ends[:-1]
    own = ids[at]
    slots, shape = np.where(number | unit | name, own, 0).astype(np.uint64), own.copy()
    for value, chosen in enumerate((name, unit, number), 1):
        shape[chosen] = value
    return shape, slots, starts, number | unit | name


def _windows(part: pa.RecordBatch, key: str, wanted: np.ndarray | None = None) -> pa.RecordBatch:
    """The windows of each text: key, place, hash, and the values behind its placeholders.

    Windows with few placeholders are templates. An item has literal windows where it has no
    template, and at its first word, which may look like a name within a document. Documents
    have literal windows everywhere, of which only those ``wanted`` by an item are kept.
    """
    shape, slots, starts, held = template(part.column("text"))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashes = window_hashes(shape, WINDOW_WORDS)
    count = len(hashes)
    literal = window_hashes(np.where(held, slots, shape), WINDOW_WORDS) ^ _LITERAL
    filled = np.concatenate([[0], np.cumsum(held)])
    whole = text[:count] == text[WINDOW_WORDS - 1 :][:count]
    plain = filled[WINDOW_WORDS:][:count] - filled[:count] <= WINDOW_WORDS - LEAST_PLAIN

    def chosen(values: np.ndarray, kept: np.ndarray) -> np.ndarray:
        if wanted is not None:
            place = values & np.uint64(FILTER_BITS - 1)
            kept = kept & (wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1)
        return np.flatnonzero(kept)

    first = np.arange(count) == starts[text[:count]]
    as_template, as_words = chosen(hashes, whole & plain), chosen(literal, whole & (~plain | first) if wanted is None else whole)
    at, hashes = np.concatenate([as_template, as_words]), np.concatenate([hashes[as_template], literal[as_words]])
    values = slots[at[:, None] + np.arange(WINDOW_WORDS)].view(np.int64).ravel() if count else np.zeros(0, np.int64)
    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW_WORDS)
    columns = [part.column(key).take(pa.array(text[at])), pa.array(at - starts[text[at]]), pa.array(hashes.view(np.int64))]
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(values))], [key, "place", "window", "slots"])


def split_item_windows(items: DataFrame, found: DataFrame, needed: DataFrame) -> DataFrame:
    """``items`` with ``common``: whether a window is among those that may not pair the item with a document.

    ``items`` has ``item_id, item_place, window``, ``found`` the ``window`` of every place in the documents, and
    ``needed`` the words that a match of each ``item_id`` must have. The common windows of an item cover
    fewer words than that, so every match also has one of the others.
    """
    counts = found.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    counted = items.select("item_id", "item_place", "window").join(counts, "window").join(needed.select("item_id", "needed"), "item_id")
    common = counted.groupBy("item_id").agg(F.expr(_COMMON).alias("windows"))
    listed = F.coalesce(F.expr("array_contains(windows, named_struct('item_place', item_place, 'window', window))"), F.lit(False))
    return items.join(common, "item_id").withColumn("common", listed).drop("windows")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item or a long part of one, reworded in its numbers, units or names or not.

    Returns one row per document and item: ``doc_id, item_id, matched_words, item_words`` and
    ``changed`` (placeholders with another value than in the item). Where the changes contradict
    each other, only the longest run of unchanged words counts as matched. Documents without a leak
    are not in the result. Null and empty texts match nothing, nor do items of fewer than
    five words. Rows with a null id are left out, and repeated rows give one result.

    A bitmap of fixed size over the benchmark's windows is broadcast, so only document
    windows that may match are shuffled, however large the benchmark is.
    """

    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _windows(part, "item_id")

    texts = docs.select(F.col(doc_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text")).where("item_id is not null")
    known = written(items.mapInArrow(item_windows, "item_id long, place long, window long, slots array<long>").distinct(), "benchmark-windows")
    place = F.col("window").bitwiseAND(FILTER_BITS - 1)
    bits = known.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, cast((window & {FILTER_BITS - 1}) % 8 as int))")))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits.toLocalIterator():
        bitmap[row[0]] = row[1]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def document_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _windows(part, "doc_id", shared.value)

    found = written(texts.mapInArrow(document_windows, "doc_id long, place long, window long, slots array<long>"), "document-windows")
    sizes = items.groupBy("item_id").agg(F.max(F.size(F.expr(r"filter(split(text, '[ \t\n\r\f\u000B]+'), w -> w != '')"))).alias("item_words"))
    sizes = sizes.withColumn("needed", F.least(F.lit(LEAST_WORDS), F.ceil(F.col("item_words") * LEAST_SHARE)))
    item = known.select("item_id", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"))
    item = written(split_item_windows(item, found, sizes), "item-windows")
    columns = ["doc_id", "item_id", "shift", "item_place", "item_slots", "slots"]
    paired = found.join(item.where("not common"), "window").withColumn("shift", F.col("place") - F.col("item_place")).select(columns)
    rest = paired.select("doc_id", "item_id", "shift").distinct().join(item.where("common"), "item_id")
    rest = rest.withColumn("place", F.col("item_place") + F.col("shift")).join(found, ["doc_id", "place", "window"]).select(columns)
    pairs = paired.union(rest)
    alignment = ["doc_id", "item_id", "shift"]
    matched = pairs.groupBy(alignment).agg(
        F.collect_set("item_place").alias("places"),
        F.collect_set(F.when(F.expr("forall(arrays_zip(item_slots, slots), v -> v.item_slots = 0 or v.item_slots = v.slots)"), F.col("item_place"))).alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"),
    )
    filled = F.filter("values", lambda v: v["item_slots"] != 0)
    one_value = F.size(filled) == F.size(F.array_distinct(F.transform(filled, lambda v: v["item_slots"])))
    words = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + WINDOW_WORDS - 1)))))
    changed = F.size(F.filter(filled, lambda v: v["item_slots"] != v["slots"]))
    judged = matched.select(
        *alignment,
        F.when(one_value, words).otherwise(F.expr(_LONGEST_RUN)).alias("matched_words"),
        F.when(one_value, changed).otherwise(0).alias("changed"),
    )
    judged = judged.join(sizes, "item_id").where("matched_words >= needed")
    best = F.max_by(F.struct("matched_words", "item_words", "changed"), F.struct("matched_words", -F.col("changed"))).alias("best")
    return judged.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
