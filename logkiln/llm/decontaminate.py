"""Benchmark questions in training texts, also with other numbers and names in them.

Numbers, names and units become placeholders, so a question that was only given new values
still has the same template. Windows of templates are joined by hash between the benchmark
and all texts; a match counts if it is word for word, or if the values changed consistently,
each to one new value. Windows of values mostly are joined by their words, and so are short
items, which only count where they are whole lines or sentences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import mix, portions, utf8
from logkiln.llm.repeats import grams
from logkiln.llm.words import WIDE, WIDE_MARKS, spaced

#: Units of measure, money and time, which change with the numbers before them; a line has the forms of one.
UNITS = """
mm
cm
m meter meters metre metres
km
in
inch inches
ft foot feet
yd yard yards
mi mile miles
mg
g gram grams
kg kilogram kilograms
t ton tons
lb lbs pound pounds
oz ounce ounces
ml
l liter liters litre litres
gallon gallons
cup cups
s sec second seconds
min minute minutes
h hr hrs hour hours
day days
week weeks
month months
year years
dollar dollars usd
cent cents
euro euros eur
gbp
percent
degrees
kmh
mph
"""
LINE_END = b"\x1e"
MARKS = b".,;:!?()[]{}\"'`*|#$%&<>~_=+-/\\" + LINE_END
LITERAL, NUMBER, NAME, UNIT = range(4)
BY_NAMES, BY_WORDS, EXACT = range(3)
WINDOW = np.dtype([("text", "i8"), ("place", "i8"), ("hash", "u8"), ("by", "i1")])
PLACEHOLDER = np.array([0, 0x6E756D, 0x6E616D65, 0x756E6974], np.uint64)
BITS = 27  # of the filter that all tasks get: 16 MB, whatever the benchmark's size

def table(members: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


SPACES, CLOSERS, STOPS = table(b" \t\n\r\x0b\x0c"), table(b"\"')]"), table(b".!?:" + LINE_END)
DIGITS, NUMERIC = table(b"0123456789"), table(b"0123456789.,:/%-")
UPPER, LOWER, HIGH = table(bytes(range(65, 91))), table(bytes(range(97, 123))), table(bytes(range(128, 256)))
WIDE_BYTES = np.array([WIDE.match(bytes([x])) is not None for x in range(256)])
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hashed(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data``, which goes on for 8 bytes after the last."""
    from xxhash import xxh3_64_intdigest

    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = mix(size.astype(np.uint64))
    left = np.arange(len(size))
    for done in range(0, 64, 8):
        rest = size[left] - done
        out[left] = mix(out[left] ^ (eight[start[left] + done] & LOW_BYTES[np.minimum(rest, 8)]))
        left = left[rest > 8]
    for word in left.tolist():
        out[word] = xxh3_64_intdigest(data[start[word] : start[word] + size[word]].tobytes())
    return out


def hashed_words(words: list[bytes]) -> np.ndarray:
    size = np.array([len(word) for word in words])
    return hashed(np.frombuffer(b"".join(words) + bytes(8), np.uint8), np.cumsum(size) - size, size)


def unit_hashes() -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all forms of units, in order, and that of the first form of each."""
    forms = [(form.encode(), line.split()[0].encode()) for line in UNITS.strip().splitlines() for form in line.split()]
    every, first = (hashed_words(list(words)) for words in zip(*forms, strict=True))
    order = np.argsort(every)
    return every[order], first[order]


def capitalised(core: bytes) -> bool:
    text = core.decode(errors="replace")
    return text[0].isupper() and text[1:].islower()


def without_wide_marks(core: bytes) -> tuple[int, int]:
    """Where a word begins and ends within ``core`` without Chinese and Japanese punctuation."""
    text = core.decode(errors="surrogateescape")
    begin = len(core) - len(text.lstrip(WIDE_MARKS).encode(errors="surrogateescape"))
    return begin, max(begin, len(text.rstrip(WIDE_MARKS).encode(errors="surrogateescape")))


class Template:
    """The words of some texts without their marks, as hashes, with values replaced by placeholders.

    All words are described at once, by counts of kinds of bytes up to each place.
    """

    def __init__(self, texts: list[bytes]):
        texts = [spaced(text.replace(b"\n", b" " + LINE_END + b" ")) for text in texts]
        padded = b" ".join([b"", *texts, bytes(8)])
        data = np.frombuffer(padded, np.uint8)[:-8]

        def among(members: np.ndarray) -> np.ndarray:
            return np.frombuffer(padded.translate(members.tobytes()), bool)[:-8]

        edge = np.flatnonzero(np.diff(among(SPACES)))
        begin, end = edge[::2] + 1, edge[1::2] + 1
        edges = np.searchsorted(begin, np.cumsum([1, *(len(text) + 1 for text in texts)]))

        def up_to(members: np.ndarray) -> np.ndarray:
            return np.append(np.int32(0), np.cumsum(among(members), dtype=np.int32))

        def last(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The places of these bytes, and which of them are the first in each word and the first after it."""
            count = up_to(members)
            return np.append(np.flatnonzero(among(members)), 0), count[begin], count[end]

        place, first, after = last(~SPACES & ~CLOSERS)
        ends = (after > first) & STOPS[data[place[after - 1]]]
        place, first, after = last(~SPACES & ~table(MARKS))
        start, stop = place[first], np.where(after > first, place[after - 1] + 1, place[first])

        def holds(members: np.ndarray) -> np.ndarray:
            """How many of these bytes each word has."""
            count = up_to(members)
            return count[stop] - count[start]

        def each(chosen: np.ndarray, function) -> np.ndarray:
            """What ``function`` says of the chosen words, asked once for equal ones."""
            words = [padded[a:b] for a, b in zip(start[chosen].tolist(), stop[chosen].tolist(), strict=True)]
            known = {word: function(word) for word in set(words)}
            return np.array([known[word] for word in words])

        wide = np.flatnonzero(holds(WIDE_BYTES)) if any(map(WIDE.search, texts)) else []
        if len(wide):
            cut = each(wide, without_wide_marks)
            start[wide], stop[wide] = start[wide] + cut[:, 0], start[wide] + cut[:, 1]
        wordy = stop > start  # marks that stand alone are left out
        starts = np.append(True, ends[:-1])[: len(ends)]  # a capital at the start of a sentence may be a name or not
        starts[edges[:-1][edges[:-1] < len(starts)]] = True
        self.edges = np.append(0, np.cumsum(wordy))[edges]
        self.closes = np.logical_or.reduceat(ends, np.flatnonzero(wordy)) if wordy.any() else np.empty(0, bool)
        self.closes[self.edges[1:][np.diff(self.edges) > 0] - 1] = True

        start, stop = start[wordy], stop[wordy]
        size, initial = stop - start, data[start]
        self.value = hashed(np.frombuffer(padded.lower(), np.uint8), start, size)
        units, first_forms = unit_hashes()
        unit = np.minimum(np.searchsorted(units, self.value), len(units) - 1)
        is_unit = units[unit] == self.value
        self.form = np.where(is_unit, first_forms[unit], self.value)
        capitals, high = holds(UPPER), holds(HIGH)
        name = UPPER[initial] & (capitals == 1) & (holds(LOWER) > 0)
        other = np.flatnonzero((high > 0) & (capitals == UPPER[initial]) & (UPPER | HIGH)[initial])
        if len(other):
            name[other] = each(other, capitalised)
        number = DIGITS[initial] & (holds(NUMERIC) == size)
        self.named = np.select([number, is_unit, name], [NUMBER, UNIT, NAME], LITERAL).astype(np.int8)
        self.kind = np.where((self.named == NAME) & starts[wordy], LITERAL, self.named)

    def windows(self, width: int) -> np.ndarray:
        """All windows of ``width`` words.

        Those with as many plain words as values at least are hashed by their template, once
        with the capitals at sentence starts as names and once as plain words. The others
        are hashed by their words.
        """
        if len(self.value) < width:
            return np.empty(0, WINDOW)
        starts_name = np.append(0, np.cumsum(self.kind != self.named))
        starts_name = starts_name[width:] > starts_name[:-width]
        named, plain = (2 * (n[width:] - n[:-width]) >= width for n in (np.append(0, np.cumsum(kind == LITERAL)) for kind in (self.named, self.kind)))
        return np.concatenate([self.template(self.named, width, named, BY_NAMES), self.template(self.kind, width, plain & starts_name, BY_WORDS), self.exact(width, ~named)])

    def template(self, kind: np.ndarray, width: int, good: np.ndarray, by: int) -> np.ndarray:
        return self.chosen(grams(np.where(kind == LITERAL, self.value, PLACEHOLDER[kind]), width), width, good, by)

    def exact(self, width: int, good: np.ndarray | bool = True) -> np.ndarray:
        """Windows of ``width`` words hashed by these words."""
        if len(self.value) < width:
            return np.empty(0, WINDOW)
        return self.chosen(grams(self.value, width) + np.uint64(width), width, good, EXACT)

    def sentences(self, width: int) -> np.ndarray:
        """Lines and sentences of ``width`` words, or several in a row, hashed by their words."""
        if len(self.value) < width:
            return np.empty(0, WINDOW)
        return self.exact(width, np.append(True, self.closes[:-1])[: len(self.closes) - width + 1] & self.closes[width - 1 :])

    def chosen(self, hashes: np.ndarray, width: int, good: np.ndarray | bool, by: int) -> np.ndarray:
        place = np.arange(len(hashes))
        text = np.searchsorted(self.edges, place, side="right") - 1
        good = (place + width <= self.edges[text + 1]) & good
        out = np.empty(int(good.sum()), WINDOW)
        out["text"], out["place"], out["hash"], out["by"] = text[good], place[good], mix(hashes[good]), by
        return out

    def short(self, width: int) -> np.ndarray:
        """Each text of fewer than ``width`` words as one window."""
        sizes = np.diff(self.edges)
        parts = [np.empty(0, WINDOW)]
        for size in np.unique(sizes[(sizes > 0) & (sizes < width)]).tolist():
            found = self.exact(size)
            parts.append(found[sizes[found["text"]] == size])
        return np.concatenate(parts)

    def slots(self, window: np.void, width: int) -> tuple[list[int], list[int]]:
        """The values in a window, as they are and with units in one form."""
        if window["by"] == EXACT:
            return [], []
        part = slice(window["place"], window["place"] + width)
        filled = (self.named if window["by"] == BY_NAMES else self.kind)[part] != LITERAL
        return self.value[part][filled].view(np.int64).tolist(), self.form[part][filled].view(np.int64).tolist()


FOUND = "hash long, id long, place int, slots array<long>, forms array<long>"
FOUND_SCHEMA = pa.schema([("hash", pa.int64()), ("id", pa.int64()), ("place", pa.int32()), ("slots", pa.list_(pa.int64())), ("forms", pa.list_(pa.int64()))])


def template_windows(texts: DataFrame, width: int, wanted=None, sizes: list[int] | None = None) -> DataFrame:
    """The windows of ``texts(id, text)``, or those that the filter ``wanted`` lets through.

    Windows of fewer words are whole texts, or with ``sizes`` whole sentences of so many words.
    """

    def windows(batches):
        for batch in portions(batches, most=1 << 21):  # a text takes many times its size here
            data, offsets = utf8(batch["text"])
            ids = batch["id"].to_numpy(zero_copy_only=False)
            template = Template([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            parts = []
            for made in (lambda: template.windows(width), *([lambda: template.short(width)] if sizes is None else [lambda n=n: template.sentences(n) for n in sizes])):
                found = made()
                if wanted is not None:
                    bit = (found["hash"] >> np.uint64(64 - BITS)).astype(np.int64)
                    found = found[(wanted.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
                parts.append(found)
            found = np.concatenate(parts)
            slots = [template.slots(window, width) for window in found]
            columns = [found["hash"].astype(np.int64), ids[found["text"]], found["place"] - template.edges[found["text"]], [a for a, _ in slots], [b for _, b in slots]]
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, FOUND_SCHEMA, strict=True)], schema=FOUND_SCHEMA)

    return texts.mapInArrow(windows, FOUND)


def short_sizes(texts: DataFrame, width: int) -> list[int]:
    """The numbers of words, below ``width``, that any of ``texts`` has."""

    def sizes(batches):
        for batch in portions(batches, most=1 << 21):  # a text takes many times its size here
            data, offsets = utf8(batch["text"])
            found = np.unique(np.diff(Template([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]).edges))
            yield pa.RecordBatch.from_arrays([pa.array(found[(found > 0) & (found < width)], pa.int32())], ["size"])

    return sorted(row["size"] for row in texts.mapInArrow(sizes, "size int").distinct().collect())


def window_filter(windows: DataFrame) -> np.ndarray:
    """One bit for each possible start of a hash, set if any window has it; its size is fixed."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    parts = windows.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits"))
    wanted = np.zeros(2**BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        wanted[row.part * 4096 : row.part * 4096 + 4096] = np.frombuffer(row.bits, np.uint8)
    return wanted


def consistent(pairs: Column) -> Column:
    """Whether each value of the item has a single one in the text, whatever the forms of its units."""
    changes = F.array_distinct(F.transform(pairs, lambda x: F.struct(x["item"], x["ours"])))
    return F.size(F.array_distinct(changes.getField("item"))) == F.size(changes)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(doc, item, n_windows, same_values)``: which texts hold which benchmark items.

    A text holds an item if they share a window of ``width`` words, or one with the same
    template where each value of the item has one new value in all windows at that offset.
    ``n_windows`` counts these windows and ``same_values`` tells whether all values are the
    item's own. Where items share a window, or its template, it counts for the first of
    them. Items with fewer words are found word for word, as whole lines or sentences. In
    scripts written without spaces, each character counts as a word. Rows without an id or a text
    are left out, repeated rows count once, and other columns are not used.
    """

    def texts(table: DataFrame, ident: str, text: str) -> DataFrame:
        return table.select(F.col(f"`{ident}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where("id is not null and text is not null")

    questions = texts(benchmark, item_column, item_text_column)
    items = template_windows(questions, width)
    wanted = docs.sparkSession.sparkContext.broadcast(window_filter(items))
    ours = template_windows(texts(docs, id_column, text_column), width, wanted, short_sizes(questions, width)).drop("slots")
    # a phrase that many items open with must not pair each text with all of them
    same_words, any_values = F.xxhash64("forms"), F.lit(0)
    first = F.min(F.struct("id", "place", "slots", "forms")).alias("first")
    equal_slots = F.transform("slots", lambda x: F.array_position("slots", x))
    theirs = items.groupBy("hash", same_words.alias("by")).agg(first).unionByName(items.groupBy("hash", equal_slots).agg(first).select("hash", any_values.alias("by"), "first"))
    theirs = theirs.select("hash", "by", F.col("first.id").alias("item"), F.col("first.place").alias("item_place"), F.col("first.slots").alias("item_slots"), F.col("first.forms").alias("item_forms"))
    ours = ours.withColumn("by", F.explode(F.array(same_words, any_values)))
    pairs = F.array_distinct(F.arrays_zip(F.col("item_slots").alias("item"), F.col("item_forms").alias("theirs"), F.col("forms").alias("ours")))
    same = F.forall("pairs", lambda x: x["theirs"] == x["ours"])
    met = ours.join(theirs, ["hash", "by"]).select("id", "item", "item_place", (F.col("place") - F.col("item_place")).alias("shift"), pairs.alias("pairs"))
    # as many windows and pairs as the item has
    aligned = met.groupBy("id", "item", "shift").agg(F.collect_set("item_place").alias("places"), F.collect_set(F.when(same, F.col("item_place"))).alias("verbatim"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    counted = F.size(F.when(consistent(F.col("pairs")), F.col("places")).otherwise(F.col("verbatim"))).cast("long")
    held = aligned.select("id", "item", counted.alias("n_windows"), same.alias("same")).where("n_windows > 0")
    return held.groupBy(F.col("id").alias("doc"), "item").agg(F.sum("n_windows").alias("n_windows"), F.bool_and("same").alias("same_values"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; rows without an id stay."""
    held = find_benchmark_items(docs, benchmark, width, id_column, text_column).select(F.col("doc").alias("__held")).distinct()
    return docs.join(held, docs[id_column].cast("long") == held["__held"], "left_anti")
