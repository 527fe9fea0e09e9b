"""Documents that hold benchmark questions, also with other numbers, names or units put in.

Texts become templates: a number, a name inside a sentence and a unit of measure after a number
are one placeholder each, however many words they have. Windows of eight template tokens are
hash-joined with those of the benchmark. Windows that line up, give or take a few words, are one
match, and the values that fill its placeholders must agree: what stood for one value of the
question has to stand for it everywhere in the document.

Whether a word is a name depends on the text around it, and some questions are little more than
numbers. So windows of plain words are joined too, and find every complete copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.tables import bit_filter, passes, saved, slices, table
from turnstile.llm.words import PUNCTUATION, hash_at, hash_shingles, mix, text_bytes, word_starts

WINDOW = 8
#: Capitalised words in a row that can be one name; more of them are a headline.
LONGEST_NAME = 4
#: Units that turn into a placeholder when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l ms s sec min h hr kb mb gb tb hz khz mhz ghz w kw v kv a j kj cal kcal pa kpa "
    "seconds minutes hours days weeks months years meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces "
    "litres liters gallons degrees percent dollars euros cents usd eur gbp"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA11CE5, 0xB0B5, 0xC0FFEE))


def _hashes(words: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(words))
    return np.sort(hash_at(data, word_starts(data, bounds, PUNCTUATION), bare=True))


_UNIT_HASHES = _hashes(UNITS)


def _names(plain: np.ndarray, row: np.ndarray, upper: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Capitalised words inside a sentence, and those that open one if the text has them inside one too and never in lower case."""
    name = upper & ~opens
    own = plain ^ mix(row.astype(np.uint64) + np.uint64(1))
    first = np.flatnonzero(upper & opens)
    first = first[np.isin(own[first], own[name])]
    if len(first):
        name[first] = ~np.isin(own[first], own[~upper])
    return name


def templates(texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Plain tokens and where each text's begin; the same of the template, with the tokens' values and which are placeholders."""
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds, PUNCTUATION)
    first = np.searchsorted(starts, bounds)
    plain = hash_at(data, starts, bare=True)
    if not len(starts):
        return (plain, first), (plain, first, plain, np.zeros(0, bool))
    begins = np.zeros(len(starts), bool)
    begins[first[:-1][first[:-1] < len(starts)]] = True
    number = np.logical_or.reduceat((data >= 48) & (data <= 57), starts)
    one, two = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    upper = ((one >= 65) & (one <= 90) | (one == 0xC3) & (two >= 0x80) & (two <= 0x9E)) & ~number
    # A sentence starts after a line feed, or after a stop or quote that a space may follow.
    ends = np.isin(data, np.frombuffer(b'.!?:"\n', np.uint8))
    name = _names(plain, np.repeat(np.arange(len(first) - 1), np.diff(first)), upper, begins | ends[np.maximum(starts - 1, 0)] | ends[np.maximum(starts - 2, 0)])
    follows = lambda kind: np.concatenate([[False], kind[:-1]]) & ~begins
    spot = np.minimum(np.searchsorted(_UNIT_HASHES, plain), len(_UNIT_HASHES) - 1)
    unit = follows(number) & (_UNIT_HASHES[spot] == plain) & ~number
    # Parts of one number or name have a single character between them.
    between, near = data[np.maximum(starts - 1, 0)], ~PUNCTUATION[data[np.maximum(starts - 2, 0)]]
    named = name & follows(name) & near & np.isin(between, np.frombuffer(b" -", np.uint8))
    run = np.cumsum(~named) - 1
    headline = (np.bincount(run) > LONGEST_NAME)[run]
    name &= ~headline
    unit &= ~name
    joined = named & ~headline | number & follows(number) & near & np.isin(between, np.frombuffer(b".,/:", np.uint8))
    kept = np.flatnonzero(~joined)
    place = np.arange(len(starts)) - np.repeat(kept, np.diff(np.append(kept, len(starts))))
    values = np.add.reduceat(plain * (2 * place + 1).astype(np.uint64), kept)
    template = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], plain)[kept]
    return (plain, first), (template, np.searchsorted(kept, first), values, (number | unit | name)[kept])


def _windows(key: str, text: str, window: int, wanted: list[tuple[bool, int]] | None = None, bits: np.ndarray | None = None) -> Callable:
    """Rows of window hash, position in the text, and the values that fill the window's placeholders.

    ``wanted`` lists the windows to make, as (plain words, size); without it each text has windows
    of ``window`` tokens, or one of its own length if it is shorter.
    """

    def made(column: pa.Array, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        words, (template, begin, values, slot) = templates(column)
        filled = np.concatenate([[0], np.cumsum(slot)])
        telling = np.zeros(len(column), np.int64)
        for plain, size in wanted or [(plain, size) for plain in (False, True) for size in range(1, window + 1)]:
            tokens, first = words if plain else (template, begin)
            lengths = np.diff(first)
            fits = lengths >= size if wanted else np.minimum(lengths, window) == size
            if not fits.any():
                continue
            hashes, bounds = hash_shingles(tokens, first, size)
            hashes ^= mix(np.array([2 * size + plain], np.uint64))
            hits = np.arange(len(hashes)) if bits is None else np.flatnonzero(passes(bits, hashes))
            row = np.searchsorted(bounds, hits, side="right") - 1
            told = fits[row]
            if not plain:
                # A template of few words says nothing.
                begins = first[row] + hits - bounds[row]
                told &= size - filled[np.minimum(begins + size, len(slot))] + filled[begins] >= window // 2
            row, hits = row[told], hits[told]
            at = hits - bounds[row]
            if plain:
                found, windows = pa.array([[]] * len(row), pa.list_(pa.int64())), lengths - size + 1
            else:
                found = pa.array([values[b : b + size][slot[b : b + size]].view(np.int64) for b in (first[row] + at).tolist()], pa.list_(pa.int64()))
                windows = np.bincount(row, minlength=len(column))
                telling += windows
            columns = [ids.take(pa.array(row)), pa.array(hashes[hits].view(np.int64)), pa.array(at), found]
            if wanted is None:
                columns += [pa.array(windows[row]), pa.array(np.full(len(row), plain)), pa.array(np.full(len(row), size)), pa.array(telling[row] > 0)]
            yield pa.RecordBatch.from_arrays(columns, [key, "window", f"{text}_at", f"{text}_values", "windows", "plain", "size", "complete"][: len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield from made(batch.column(text), batch.column(key))

    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, coverage, reworded`` for every document that holds a benchmark item.

    ``coverage`` is the share of the item's windows found at one place of the document, and
    ``reworded`` tells that placeholders hold other values than in the item. Matches below
    ``coverage`` or with contradicting values are left out, but a complete copy always counts. An
    item shorter than a window is one window. Null or empty texts match nothing. Rows that repeat
    an id count as one. Other columns are ignored.
    """
    kind = lambda df, key, text, more="": T.StructType([T.StructField(key, df.schema[key].dataType), *T._parse_datatype_string(f"window long, {text}_at long, {text}_values array<long>{more}").fields])
    items = benchmark.select("item_id", F.col("text").alias("item"))
    items = saved(items.mapInArrow(_windows("item_id", "item", window), kind(items, "item_id", "item", ", windows long, plain boolean, size long, complete boolean")), "benchmark_windows")
    wanted = [(r["plain"], r["size"]) for r in items.select("plain", "size").distinct().collect()]
    texts = documents.select("doc_id", "text")
    if not wanted:
        texts, wanted = texts.where("false"), [(True, window)]
    found = texts.mapInArrow(_windows("doc_id", "text", window, wanted, bit_filter(items, F.col("window"))), kind(texts, "doc_id", "text"))
    shift = F.col("text_at") - F.col("item_at")
    spot = lambda n, at: F.struct(F.lit(n).alias("n"), at.cast("long").alias("at"))
    # Words put in or left out move the windows after them, so windows also add up over neighbouring shifts.
    near = F.array(spot(0, shift), spot(1, F.floor(shift / window)), spot(2, F.floor((shift + window // 2) / window)))
    hits = found.join(items, "window").withColumn("shift", F.explode(F.when(F.col("plain"), F.array(spot(0, shift))).otherwise(near)))
    place = ["doc_id", "item_id", "plain", "shift"]
    slots = F.explode_outer(F.arrays_zip("item_values", "text_values"))
    agreed = (
        hits.select(*place, "item_at", "windows", "complete", slots.alias("slot"))
        .groupBy(*place, F.col("slot.item_values").alias("value"))
        .agg(F.min("slot.text_values").alias("least"), F.max("slot.text_values").alias("most"), F.collect_set("item_at").alias("at"), F.max("windows").alias("windows"), F.max("complete").alias("complete"))
        .groupBy(*place)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("matched"),
            F.max("windows").alias("windows"),
            F.max("complete").alias("complete"),
            F.coalesce(F.bool_and(F.col("least") == F.col("most")), F.lit(True)).alias("consistent"),
            F.coalesce(F.bool_or(F.col("least") != F.col("value")), F.lit(False)).alias("reworded"),
        )
    )
    # Plain words can't contradict each other, so they count alone only where the whole item is there or has no template.
    least = F.when(F.col("plain") & F.col("complete"), 1.0).otherwise(coverage)
    return (
        agreed.withColumn("coverage", F.col("matched") / F.col("windows"))
        .where((F.col("coverage") >= least) & F.col("consistent"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max_by("reworded", F.struct("coverage", ~F.col("reworded"))).alias("reworded"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
