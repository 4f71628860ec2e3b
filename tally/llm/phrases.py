"""Phrases whose words stand together more often than apart.

The miner joins sorted relations, one phrase length after another. The relation of length k
holds every occurrence of a frequent phrase of k words, sorted by piece and position. Merged
with itself at the next position it gives the occurrences of k + 1 words: two phrases overlap
in all but one word each. Groups of equal occurrences are counted over the whole corpus, and
only occurrences of frequent groups (a semi-join) go on to the next length.

A row of the saved relation is a block: the occurrences of some megabytes of text of one
language, so that the merge needs no shuffle. To count groups, a block sends its distinct
phrases with their local counts, packed, to the slots that their hashes name. A slot adds them
up and answers each block with the numbers it has given to the frequent ones. Phrases are
compared by their words, then by the numbers of their parts, never by hashes, so all counts
are exact. A block writes to a slot only if it has phrases for it; there are never more
messages than phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm import words as W
from tally.llm.frames import text_bytes
from tally.sources.storage import fresh_dir, materialize

LONGEST = 4
LEAST = 30
BLOCK_BYTES = 16_000_000

WORD, BLANK, BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Rows with places are blocks, those with a slot are a block's message to it.
RELATION = "block long, places binary, codes binary, slot int, lang string, words binary, heads binary, tails binary, counts binary, n long"
# Rows with a block are a slot's answer to it, those with a number are frequent phrases.
COUNTED = "block long, slot int, numbers binary, number long, lang string, word string, head long, tail long, n long"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first."""
    return zstandard.compress(np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _rows(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]))


def _block(number: int, places: np.ndarray, codes: np.ndarray, slots: np.ndarray, lang: str | None, **phrases) -> pa.Table:
    """The row of a block and its messages; ``slots`` and ``phrases`` describe the phrase of each code.

    Codes are renumbered so that those of one slot follow each other.
    """
    order = np.argsort(slots, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    codes = rank[codes]
    counts = np.bincount(codes)
    rows = [{"block": number, "places": _pack(np.diff(places, prepend=0)), "codes": _pack(codes)}]
    opens = np.flatnonzero(np.diff(slots[order], prepend=-1))
    for a, b in zip(opens, [*opens[1:], len(order)]):
        message = {"block": number, "slot": int(slots[order[a]]), "lang": lang, "counts": _pack(counts[a:b]), "n": int(counts[a:b].sum())}
        for name, values in phrases.items():
            own = values.take(order[a:b]) if name == "words" else values[order[a:b]]
            message[name] = "\n".join(own.to_pylist()).encode() if name == "words" else _pack(np.diff(own, prepend=0))
        rows.append(message)
    return _rows(RELATION, rows)


def split_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Places of the words of all texts, and the words in lower case; words of one piece have adjacent places."""
    each = pa.concat_arrays(texts.cast(pa.large_string()).chunks)
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(each)], each), pa.scalar("\n", pa.large_string()))
    data = np.frombuffer(whole[0].as_buffer(), np.uint8)
    kind = _KIND[data]
    inside = kind == WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    places = np.arange(len(starts)) + np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside]]
    return places, pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def _scanner(size: int, slots: int):
    """A function that cuts a partition's texts (lang, text) into blocks of one language each."""

    def blocks(waiting: list[pa.RecordBatch], number: int) -> Iterator[tuple[int, pa.Table]]:
        table = pa.Table.from_batches(waiting)
        for lang in pc.unique(table["lang"]):
            places, words = split_words(table.filter(pc.equal(table["lang"], lang))["text"])
            if len(words):
                coded = words.dictionary_encode()
                _, offsets, data = coded.dictionary.buffers()
                first = np.frombuffer(offsets, np.int64)[: len(coded.dictionary)]
                keys = W.run_keys(np.frombuffer(data, np.uint8)[: np.frombuffer(offsets, np.int64)[len(first)]], first)
                to = W.slots(keys, slots).astype(np.int64)
                yield number, _block(number, places, coded.indices.to_numpy(), to, lang.as_py(), words=coded.dictionary)
                number += 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting, held = [], 0
        for part in (p for batch in batches for p in W.parts(batch, "text", size, _PIECE_END)):
            waiting.append(part)
            held += part["text"].nbytes
            if held >= size:
                for last, rows in blocks(waiting, number):
                    yield from rows.to_batches()
                    number = last + 1
                waiting, held = [], 0
        for _, rows in blocks(waiting, number) if waiting else []:
            yield from rows.to_batches()

    return scan


def _groups(messages: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """The group of each phrase of a slot's messages, and for each group what it consists of."""
    if messages["heads"].null_count:
        words = pc.split_pattern(messages["words"].cast(pa.large_string()), "\n").combine_chunks()
        langs = messages["lang"].dictionary_encode().combine_chunks()
        coded = words.flatten().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), pc.list_value_length(words).to_numpy())
        pairs = coded.indices.to_numpy() * np.int64(len(langs.dictionary)) + lang
        distinct, group = np.unique(pairs, return_inverse=True)
        return group, {"lang": langs.dictionary.take(pa.array(distinct % len(langs.dictionary))), "word": coded.dictionary.take(pa.array(distinct // len(langs.dictionary)))}
    heads, tails = (np.concatenate([np.cumsum(_unpack(m)) for m in messages[side].to_pylist()]) for side in ("heads", "tails"))
    order = np.lexsort((tails, heads))
    new = (np.diff(heads[order], prepend=-1) != 0) | (np.diff(tails[order], prepend=-1) != 0)
    group = np.empty_like(order)
    group[order] = np.cumsum(new) - 1
    return group, {"head": heads[order][new], "tail": tails[order][new]}


def _counter(least: int):
    """A function that adds up the messages to a slot; frequent phrases get numbers from 1 in its range."""

    def count(messages: pa.Table) -> pa.Table:
        slot = messages["slot"][0].as_py()
        counts = [_unpack(c) for c in messages["counts"].to_pylist()]
        group, parts = _groups(messages)
        order = np.argsort(group, kind="stable")
        total = np.add.reduceat(np.concatenate(counts)[order], np.flatnonzero(np.diff(group[order], prepend=-1)))
        frequent = total >= least
        number = np.where(frequent, np.cumsum(frequent) + (slot << 32), 0)
        answers = np.split(number[group], np.cumsum([len(c) for c in counts])[:-1])
        blocks = messages["block"].to_pylist()
        answered = _rows(COUNTED, [{"block": b, "slot": slot, "numbers": _pack(a)} for b, a in zip(blocks, answers)])
        found = {"number": pa.array(number[frequent]), "n": pa.array(total[frequent])}
        for name, values in parts.items():
            found[name] = pa.array(values).filter(pa.array(frequent)).cast(answered.schema.field(name).type)
        columns = [found.get(f.name, pa.nulls(int(frequent.sum()), f.type)) for f in answered.schema]
        return pa.concat_tables([answered, pa.table(columns, schema=answered.schema)])

    return count


def _extender(slots: int):
    """A function that finds the occurrences of one word more from those of a block's frequent phrases."""

    def extend(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        if not blocks.num_rows or not answers.num_rows:
            return _rows(RELATION, [])
        numbers = np.concatenate([_unpack(a["numbers"]) for a in sorted(answers.to_pylist(), key=lambda a: a["slot"])])
        known = np.unique(numbers[numbers > 0])
        own = np.where(numbers > 0, np.searchsorted(known, numbers), -1)[_unpack(blocks["codes"][0].as_py())]
        places = np.cumsum(_unpack(blocks["places"][0].as_py()))
        places, own = places[own >= 0], own[own >= 0]
        adjacent = np.flatnonzero(places[1:] == places[:-1] + 1)
        if not len(adjacent):
            return _rows(RELATION, [])
        pairs, codes = np.unique(own[adjacent] * len(known) + own[adjacent + 1], return_inverse=True)
        heads, tails = known[pairs // len(known)], known[pairs % len(known)]
        keys = W.mixed(W.mixed(heads.astype(np.uint64)) + tails.astype(np.uint64))
        return _block(blocks["block"][0].as_py(), places[adjacent], codes, W.slots(keys, slots).astype(np.int64), None, heads=heads, tails=tails)

    return extend


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals of each language, and for each length from 1 the phrases found ``least`` times or more.

    A phrase has a ``number``, the numbers ``head`` and ``tail`` of what is left without its last and
    first word, its count ``n``, and the counts of all its beginnings (``heads``) and endings
    (``tails``) from one word on.
    """
    folder = fresh_dir(docs.sparkSession, "phrases")
    slots = max(1, ceil(text_bytes(docs, text) / BLOCK_BYTES))
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    relation = materialize(texts.mapInArrow(_scanner(BLOCK_BYTES, slots), RELATION), f"{folder}/occurrences-1")
    totals = relation.filter("slot is not null").groupBy("lang").agg(F.sum("n").alias("total"))
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        messages = relation.filter("slot is not null")
        counted = materialize(messages.groupBy("slot").applyInArrow(_counter(least), COUNTED), f"{folder}/counts-{length}")
        frequent = counted.filter("number is not null")
        if length == 1:
            one = F.array("n")
            found.append(frequent.select("number", "lang", "word", F.col("word").alias("phrase"), "n", one.alias("heads"), one.alias("tails")))
        else:
            head = found[-1].select(F.col("number").alias("head"), "lang", F.col("phrase").alias("start"), "heads")
            tail = found[-1].select(F.col("number").alias("tail"), "word", "tails")
            named = frequent.select("number", "head", "tail", "n").join(head, "head").join(tail, "tail")
            phrase = F.concat_ws(" ", "start", "word").alias("phrase")
            grown = [F.concat(c, F.array("n")).alias(c) for c in ("heads", "tails")]
            found.append(materialize(named.select("number", "head", "tail", "lang", "word", phrase, "n", *grown), f"{folder}/phrases-{length}"))
        if length < longest:
            blocks = relation.filter("places is not null").select(F.col("block").alias("of"), "block", "places", "codes")
            answers = counted.filter("block is not null").select("block", "slot", "numbers")
            longer = blocks.groupBy("of").cogroup(answers.groupBy("block")).applyInArrow(_extender(slots), RELATION)
            relation = materialize(longer, f"{folder}/occurrences-{length + 1}")
    return totals, found


def weakest_cut(length: int) -> Column:
    """The cut of a phrase with the lowest score: ``(score, k, l, r)``, ties to the smallest k.

    The score is ``floor(2,000,000 * n / (l + r))``, computed in decimals of 38 digits.
    """
    cuts = []
    for k in range(1, length):
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        score = F.expr(f"(cast(n as decimal(20, 0)) * 2000000) div (cast(heads[{k - 1}] as decimal(20, 0)) + tails[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, top: int = 2000, covered: int = 80
) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words are
    separated by blanks and tabs. A phrase occurs within a piece, overlaps included, and counts from
    ``least`` occurrences ``a`` on. Its score compares ``a`` with the counts ``l`` and ``r`` of the two
    parts of its weakest cut. A phrase that stands inside a longer one which is ``covered`` percent as
    frequent or more is left out. Returns ``lang, rank, phrase, a, l, r, n, score`` with the
    language's number of words ``n``; equal scores go to the more frequent phrase, then to the
    smaller in byte order.

    A null text has no words, a null language is ``und``; repeated rows count each time. No phrases
    give an empty table. Long texts are handled in parts; only a single piece has to fit in memory.
    """
    totals, found = frequent_phrases(docs, text, lang, least, longest)
    scored = []
    for length, phrases in enumerate(found[1:], 2):
        own = phrases
        if length < longest:
            # A longer phrase is never more frequent than one in it, so looking one word further is enough.
            longer = found[length].select(F.explode(F.array("head", "tail")).alias("number"), F.col("n").alias("longer"))
            most = longer.groupBy("number").agg(F.max("longer").alias("longer"))
            share = F.lit(100).cast("decimal(20, 0)") * F.coalesce("longer", F.lit(0))
            own = phrases.join(most, "number", "left").filter(share < F.lit(covered).cast("decimal(20, 0)") * F.col("n"))
        scored.append(own.select("lang", "phrase", F.col("n").alias("a"), weakest_cut(length).alias("cut")))
    union = scored[0]
    for more in scored[1:]:
        union = union.unionAll(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = union.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best))
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"]
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(*columns)
