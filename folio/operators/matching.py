"""Matching a term dictionary against page text by substring containment.

Two physical forms give the same hits:

* ``join``: a broadcast nested-loop join on ``contains``; pure JVM, cost pages x needles, right
  for a handful of needles.
* ``automaton``: one Aho-Corasick pass per page (Aho and Corasick, CACM 1975) in an Arrow
  function, cost proportional to the text whatever the number of needles. The dictionary is
  broadcast only after its size has been measured; a dictionary above the limit is cut into
  hash shards of bounded size, each scanned in its own pass, so every needle is still matched.

The dictionary maps each needle (a term's search form) to the spellings that produce it, and both
forms emit ``(term, path, page_no)`` directly, so hits never need a join back to the dictionary.
Matching is map-side: pages are never shuffled, only narrow hit rows are.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import normalize_search_text
from folio.session import checkpoint_dir, ship_package

HITS_SCHEMA = "term string, path string, page_no int"

# Largest dictionary, in bytes of needle and term text, broadcast as one automaton. Each Python worker
# holds the automaton, which takes about 12 times as much: 200 MB here.
MAX_DICTIONARY_BYTES = 16 * 1024 * 1024
# Up to this many needles the pure-JVM join form is used.
JOIN_MAX_NEEDLES = 16

_AUTOMATA: dict = {}


def _automaton(dictionary_bc):
    """Build the automaton once per Python worker and broadcast; each needle's value is its spellings."""
    key, entries = dictionary_bc.value
    automaton = _AUTOMATA.get(key)
    if automaton is None:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for needle, terms in entries:
            automaton.add_word(needle, terms)
        automaton.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = automaton
    return automaton


def _automaton_scan(dictionary_bc):
    """Arrow function: (path, page_no, stext) batches to (term, path, page_no) hit batches."""

    def scan(batches):
        import pyarrow as pa

        automaton = _automaton(dictionary_bc)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            rows: list[int] = []
            found: list[str] = []
            for i, text in enumerate(texts):
                if not text:
                    continue
                seen = set()
                for _, terms in automaton.iter(text):
                    seen.update(terms)
                for term in seen:
                    rows.append(i)
                    found.append(term)
            take = pa.array(rows, type=pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, type=pa.string()), batch.column(0).take(take), batch.column(1).take(take)],
                names=["term", "path", "page_no"],
            )

    return scan


def search_pages(pages: DataFrame, mode: str) -> DataFrame:
    """``(path, page_no, stext)``: the search form of every page with text; null text is dropped."""
    return pages.where(F.col("text").isNotNull()).select(
        "path", F.col("page_no").cast("int").alias("page_no"), normalize_search_text("text", mode).alias("stext")
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    Large inputs arrive in many splits and are left alone; a small file stored as one row group
    would otherwise be scanned by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _join_hits(spages: DataFrame, dictionary: DataFrame) -> DataFrame:
    # Only reached after the dictionary was fetched within the byte limit (and, for the automatic
    # choice, found to hold at most JOIN_MAX_NEEDLES needles), so the broadcast side is bounded.
    return spages.join(F.broadcast(dictionary), F.col("stext").contains(F.col("needle"))).select(
        "term", "path", "page_no"
    )


def _grouped(dictionary: DataFrame) -> DataFrame:
    return dictionary.groupBy("needle").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def _entry_bytes(needle: str, terms) -> int:
    return len(needle.encode("utf-8")) + sum(len(t.encode("utf-8")) for t in terms)


def _entries(dictionary: DataFrame) -> list[tuple[str, tuple[str, ...]]]:
    """``(needle, spellings)`` pairs of a dictionary shard whose size was measured first."""
    return sorted((r["needle"], tuple(r["terms"])) for r in _grouped(dictionary).collect())


def _entries_within(dictionary: DataFrame, max_bytes: int) -> list[tuple[str, tuple[str, ...]]] | None:
    """``(needle, spellings)`` pairs when the whole dictionary fits in ``max_bytes``, else None.

    Rows are read one partition at a time and counted as they arrive; reading stops as soon as
    the running size passes the limit, so the driver never holds more than the limit plus one
    partition. A dictionary that fits is measured and fetched by the same job.
    """
    entries, size = [], 0
    for r in _grouped(dictionary).toLocalIterator():
        size += _entry_bytes(r["needle"], r["terms"])
        if size > max_bytes:
            return None
        entries.append((r["needle"], tuple(r["terms"])))
    return sorted(entries)


def dictionary_parts(dictionary: DataFrame, max_bytes: int = MAX_DICTIONARY_BYTES) -> Iterator[list[tuple[str, tuple[str, ...]]]]:
    """``(needle, spellings)`` pairs of a dictionary (``needle, term``) in lists that are small enough to broadcast."""
    part, size = [], 0
    for r in _grouped(dictionary).toLocalIterator():
        part.append((r["needle"], tuple(r["terms"])))
        size += _entry_bytes(r["needle"], r["terms"])
        if size >= max_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def _automaton_hits(spages: DataFrame, entries: list) -> tuple[DataFrame, object]:
    spark = spages.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((uuid.uuid4().hex, entries))
    return spages.mapInArrow(_automaton_scan(bc), HITS_SCHEMA), bc


def term_hits(
    pages: DataFrame,
    dictionary: DataFrame,
    mode: str,
    method: str = "auto",
    max_dictionary_bytes: int = MAX_DICTIONARY_BYTES,
) -> DataFrame:
    """``(term, path, page_no)`` for every page whose search text contains a term's needle.

    ``dictionary`` has ``needle`` (already in search form) and ``term`` (the spelling to credit);
    empty needles never match. Rows may repeat when a page is stored twice; callers deduplicate
    the narrow hit rows.
    """
    dictionary = dictionary.select("needle", "term").where(F.col("needle") != "").distinct()
    spages = search_pages(pages, mode)
    if method not in ("auto", "join", "automaton"):
        raise ValueError(f"unknown matching method {method!r}")
    entries = _entries_within(dictionary, max_dictionary_bytes)
    if entries is not None and not entries:
        # Made from the pages, so that a stream of pages gives a stream.
        return spages.where("false").select(F.lit("").alias("term"), "path", "page_no")
    if method == "auto":
        method = "join" if entries is not None and len(entries) <= JOIN_MAX_NEEDLES else "automaton"
    if method == "join" and entries is not None:  # a dictionary too large to broadcast is scanned in shards
        return _join_hits(spages, dictionary)
    streaming = spages.isStreaming
    if not streaming:
        spages = spread(spages)
    if entries is not None:
        return _automaton_hits(spages, entries)[0]
    # Dictionary too large for one broadcast: scan once per bounded shard (all spellings of a
    # needle stay in one shard) and union the hits. A batch scan checkpoints each pass before the
    # next shard is loaded; a stream scans every shard in the same micro-batch.
    n_bytes = dictionary.agg(F.sum(F.octet_length("needle") + F.octet_length("term")).alias("b")).first()["b"]
    shards = max(2, math.ceil(int(n_bytes or 0) / max_dictionary_bytes))
    if not streaming:
        checkpoint_dir(spages.sparkSession)
    parts = []
    for shard in range(shards):
        entries = _entries(dictionary.where(F.pmod(F.xxhash64("needle"), F.lit(shards)) == shard))
        if not entries:
            continue
        hits, bc = _automaton_hits(spages, entries)
        if streaming:
            parts.append(hits)
        else:
            parts.append(hits.checkpoint(eager=True))
            bc.destroy()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
