"""Audit of how word use differs between the sources of a language.

Every source's term frequencies are smoothed into integer probabilities, so a term's probability depends on its source
and its count alone. The distance of two sources is therefore priced from a joint table: how many terms have count
``a`` in the one and count ``b`` in the other. Those tables are the blocks of X'X, where X has a row per term and an
indicator column per source and count level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import byte_set, cut_words, repeat_ranges, text_slices

#: Every ASCII character but letters.
NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 30
#: Added to every count, and the sum that probabilities are shares of.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Overused terms reported per source.
TOP_TERMS = 50
#: Terms and sources that one task multiplies, and terms in one product; counts in it are exact in single precision.
TERMS, SOURCES, ROWS = 8192, 32, 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``count``) and documents (``docs``) of every term by ``lang`` and ``source``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            words = cut_words(data, offsets, NOT_LETTERS, fold_case=True)
            if not len(words.hashes):
                continue
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, first, term = np.unique(words.hashes, return_index=True, return_inverse=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            in_text, times = np.unique(text * len(first) + term, return_counts=True)
            keys, place = np.unique(group[in_text // len(first)] * len(first) + in_text % len(first), return_inverse=True)
            of_group, term = keys // len(first), keys % len(first)
            starts, lengths = words.starts[first[term]], (words.ends - words.starts)[first[term]]
            letters = _LOWER[data[repeat_ranges(starts, lengths)]]
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.record_batch({
                "lang": lang.dictionary.take(pa.array(of_group // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(of_group % len(source.dictionary))),
                "term": pa.StringArray.from_buffers(len(keys), pa.py_buffer(bounds), pa.py_buffer(letters)),
                "count": np.bincount(place, times).astype(np.int64), "docs": np.bincount(place)})

    return (docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def probability(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of ``count`` in ``total`` over so many terms, in billionths rounded down, plus one; exact."""
    wide = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(20,0)") for c in (count, total, terms)]
    share = F.call_function("div", (wide[0] + SMOOTHING) * SCALE, F.nullif(wide[1] + SMOOTHING * wide[2], F.lit(0)))
    return F.lit(1).cast("long") + F.coalesce(share, F.lit(0))


def indicator_product(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joint table of the levels of two blocks of sources over the same terms.

    ``left`` and ``right`` hold a term's level per source. Returns the product of their indicator matrices, and for the
    columns of either: the place in ``level`` of an entry that has it, and where each source's columns begin.
    """
    sides = []
    for levels in (left, right):
        marked = levels + np.arange(levels.shape[1]) * (levels.max() + 1)
        columns, first, place = np.unique(marked.T, return_index=True, return_inverse=True)
        indicators = np.zeros((levels.shape[0], len(columns)), np.float32)
        indicators[np.arange(levels.shape[0]), place.reshape(levels.shape[1], -1)] = 1
        sides.append((indicators, first, np.searchsorted(columns, np.arange(levels.shape[1]) * (levels.max() + 1))))
    return sides[0][0].T @ sides[1][0], sides[0][1], sides[1][1], sides[0][2], sides[1][2]


def _distances(table: pa.Table) -> pa.Table:
    """Distances of the sources of two blocks over one block of terms."""
    row, column = table["row"][0].as_py(), table["column"][0].as_py()
    source = table["source"].combine_chunks().dictionary_encode()
    tile, code = table["tile"].to_numpy(), source.indices.to_numpy()
    count, price, total = (table[name].to_numpy() for name in ("count", "price", "total"))
    none = table["term"].is_null().to_numpy()  # a row per source: the price of terms that it lacks
    terms = table["term"].combine_chunks().drop_null().dictionary_encode().indices.to_numpy()
    _, first, term = np.unique(terms, return_index=True, return_inverse=True)
    place = np.empty(len(first), np.int64)
    place[np.argsort(total[~none][first], kind="stable")] = np.arange(len(first))  # terms of like counts share levels
    counts = np.zeros((len(first), len(source.dictionary)), np.int64)
    prices = np.zeros(counts.shape, np.int64)
    prices[:, code[none]] = price[none]
    counts[place[term], code[~none]], prices[place[term], code[~none]] = count[~none], price[~none]
    rows, columns = (code[none & (tile == t)] for t in (row, column))
    sums = np.zeros((len(rows), len(columns)), np.int64)
    for at in range(0, len(first), ROWS):
        levels = np.unique(counts[at:at + ROWS], return_inverse=True)[1].reshape(-1, counts.shape[1])
        own = prices[at:at + ROWS]
        joint, left, right, left_starts, right_starts = indicator_product(levels[:, rows], levels[:, columns])
        cost = np.abs(own[:, rows].T.ravel()[left][:, None] - own[:, columns].T.ravel()[right]) * joint.astype(np.int64)
        sums += np.add.reduceat(np.add.reduceat(cost, left_starts, 0), right_starts, 1)
    a, b, value = np.repeat(rows, len(columns)), np.tile(columns, len(rows)), sums.ravel()
    if row != column:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    other = a != b
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * int(other.sum()), pa.string()),
                     "source": source.dictionary.take(pa.array(a[other])), "item": source.dictionary.take(pa.array(b[other])),
                     "value": value[other]})


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart in their use of terms, and which terms each overuses.

    Terms are runs of letters (any non-ASCII character counts as one) without case; those in at least
    ``least_documents`` documents of the language count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: for the part ``pair`` every other source with the summed difference of all terms' probabilities, the
    farthest first; for ``term`` the ``top_terms`` terms that the source uses more than its language does, by how much.

    Null texts, languages and sources are read as empty. A language without common terms has distances of 0. Other
    columns of ``docs`` are not used. An empty table gives an empty result.
    """
    rows = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in
                         (("lang", lang_column), ("source", source_column), ("text", text_column))))
    uses = Window.partitionBy("lang", "term")
    kept = staged(_term_counts(rows).withColumns({
        "in_docs": F.sum("docs").over(uses), "total": F.sum("count").over(uses),
        "first": F.row_number().over(uses.orderBy("source")) == 1}).where(F.col("in_docs") >= least_documents)
        .select("lang", "source", "term", "count", "total", "first"), "term-counts")
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.sum(F.col("first").cast("long")).alias("terms"))
    of_lang = Window.partitionBy("lang")
    groups = staged(rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").withColumns({
        "all_words": F.sum("words").over(of_lang), "terms": F.coalesce(F.sum("terms").over(of_lang), F.lit(0)),
        "tiles": F.ceil(F.count("*").over(of_lang) / SOURCES).cast("int"),
        "tile": F.floor((F.row_number().over(of_lang.orderBy("source")) - 1) / SOURCES).cast("int")}), "sources")
    priced = kept.join(groups, ["lang", "source"]).withColumn("price", probability("count", "words", "terms"))

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")
    entries = priced.select("lang", "source", "tile", "tiles", "term", "count", "price", "total",
                            F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    lacking = groups.select("lang", "source", "tile", "tiles", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"),
                            probability(F.lit(0), "words", "terms").alias("price"), F.lit(0).cast("long").alias("total"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = entries.unionByName(lacking).withColumn("other", others).withColumns(
        {"row": F.least("tile", "other"), "column": F.greatest("tile", "other")}).drop("other", "tiles")
    pairs = (tiled.groupBy("lang", "block", "row", "column").applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    over = F.col("price") - probability("total", "all_words", "terms")
    terms = priced.select("lang", "source", F.col("term").alias("item"), over.alias("value"), F.lit("term").alias("part")).where("value > 0")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.select(*columns).unionAll(terms.select(*columns).where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all sources of a language, and the 50 terms that each source overuses most."""
    return audit_sources(read_table(spark, tables_dir, "documents", "text", "lang", "source"))


#: The same audit in SQL, over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
langs AS (SELECT s.lang, count(k.term) AS v, coalesce(sum(k.total), 0) AS n FROM (SELECT DISTINCT lang FROM docs) s LEFT JOIN kept k USING (lang) GROUP BY s.lang),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS n FROM sources LEFT JOIN counts USING (lang, source) GROUP BY ALL),
prices AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS uses,
           1 + (1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT) // (s.n + 5 * l.v) AS p,
           1 + (1000000000 * (k.total + 5)::HUGEINT) // (l.n + 5 * l.v) AS q
    FROM sizes s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM prices x JOIN prices y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM prices WHERE uses > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
