"""Ranked lexical search over a length-stratified index.

Documents are ranked for each item of a query set by the words they share:
rare words weigh more, repeats count less and less, and long documents less
than short ones. All arithmetic after the word weights is in whole numbers, so
ranks don't depend on the order of additions.

A document's length enters the score through one whole number, its normaliser.
Documents with equal normalisers form a stratum; within it, a word's postings
are held by their number of occurrences, so each impact is computed once for all
documents that share it. For an item, every stratum has a highest possible
score. Strata are visited from the highest down, until none left can reach the
last place on the list.

Tasks index the documents they hold, in parts of bounded size, and give the
best of each part; these are merged. The query set is read in blocks of bounded
size, each sent to the tasks once, and all documents are ranked for every block.

Words are runs of ASCII letters, digits and all characters beyond ASCII; only
A-Z are lower-cased. Defined results: a null or wordless text counts nowhere; a
document without an id counts in the statistics but is not returned; repeated
rows are documents of their own; query rows with one id are one item, those
without an id are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored
from pairlens.sources.tables import table_path

BLOCK_TERMS = 1_000_000
PART_POSTINGS = 3_000_000
PART_DOCUMENTS = 50_000
MERGE_SLICES = 64
# Letters and digits as they are, A-Z in lower case, other ASCII as spaces.
FOLD = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
RANKED = "item_id long, doc_id long, score long"


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


def query_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The different terms of each item, in blocks of at most ``BLOCK_TERMS`` terms and one item."""
    texts = (items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long"))
             .agg(F.collect_set(F.col("text").cast("string"))))
    block, size = {}, 0
    for item_id, held in texts.toLocalIterator():
        block[item_id] = {term for text in held for term in terms(text)}
        size += len(block[item_id])
        if size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(doc_id, length, terms, times) of every document with a word; terms are numbers of ``vocabulary``."""
    def rows(texts: Iterator[tuple[int, str]]) -> Iterator[tuple]:
        for doc_id, text in texts:
            words = terms(text)
            if words:
                found = {vocabulary[t]: n for t, n in Counter(words).items() if t in vocabulary}
                yield doc_id, len(words), list(found), list(found.values())

    return map_texts(id_and_text(docs, id_col, text_col), rows,
                     "doc_id long, length long, terms array<int>, times array<int>")


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of several ranges, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class StratifiedIndex:
    """Postings of some documents by (term, stratum, occurrences).

    ``normaliser`` belongs to documents; ``doc``, ``term`` and ``times`` are
    parallel arrays of postings.
    """

    def __init__(self, normaliser: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray):
        self.documents = len(normaliser)
        strata, stratum = np.unique(normaliser, return_inverse=True)
        self.strata = len(strata)
        order = np.lexsort((-times, stratum[doc], term))
        doc, term, times = doc[order], term[order], times[order]
        stratum = stratum[doc]
        # A group shares term, stratum and occurrences, and so its impact.
        changes = (np.diff(term, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0)
        group = np.flatnonzero(changes | (np.diff(times, prepend=-1) != 0))
        self.postings, self.group_first = doc, group
        self.group_size = np.diff(group, append=len(doc))
        self.impact = 1_000_000_000 * times[group] // (1000 * times[group] + 20 * strata[stratum[group]])
        # A list is a term's groups in one stratum, most occurrences first.
        lists = np.flatnonzero(changes[group])
        self.list_first, self.list_size = lists, np.diff(lists, append=len(group))
        self.list_stratum = stratum[group[lists]]
        self.list_term = term[group[lists]]

    def best(self, wanted: np.ndarray, weight: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the ``k`` best for the terms ``wanted``, ties to smaller ids."""
        first = np.searchsorted(self.list_term, wanted)
        count = np.searchsorted(self.list_term, wanted, "right") - first
        lists, weight = _ranges(first, count), np.repeat(weight, count)
        stratum = self.list_stratum[lists]
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, stratum, weight * self.impact[self.list_first[lists]])
        order = np.argsort(-bound, kind="stable")
        place = np.argsort(order)[stratum]
        by_visit = np.argsort(place, kind="stable")
        lists, weight, place = lists[by_visit], weight[by_visit], place[by_visit]
        score = np.zeros(self.documents, np.int64)
        last, visited, step, least = int((bound > 0).sum()), 0, 8, 1
        while visited < last and bound[order[visited]] >= least:
            now = slice(*np.searchsorted(place, [visited, visited + step]))
            groups = _ranges(self.list_first[lists[now]], self.list_size[lists[now]])
            gain = np.repeat(weight[now], self.list_size[lists[now]]) * self.impact[groups]
            np.add.at(score, self.postings[_ranges(self.group_first[groups], self.group_size[groups])],
                      np.repeat(gain, self.group_size[groups]))
            visited, step = visited + step, 2 * step
            if self.documents > k:
                least = max(1, np.partition(score, -k)[-k])
        found = np.flatnonzero(score >= least)
        found = found[np.lexsort((ids[found], -score[found]))][:k]
        return found, score[found]


def _search_parts(counted: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], documents: int,
                  words: int, k: int) -> DataFrame:
    """The ``k`` best documents of each part for each query (item_id, terms, weights)."""
    def ranked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, length = table["doc_id"].to_numpy(), table["length"].to_numpy()
        lists = table["terms"].combine_chunks()
        index = StratifiedIndex(50 + 50 * length * documents // words,
                                np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()),
                                lists.flatten().to_numpy().astype(np.int64),
                                table["times"].combine_chunks().flatten().to_numpy().astype(np.int64))
        items, docs, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item_id, wanted, weight in queries:
            found, score = index.best(wanted, weight, ids, k)
            items.append(np.full(len(found), item_id))
            docs.append(ids[found])
            scores.append(score)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (items, docs, scores)],
                                          names=["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            rows += batch.num_rows
            if size >= PART_POSTINGS or rows >= PART_DOCUMENTS:
                yield ranked(held)
                held, size, rows = [], 0, 0
        if rows:
            yield ranked(held)

    return counted.where("doc_id is not null").mapInArrow(run, RANKED)


def _top(found: DataFrame, k: int, *by: str) -> DataFrame:
    best = Window.partitionBy("item_id", *by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for each item (item_id, text)."""
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(items):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        counted = stored(term_counts(docs, vocabulary, id_col, text_col), "term_counts")
        documents, words = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        if not documents:
            continue
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        queries = []
        for item_id, held in block.items():
            wanted = np.array(sorted(vocabulary[t] for t in held), np.int64)
            wanted = wanted[weights[wanted] > 0]
            queries.append((item_id, wanted, weights[wanted]))
        found = _search_parts(counted, queries, documents, words, k)
        # Merged in two steps, no task reads more than a share of the parts' results.
        sliced = _top(found.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(MERGE_SLICES))), k, "slice")
        out = out.unionByName(_top(sliced.drop("slice", "rank"), k).select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest in wording to each benchmark item."""
    return search(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
