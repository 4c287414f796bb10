"""Find the documents that match a question best, to give a language model as context.

Documents are ranked by BM25 within their tag. A tag's documents and questions are dealt
into blocks, and each task scores one block of questions against one block of documents,
so that a large tag spreads over many tasks and only each block's best documents move on.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.operators.pairs import latest_questions, pair_documents
from qacorpus.operators.topk import top_k_per_group
from qacorpus.plans.clean import DEFAULT_TAGS, Tags, clean_inputs
from qacorpus.session import scratch_path

# Scoring runs in executor-side Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_K = 5
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
DOCUMENTS_PER_BLOCK = 20_000
QUESTIONS_PER_BLOCK = 5_000
POSTINGS = "tag string, document_block long, word string, documents array<long>, gains array<double>"
MATCHES = "tag string, question_id long, document_id long, score double"


def words(*texts: str):
    """All words of the given columns: runs of letters, marks and numbers, in lower case."""
    text = F.concat_ws(" ", *texts)
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1), F.lower)


def word_postings(documents: pa.Table) -> pa.Table:
    """One row for each word of a block of documents: word, the documents that hold it, and what it gains each of them.

    ``documents`` has document_id, text (words joined by a space) and norm. A gain still lacks the word's rarity.
    """
    texts = pc.split_pattern(documents["text"].combine_chunks(), " ")
    row = pc.list_parent_indices(texts).to_numpy()
    word = texts.flatten().dictionary_encode()
    held, n = np.unique(word.indices.to_numpy().astype(np.int64) * len(texts) + row, return_counts=True)
    of, row = np.divmod(held, len(texts))
    gains = (SATURATION + 1) * n / (n + documents["norm"].to_numpy()[row])
    ends = pa.array(np.searchsorted(of, np.arange(len(word.dictionary) + 1)), pa.int32())
    return pa.table({
        "tag": pa.repeat(documents["tag"][0], len(word.dictionary)),
        "document_block": pa.repeat(documents["document_block"][0], len(word.dictionary)), "word": word.dictionary,
        "documents": pa.ListArray.from_arrays(ends, pa.array(documents["document_id"].to_numpy()[row])),
        "gains": pa.ListArray.from_arrays(ends, pa.array(gains))})


def block_matches(questions: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """The best ``k`` documents of a block for each question of a block, ties to the smaller id."""
    lists = postings["documents"].combine_chunks()
    documents, row = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sizes = pc.list_value_length(lists).to_numpy()
    weight = postings["gains"].combine_chunks().flatten().to_numpy() * np.repeat(postings["rarity"].to_numpy(), sizes)
    ends = np.cumsum(sizes)
    slices = {w: slice(a, b) for w, a, b in zip(postings["word"].to_pylist(), ends - sizes, ends, strict=True)}
    found = []
    for question, asked in zip(questions["question_id"].to_pylist(), questions["words"].to_pylist(), strict=True):
        score = np.zeros(len(documents))
        for word in sorted(asked):
            if word in slices:
                score[row[slices[word]]] += weight[slices[word]]
        # Only scores that can round to one of the best k are sorted.
        least = np.partition(score, -k)[-k] - 2e-6 if k < len(score) else 0
        hits = np.flatnonzero((score > 0) & (score >= least))
        score = np.round(score[hits], 6)
        best = np.lexsort((hits, -score))[:k]
        found.append((np.full(len(best), question), documents[hits[best]], score[best]))
    ids, matches, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    tag = questions["tag"][0].as_py()
    return pa.table({"tag": pa.array([tag] * len(ids), pa.string()), "question_id": pa.array(ids, pa.int64()),
                     "document_id": pa.array(matches, pa.int64()), "score": pa.array(scores, pa.float64())})


def match_documents(questions: DataFrame, documents: DataFrame, k: int = DEFAULT_K,
                    documents_per_block: int = DOCUMENTS_PER_BLOCK, questions_per_block: int = QUESTIONS_PER_BLOCK) -> DataFrame:
    """The ``k`` documents of its tag that match each question best: tag, question_id, rank, document_id, score.

    ``questions`` has tag, question_id and its distinct words, ``documents`` tag, document_id
    and words; ids are unique within a tag. Documents that share no word with a question are
    left out. Each block of documents is indexed once, and the index is kept in the work
    folder. There are as many tasks as blocks, so that a task holds few blocks however many there are.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "word-postings")
    tags = documents.groupBy("tag").agg(
        F.count(F.lit(1)).alias("documents"), F.avg(F.size("words")).alias("mean"),
        F.ceil(F.count(F.lit(1)) / documents_per_block).alias("document_blocks")).join(
        questions.groupBy("tag").agg(F.ceil(F.count(F.lit(1)) / questions_per_block).alias("question_blocks")), "tag").checkpoint()
    n_blocks, n_pairs = (max(1, n or 0) for n in tags.agg(
        F.sum("document_blocks"), F.sum(F.col("document_blocks") * F.col("question_blocks"))).first())

    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.size("words") / F.col("mean"))
    block = F.pmod(F.xxhash64("document_id"), "document_blocks").alias("document_block")
    texts = documents.where(F.size("words") > 0).join(F.broadcast(tags), "tag").select(
        "tag", block, "document_id", F.array_join("words", " ").alias("text"), norm.alias("norm"))
    wanted = questions.select("tag", F.explode("words").alias("word")).distinct()
    texts.repartition(n_blocks, "tag", "document_block").groupBy("tag", "document_block").applyInArrow(
        word_postings, POSTINGS).join(wanted, ["tag", "word"], "left_semi").write.parquet(path)
    postings = spark.read.schema(POSTINGS).parquet(path)

    holders = postings.groupBy("tag", "word").agg(F.sum(F.size("documents")).alias("holders")).join(F.broadcast(tags), "tag")
    rarity = F.log(1 + (F.col("documents") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted = postings.join(holders.select("tag", "word", rarity.alias("rarity")), ["tag", "word"])

    def every(side: str):
        """One row for each block of the other side."""
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}_blocks") - 1)).alias(f"{side}_block")

    keys = ["tag", "question_block", "document_block"]
    asked = questions.join(F.broadcast(tags), "tag").select(
        "tag", "question_id", "words", F.pmod(F.xxhash64("question_id"), "question_blocks").alias("question_block"), every("document"))
    held = weighted.join(F.broadcast(tags.select("tag", "question_blocks")), "tag").select(*weighted.columns, every("question"))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"tag": pa.array([], pa.string()), "question_id": pa.array([], pa.int64()),
                             "document_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return block_matches(left, right, k)

    matches = asked.repartition(n_pairs, *keys).groupBy(*keys).cogroup(
        held.repartition(n_pairs, *keys).groupBy(*keys)).applyInArrow(match, MATCHES)
    ranked = top_k_per_group(matches, ["tag", "question_id"], [F.desc("score"), F.asc("document_id")], k, salt=1)
    return ranked.select("tag", "question_id", "rank", "document_id", "score")


def retrieve_context_documents(spark: SparkSession, root: str, tags: Tags = DEFAULT_TAGS, k: int = DEFAULT_K) -> DataFrame:
    """For every unanswered question of the chosen tags, the ``k`` clean documents that match its title best.

    The words of documents and questions are written once to the work folder, since counts and scores both need them.
    """
    question_items, answer_items = clean_inputs(spark, root, tags)
    documents = pair_documents(question_items, answer_items).select(
        "tag", F.col("question_id").alias("document_id"), words("title", "question_body", "answer_body").alias("words"))
    answered = answer_items.where("answer_id is not null").select("tag", "question_id").distinct()
    questions = latest_questions(question_items, ["title"]).join(answered, ["tag", "question_id"], "left_anti").select(
        "tag", "question_id", F.array_distinct(words("title")).alias("words"))
    written = []
    for name, rows in (("question-words", questions), ("document-words", documents)):
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        written.append(spark.read.schema(rows.schema).parquet(path))
    return match_documents(*written, k)
