"""Transcript question answering as batch jobs over tables.

Tables: ``transcripts`` (stored text per entity), ``recordings`` (audio per
entity), ``chunk_vectors`` (the vector store left by earlier runs) and
``questions`` (each with the asking entity and, usually, a query vector).

Models are callables supplied by the caller: a transcriber (bytes -> text),
a batch text encoder (list of texts -> list of vectors) and a text generator
(prompt -> text). The defaults below let the jobs run without any model: the
transcriber reports that none is configured, the encoder hashes words and
the generator answers with the context line that best overlaps the question.

Stores are append-only: a given store table is read as is, and additions go to
a folder that belongs to the rows of the input. So a rerun finds them there and
repeats no model call, and the given tables are never rewritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.retrieval import (build_prompt, call_model_isolated, chunk_text, embed_text,
                                        hashed_bag_of_words, knn_l2)
from quarry.session import new_run_dir
from quarry.sources.batches import kept_folder
from quarry.sources.tables import read_or_empty, read_table

EMBED_DIM = 16


def no_speech_model(content: bytes) -> str:
    """Default transcriber: no speech-to-text model is configured."""
    raise RuntimeError("no speech-to-text model configured")


_WORD = re.compile(r"\w+", re.UNICODE)


def extractive_answer(prompt: str) -> str:
    """Default generator: the context line sharing most words with the query."""
    try:
        context = prompt.split("\nContext:\n", 1)[1].split("\n\nUser Query:\n", 1)
        body, query = context[0], context[1].rsplit("\n\nAnswer:", 1)[0]
    except IndexError:
        raise ValueError("prompt has no context section") from None
    words = set(w.lower() for w in _WORD.findall(query))
    lines = [ln for ln in body.split("\n") if ln.strip()]
    if not lines:
        return ""
    return max(lines, key=lambda ln: (len(words & set(w.lower() for w in _WORD.findall(ln))), -lines.index(ln)))


def transcripts(spark, data_dir):
    return read_table(spark, data_dir, "transcripts")


def recordings(spark, data_dir):
    return read_table(spark, data_dir, "recordings")


def chunk_vectors(spark, data_dir):
    return read_table(spark, data_dir, "chunk_vectors")


def questions(spark, data_dir):
    return read_table(spark, data_dir, "questions")


class AppendOnlyStore:
    """A given table plus the rows that this and earlier runs appended under ``path``."""

    def __init__(self, spark: SparkSession, base: DataFrame, path: str):
        self.spark = spark
        self.base = base
        self.path = path

    def read(self) -> DataFrame:
        return self.base.unionByName(self.appended())

    def appended(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.base.schema)

    def append(self, df: DataFrame) -> None:
        df.select(*self.base.columns).write.mode("append").parquet(self.path)


def fill_transcripts(spark: SparkSession, store: AppendOnlyStore, media: DataFrame,
                     transcriber: Callable[[bytes], str] = no_speech_model) -> DataFrame:
    """Make sure every entity with a recording or transcript has a transcript.

    Stored transcripts are used as they are. Recordings of entities with no
    stored transcript are transcribed once each on the executors; successes
    are appended to the store before use, so a rerun transcribes nothing
    already stored. Returns (entity_id, origin, text, error).
    """
    stored = store.read()
    missing = media.join(stored.select("entity_id"), "entity_id", "left_anti")
    results = call_model_isolated(missing.select("entity_id", "content"), "entity_id", "content",
                                  transcriber, out="text", strip=False)
    # This run's calls only: earlier runs' transcripts are already stored.
    run_path = f"{store.path}_calls/{uuid.uuid4().hex}"
    results.write.parquet(run_path)
    done = spark.read.parquet(run_path)
    ok = done.filter(F.col("error").isNull())
    store.append(ok.select("entity_id", F.col("text"),
                           F.current_timestamp().cast("timestamp_ntz").alias("stored_at")))
    return (stored.select("entity_id", F.lit("stored").alias("origin"), "text",
                          F.lit(None).cast("string").alias("error"))
            .unionByName(done.select("entity_id", F.lit("transcribed").alias("origin"), "text", "error")))


def refresh_vectors(spark: SparkSession, store: AppendOnlyStore, texts: DataFrame,
                    encoder: Callable[[list[str]], list[list[float]]]) -> DataFrame:
    """Keep stored entities' vectors; chunk and embed entities with text but no
    vectors, append them to the store. The origin tells given vectors from those
    that this or an earlier run has built."""
    stored = store.read()
    new_entities = texts.join(stored.select("entity_id").distinct(), "entity_id", "left_anti")
    built = embed_text(chunk_text(new_entities, "entity_id", "text"), "chunk", encoder)
    built = built.withColumn("built_at", F.current_timestamp().cast("timestamp_ntz"))
    store.append(built)
    columns = ["entity_id", "chunk_id", "chunk", "embedding"]
    return (store.base.select(*columns, F.lit("reused").alias("origin"))
            .unionByName(store.appended().select(*columns, F.lit("built").alias("origin"))))


def nearest_chunks(qs: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, entity_id, rank, chunk_id, chunk, distance) for the k nearest
    chunks of each question's own entity."""
    best = knn_l2(qs, vectors, k, "entity_id", "query_id", "chunk_id")
    text = vectors.select("entity_id", "chunk_id", "chunk").dropDuplicates(["entity_id", "chunk_id"])
    return best.join(text, ["entity_id", "chunk_id"]).select(
        "query_id", "entity_id", "rank", "chunk_id", "chunk", "distance")


# ---------------------------------------------------------------------------
# Queries


def transcript_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_text(transcripts(spark, data_dir), "entity_id", "text")


def transcript_store(spark: SparkSession, data_dir: str, path: str | None = None) -> AppendOnlyStore:
    """The transcripts, and what has been added to them."""
    given = transcripts(spark, data_dir).select("entity_id", "text", "stored_at")
    return AppendOnlyStore(spark, given, path or kept_folder(spark, "transcripts", given, recordings(spark, data_dir)))


def vector_store(spark: SparkSession, data_dir: str, job: str, encoder: Callable | None, path: str | None = None) -> AppendOnlyStore:
    """The chunk vectors, and what a job has added to them with the default encoder.

    Vectors of different encoders don't compare, so one that the caller passes
    starts a store of its own unless a ``path`` names one.
    """
    given = chunk_vectors(spark, data_dir)
    if path is None:
        path = kept_folder(spark, job, given, transcripts(spark, data_dir)) if encoder is None else new_run_dir(spark, job)
    return AppendOnlyStore(spark, given, path)


def transcript_fill(spark: SparkSession, data_dir: str,
                    transcriber: Callable[[bytes], str] = no_speech_model,
                    store_path: str | None = None) -> DataFrame:
    """Transcripts of all entities. Later runs find what this one transcribes."""
    store = transcript_store(spark, data_dir, store_path)
    return fill_transcripts(spark, store, recordings(spark, data_dir), transcriber)


def question_embedding(spark: SparkSession, data_dir: str,
                       encoder: Callable | None = None) -> DataFrame:
    """Questions and transcript chunks embedded by one encoder, side by side:
    (kind, entity_id, item_id, text, embedding)."""
    encoder = encoder or hashed_bag_of_words(EMBED_DIM)
    q = questions(spark, data_dir).select(F.lit("question").alias("kind"), "entity_id",
                                          F.col("query_id").alias("item_id"), F.col("query").alias("text"))
    c = transcript_chunks(spark, data_dir).select(F.lit("chunk").alias("kind"), "entity_id",
                                                  F.col("chunk_id").cast("bigint").alias("item_id"),
                                                  F.col("chunk").alias("text"))
    return embed_text(q.unionByName(c), "text", encoder)


def chunk_vector_refresh(spark: SparkSession, data_dir: str, encoder: Callable | None = None,
                         store_path: str | None = None) -> DataFrame:
    """Vectors of all entities with text. Later runs find what this one builds."""
    store = vector_store(spark, data_dir, "vectors", encoder, store_path)
    return refresh_vectors(spark, store, transcripts(spark, data_dir), encoder or hashed_bag_of_words(EMBED_DIM))


def question_nearest_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_chunks(questions(spark, data_dir), chunk_vectors(spark, data_dir), 1).drop("rank")


def question_top3_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_chunks(questions(spark, data_dir), chunk_vectors(spark, data_dir), 3).select(
        "query_id", "rank", "chunk_id", "distance")


def prompts_for(qs: DataFrame, nearest: DataFrame) -> DataFrame:
    return nearest.join(qs.select("query_id", "query"), "query_id").select(
        "query_id", build_prompt(F.col("chunk"), F.col("query")).alias("prompt"))


def question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    qs = questions(spark, data_dir)
    return prompts_for(qs, question_nearest_chunk(spark, data_dir))


def generate_answers(spark: SparkSession, prompts: DataFrame, generate: Callable[[str], str],
                     path: str) -> DataFrame:
    """Call the generator once per prompt and store the answers at ``path``
    before returning them, so later reads never call the model again."""
    call_model_isolated(prompts, "query_id", "prompt", generate).write.parquet(path)
    return spark.read.parquet(path)


def answer_generation(spark: SparkSession, data_dir: str,
                      generate: Callable[[str], str] = extractive_answer) -> DataFrame:
    return generate_answers(spark, question_prompts(spark, data_dir), generate,
                            new_run_dir(spark, "answers"))


def answer_questions(spark: SparkSession, data_dir: str,
                     transcriber: Callable[[bytes], str] = no_speech_model,
                     encoder: Callable | None = None,
                     generate: Callable[[str], str] = extractive_answer) -> DataFrame:
    """Answer every question end to end, with a status per question.

    'not_found': the entity has neither a transcript nor a recording;
    'no_context': known entity without a qualifying chunk of its own;
    'error': the model failed; 'ok' otherwise. Questions without a stored
    vector are embedded with the encoder.
    """
    vec_store = vector_store(spark, data_dir, "answer_vectors", encoder)
    encoder = encoder or hashed_bag_of_words(EMBED_DIM)
    root = new_run_dir(spark, "answer_questions")
    qs = questions(spark, data_dir)
    tr_store = transcript_store(spark, data_dir)
    rec = recordings(spark, data_dir)
    fill_transcripts(spark, tr_store, rec, transcriber)
    texts = tr_store.read()
    refresh_vectors(spark, vec_store, texts, encoder)
    vectors = vec_store.read()

    missing_vec = embed_text(qs.filter(F.col("embedding").isNull()).drop("embedding"), "query", encoder)
    q_vec = qs.filter(F.col("embedding").isNotNull()).unionByName(missing_vec.select(*qs.columns))
    known = texts.select("entity_id").unionByName(rec.select("entity_id")).distinct().withColumn("__known", F.lit(True))
    # Only questions about known entities reach the search and the model.
    nearest_chunks(q_vec.join(known, "entity_id", "left_semi"), vectors, 1).write.parquet(f"{root}/nearest")
    nearest = spark.read.parquet(f"{root}/nearest")
    answers = generate_answers(spark, prompts_for(qs, nearest), generate, f"{root}/model_calls")
    out = (qs.select("query_id", "entity_id").join(known, "entity_id", "left")
           .join(nearest.select("query_id", "chunk_id"), "query_id", "left")
           .join(answers, "query_id", "left"))
    status = (F.when(F.col("__known").isNull(), F.lit("not_found"))
              .when(F.col("chunk_id").isNull(), F.lit("no_context"))
              .when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("ok")))
    out = out.withColumn("status", status)
    out.select("query_id", "entity_id", "status", "chunk_id",
               F.when(F.col("status") == "ok", F.col("answer")).alias("answer"),
               F.when(F.col("status") == "error", F.col("error")).alias("error")).write.parquet(f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")
