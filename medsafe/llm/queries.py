"""The corpus operators over a folder of Parquet tables, with the parameters of production runs."""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medsafe.llm import alignment, chat, decontamination, digests, extraction, language, mixing, perplexity, pii, prefix_trie, secrets, similarity, token_counts, toxicity
from medsafe.llm.spans import checksum
from medsafe.llm.storage import stored
from medsafe.llm.words import frame, held_out

TOXIC = 0.3
#: Tokens that fit a training example.
CONTEXT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def span_columns(spans: str, kinds: Sequence[str], base: Sequence[str], least: float = 0.0) -> list[Column]:
    """Number of spans of each ``base`` kind, the checksum of their list, and the list of all spans.

    Only spans with a score of at least ``least`` count as found by patterns.
    """
    def listed(own: Column) -> Column:
        keyed = F.transform(own, lambda s: F.struct(s["start"], F.array_position(F.lit(list(kinds)), s["kind"]), s["end"], s["kind"]))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = F.col(spans)

    sure = F.filter(found, lambda s: s["kind"].isin(list(base)) & (s["score"] >= least))

    def number(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [*map(number, base), F.sha2(listed(sure), 256).alias("base_sha256"), listed(found).alias("spans")]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(toxicity.labelled_for_training(docs, _table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    find = secrets.secret_finder(secrets.default_network(), mask=False)
    found = _table(spark, folder, "documents").select("doc_id", find("text")["spans"].alias("found"))
    return found.select("doc_id", *span_columns("found", secrets.KINDS, ("assign", "access", "hex")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mix of the corpus's own size, in which no source repeats more than twice."""
    mixed = mixing.mixed_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return similarity.similar_documents(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict of every document, by bands set from the labels outside the held-out quarter."""
    return perplexity.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    find = language.language_finder(language.learn(docs.where(~held_out(F.col("doc_id")))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), find("text").alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score", "f.spans")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    find = pii.personal_data_finder(pii.default_tagger())
    found = _table(spark, folder, "documents").select("doc_id", find("text")["spans"].alias("found"))
    return found.select("doc_id", *span_columns("found", pii.KINDS, pii.KINDS, least=1.0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extraction.main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


@F.pandas_udf(StructType().add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add("loss_sha256", "string"))
def _read_back(formatted: pd.Series, masks: pd.Series) -> pd.DataFrame:
    out = []
    for text, mask in zip(formatted, masks, strict=True):
        turns = chat.read_turns(text)
        learned = "".join(chat.unescaped(text[m["start"] : m["end"]]) for m in mask)
        out.append((len(turns), checksum("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), checksum(learned)))
    return frame(out, ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of each formatted conversation, read back from the formatted text."""
    formatted = chat.format_conversations(chat.replies_in_order(conversations))
    read = formatted.select(
        F.when(F.col("tree") != -(2**63), F.col("tree")).alias("conv_id"),
        _read_back("formatted", "mask").alias("r"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select("conv_id", "r.*", "formatted_chars")


def prefix_savings(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each distinct beginning of the conversations, what a prefix cache saves below it, and a checksum of those that end there."""
    trie = prefix_trie.conversation_trie(conversations, ids)
    ends = digests.id_list_checksums(trie.ends, "node", "conv_id")
    return trie.nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """How two tokenizers cut each document: their tokens, where these end together, and how usual the linked pairs are.

    The tokenizer files are those of ``TOKENIZER_DIR`` unless paths are given.
    """
    files = alignment.read_vocabularies(byte_tokenizer or tokenizer_file("byte_bpe_50k.tiktoken"), piece_tokenizer or tokenizer_file("piece_bpe_32k.model"))
    return alignment_counts(_table(spark, folder, "documents"), files)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def alignment_counts(docs: DataFrame, vocabularies: alignment.Vocabularies, chunk: int = alignment.CHUNK) -> DataFrame:
    """Counts and a checksum of the aligned tokens of every document."""
    whole = F.col("text_id").isNull()
    runs = alignment.aligned_runs(docs.select("doc_id", "text"), vocabularies, chunk)
    runs = stored(runs.select(
        "doc_id", "text_id", "place", "valid", "n_a", "n_b", "n_groups", "a", "b",
        F.when(~whole, F.col("groups")).alias("groups"), F.when(whole & (F.col("n_a") > 0), F.sha2("groups", 256)).alias("sha256"),
    ), "aligned_runs")
    broken = runs.where(~F.col("valid") & ~whole).select("text_id").distinct()
    long = runs.where(~whole).join(broken, "text_id", "left_anti")
    used = runs.where(whole).unionByName(long)
    counted = stored(alignment.with_link_counts(used.drop("groups"), alignment.link_counts(used)).drop("a", "b"), "counted_links")
    sums = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]
    digests_of_long = digests.joined_checksums(long.where("groups != ''"), "text_id", "place", "groups", ";")
    of_long = counted.where(~whole).groupBy("text_id").agg(*(F.sum(c).alias(c) for c in sums)).join(digests_of_long, "text_id", "left")
    every_long = runs.where(~whole).select("doc_id", "text_id").distinct().join(of_long, "text_id", "left").drop("text_id")
    found = counted.where(whole).select("doc_id", *sums, "sha256").unionByName(every_long)
    return found.select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums[:3]), F.coalesce("n_groups", F.lit(0)).alias("n_links"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in sums[3:]), F.coalesce("sha256", F.lit("")).alias("groups_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context; the tokenizer file is that of ``TOKENIZER_DIR`` unless a path is given."""
    count = token_counts.token_counter(token_counts.counting_table(tokenizer or tokenizer_file("word_bpe_49k.json")))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
