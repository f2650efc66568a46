"""The corpus operators applied to whole tables.

Each function takes (spark, tables_dir), reads the tables in that folder and returns one row per document,
page or vector, or one per finding, as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import find_leaks
from adpulse.llm.embedding_duplicates import embedding_duplicates
from adpulse.llm.language_id import held_out, identify_languages, learn_languages
from adpulse.llm.line_templates import drop_template_lines
from adpulse.llm.mixing import mix_sources
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.page_text import extract_page_text
from adpulse.llm.periodic_runs import collapse_runs
from adpulse.llm.ranked_search import best_documents
from adpulse.llm.repeated_text import drop_repeated_text
from adpulse.llm.token_counts import count_section_tokens, token_count
from adpulse.llm.token_files import read_token_files, write_token_files
from adpulse.llm.tokenizer import tokenizer_file
from adpulse.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls
from adpulse.sources.tables import read_table
from adpulse.workspace import new_run_dir, written

END_OF_DOCUMENT = 2

#: Which sites' pages go into the corpus.
SITE_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted on the encoding of the whole document."""
    return count_section_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back, with a checksum of each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; one of each group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; one of each group is kept."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_page_text(read_table(spark, tables_dir, "pages"))


def documents_without_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that follow a template shared by ten or more documents."""
    return drop_template_lines(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reading order of all documents in which small sources are repeated, up to four times."""
    n_tokens = token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens")
    docs = written(read_table(spark, tables_dir, "documents").select("doc_id", "source", n_tokens), "token-counts")
    return mix_sources(docs, F.col("n_tokens"), max_epochs=4)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, up to a fifth of its words changed."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cleaned = drop_repeated_text(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of its periodic runs, the one with most periods, and checksums of all of them
    and of the text without their repetitions."""
    found = collapse_runs(docs)
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    # Of equal exponents the smallest start and then the smallest period is the best.
    ranked = F.transform(
        "runs", lambda run: F.struct((run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"), run.alias("run"))
    )
    digests = found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.array_max(ranked)["run"].alias("best"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return digests.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every web page may go into the corpus, by the rules for its site."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
