"""Removal of template lines: lines that many documents share but for a few variable fields.

Lines are parsed like log messages, with a tree of fixed depth. The first level is the number of tokens,
the next ones are the leading tokens, where tokens that look variable count as equal. Within a leaf, the tokens
that recur in their places are fixed and all others variable. Lines with the same fixed tokens have one
template. Lines of templates that recur in many documents are dropped, and so are rare lines that are close to one.
Steps handle each token of a line once. Only rare lines that are far from the likeliest templates are compared with
more: with all those that share one of their rarest tokens, so that no template is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import written


VARIABLE = "<*>"
#: Tokens that are variable by their form: with a digit, an address, or a path.
VARIABLE_PATTERN = r"[0-9@]|://|^/"
WHITE_SPACE = " \t\n\x0b\f\r"
LEADING_TOKENS = 3
MIN_DOCS = 10
SIMILARITY = 0.8
CONTENT_PARTS = 4096


def line_tokens(line: Column) -> Column:
    """The tokens of a line that has any, with those that are variable by their form replaced."""
    tokens = F.split(F.btrim(line, F.lit(WHITE_SPACE)), r"\s+")
    return F.transform(tokens, lambda t: F.when(t.rlike(VARIABLE_PATTERN), VARIABLE).otherwise(t))


def _recurring(lines: DataFrame, key: str, min_docs: int) -> DataFrame:
    """Values of `key` that occur in at least `min_docs` different texts."""
    return lines.select(key, "content").distinct().groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select(key)


def _line_forms(texts: DataFrame, lines: DataFrame, min_docs: int) -> DataFrame:
    """`form, leaf, lines, contents, tokens` of each different line; contents has up to `min_docs` texts with it."""
    part = F.pmod("content", F.lit(CONTENT_PARTS)).alias("part")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "line"))).alias("at")
    parts = lines.groupBy("form", "leaf", part).agg(F.count("*").alias("lines"), F.slice(F.collect_set("content"), 1, min_docs).alias("contents"), first)
    contents = F.slice(F.flatten(F.collect_list("contents")), 1, min_docs).alias("contents")
    forms = parts.groupBy("form", "leaf").agg(F.sum("lines").alias("lines"), contents, F.min("at").alias("at"))
    wanted = forms.groupBy("at.doc_id").agg(F.collect_list(F.struct("form", "leaf", "lines", "contents", "at.line")).alias("wanted"))
    found = texts.join(wanted, "doc_id").select(F.split("text", "\n").alias("values"), F.explode("wanted").alias("of"))
    return found.select("of.form", "of.leaf", "of.lines", "of.contents", line_tokens(F.element_at("values", F.col("of.line") + 1)).alias("tokens"))


def _places(forms: DataFrame) -> DataFrame:
    """A row for each token of each form, with its place."""
    return forms.select("form", "leaf", F.size("contents").alias("texts"), F.posexplode("tokens").alias("place", "token"))


def _near_templates(tokens: DataFrame) -> DataFrame:
    """The `template` of every rare one that shares at least `least` tokens with a recurring one.

    `tokens` has a row `template, least, times, item` for each fixed token; `times` is null for rare templates.
    """
    # Every token points to the most frequent template that has it. A rare template is first compared with the one that
    # most of its tokens point to, and with that of its rarest token. This finds most of them, above all where many templates are alike.
    known = tokens.where("times IS NOT NULL").groupBy("item").agg(F.count("*").alias("n"), F.max_by("template", F.struct("times", "template")).alias("of"))
    tokens = written(tokens.join(known, "item", "left"), "template-tokens")
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "item")))
    sets = written(tokens.groupBy("template", "least", F.col("times").isNull().alias("rare")).agg(order.alias("items")), "templates")
    rare, recurring = sets.where("rare"), sets.where("NOT rare").select(F.col("template").alias("of"), F.col("items").alias("others"))

    def similar(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect(F.col("items.item"), F.col("others.item")))
        return pairs.join(rare, "template").join(recurring, "of").where(shared >= F.col("least")).select("template").distinct()

    votes = tokens.where("times IS NULL AND of IS NOT NULL").groupBy("template", "of").agg(F.count("*").alias("votes"), F.min("n").alias("n"))
    most, rarest = F.max_by("of", F.struct("votes", "of")), F.min_by("of", F.struct("n", "of"))
    found = written(similar(votes.groupBy("template").agg(F.explode(F.array_distinct(F.array(most, rarest))).alias("of"))), "similar-templates")

    # The others are compared with all templates that can be similar: two sets that share `least` items also share one
    # of those that are left when each gives up its `least - 1` most frequent items.
    def telling(items: str) -> Column:
        return F.explode(F.slice(F.col(f"{items}.item"), 1, F.size(items) - F.col("least") + 1)).alias("item")

    left = rare.join(found, "template", "left_anti").select("template", telling("items"))
    pairs = left.join(sets.where("NOT rare").select(F.col("template").alias("of"), telling("items")), "item").select("template", "of").distinct()
    return found.union(similar(pairs))


def _template_forms(forms: DataFrame, min_docs: int, similarity: float) -> DataFrame:
    """The `form` of every line that follows a recurring template."""
    key = ["leaf", "place", "token"]
    fixed = written(_places(forms).groupBy(key).agg(F.sum("texts").alias("n")).where(F.col("n") >= min_docs).select(key), "fixed-tokens")
    found = _places(forms).join(fixed, key).groupBy("form").agg(F.count("*").alias("fixed"), F.bit_xor(F.xxhash64("place", "token")).alias("hash"))
    template, least = F.xxhash64("leaf", "hash", "fixed").alias("template"), F.ceil(similarity * F.size("tokens")).cast("int").alias("least")
    # A line with fewer fixed tokens agrees with no template in enough places.
    of_template = written(forms.join(found, "form").select("form", "fixed", template, least, "contents").where("fixed >= least"), "of-template")
    texts = of_template.select("template", F.explode("contents").alias("content")).distinct()
    recurring = written(texts.groupBy("template").agg(F.count("*").alias("times")).where(F.col("times") >= min_docs), "recurring")
    examples = of_template.groupBy("template", "least").agg(F.min("form").alias("form")).join(recurring, "template", "left")
    tokens = _places(forms).join(examples, "form").join(fixed, key).select("template", "least", "times", F.xxhash64(*key).alias("item"))
    return of_template.join(recurring.select("template").union(_near_templates(tokens)), "template", "left_semi").select("form")


def template_lines(docs: DataFrame, min_docs: int, similarity: float, leading: int) -> DataFrame:
    """`doc_id, line` of every line, counted from 0, that follows a recurring template."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    parsed = texts.select("doc_id", "content", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    parsed = parsed.where(F.col("value").rlike(r"\S")).select("doc_id", "content", "line", line_tokens(F.col("value")).alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading)).alias("leaf")
    lines = written(parsed.select("doc_id", "content", "line", leaf, F.xxhash64("tokens").alias("form")), "lines")
    lines = written(lines.join(_recurring(lines, "leaf", min_docs), "leaf"), "lines")
    forms = written(_line_forms(texts, lines, min_docs), "forms")
    following = written(_template_forms(forms, min_docs, similarity), "template-forms")
    return lines.join(following, "form", "left_semi").select("doc_id", "line")


def drop_template_lines(docs: DataFrame, min_docs: int = MIN_DOCS, similarity: float = SIMILARITY, leading: int = LEADING_TOKENS) -> DataFrame:
    """Per document: `doc_id, text, n_lines, n_dropped`, the text without its template lines.

    A line is dropped if it follows a template whose lines occur in at least `min_docs` documents with
    different texts; copies of one document are no sign of a template. Tokens in fewer texts are variable. A line
    follows a template of its leaf if at least the share `similarity` of its tokens are the template's. Lines without tokens are kept. A null
    text stays null, with no lines. Other columns are ignored. doc_id has to be unique; documents without one
    keep all their lines.
    """
    docs = docs.select("doc_id", "text")
    dropped = template_lines(docs, min_docs, similarity, leading).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i))
    return docs.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
    )
