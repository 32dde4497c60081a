"""Drop lines that recur across documents, found as templates in a tree.

A template is a line in which some fields vary: words with digits always, and
besides them any fifth of the words. Lines of one length that agree in the rest
share a template, as "Posted by ann on 3 May" and "Posted by joe on 17 May" do.
Lines that are mostly numbers say nothing without them, so they recur only if
their exact text does. The first document that has a line keeps it; later
documents lose theirs.

Lines that differ in numbers only are folded into one at once. The others go
down a tree of fixed depth: first by their number of words, then by their
leading words, of which each level adds some. In each node the earliest line
stays and stands for its template; lines of later documents that are alike go,
and the rest part further down. So a line meets one other at each level,
however many lines begin alike. A second tree reads the lines that are left
from their end, for templates whose first words vary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.tables import join_frequent, settle

# One word in so many may vary, besides words with digits.
VARIABLE_ONE_IN = 5

# Words without digits that lines must share, and half of their words at least.
LEAST_CONSTANT = 3

# Words that lines of one node share, level by level, but half of a line at most.
LEVELS = (3, 6, 12)

_DIGITS = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_FIELD = "<*>"


def _words(line: Column) -> Column:
    return F.filter(F.split(line, r"\s+"), lambda word: word != "")


def _enough(constant: Column, words: Column) -> Column:
    return (constant >= LEAST_CONSTANT) & (constant * 2 >= F.size(words))


def _node(words: Column, level: int, from_end: bool) -> Column:
    """The node of a line at one level of a tree."""
    size = F.size(words)
    depth = F.least(F.lit(LEVELS[level]), F.floor(size / 2).cast("int"))
    return F.xxhash64(size, F.slice(words, size - depth + 1 if from_end else F.lit(1), depth))


def _alike(words: Column, others: Column) -> Column:
    """Whether two lines of one length share a template."""
    same = F.filter(F.zip_with(words, others, lambda a, b: F.when(a == b, a)), lambda word: word.isNotNull())
    constant = F.size(F.filter(same, lambda word: word != F.hash(F.lit(_FIELD))))
    return ((F.size(words) - F.size(same)) * VARIABLE_ONE_IN <= F.size(words)) & _enough(constant, words)


def _parsed(line: Column, line_no: Column) -> Column:
    opened = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _DIGITS, _FIELD)).otherwise(line)

    def template(words: Column) -> Column:
        general = F.struct(
            line_no.alias("line_no"),
            F.xxhash64(words).alias("template"),
            F.transform(words, lambda word: F.hash(word)).alias("words"),
        )
        exact = F.struct(
            line_no.alias("line_no"),
            F.xxhash64(_words(line)).alias("template"),
            F.array().cast("array<int>").alias("words"),
        )
        constant = F.size(F.filter(words, lambda word: word != _FIELD))
        return F.when(_enough(constant, words), general).otherwise(exact)

    return F.when(line.rlike(r"[\p{L}\p{N}]"), F.get(F.transform(F.array(_words(opened)), template), F.lit(0)))


def line_templates(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line_no, template, words)`` for each line that has
    a letter or digit, lines counted from 0.

    ``template`` is a hash of the line with its numbers left open, ``words``
    are hashes of its words. For lines that are mostly numbers or very short,
    ``template`` is a hash of the exact words, and ``words`` is empty.
    """
    lines = F.transform(F.split("text", "\n"), _parsed)
    parsed = F.inline(F.filter(lines, lambda line: line.isNotNull()))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), parsed)


def _lines_with_company(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``(template, first_doc, words)`` of lines that share a first node, in
    either tree, with another template. ``counts`` tells their first documents."""
    words = F.col("words")
    nodes = F.array(*(F.struct(F.lit(end).alias("end"), _node(words, 0, end).alias("node")) for end in (False, True)))
    placed = lines.where(F.size("words") >= VARIABLE_ONE_IN).select("template", F.inline(nodes))
    shared = placed.groupBy("end", "node").agg(
        F.min("template").alias("low"), F.max("template").alias("high"), F.count("*").alias("n")
    )
    shared = settle(shared.where("low < high").select(F.xxhash64("end", "node").alias("node"), "n"), "shared-nodes")
    wanted = join_frequent(placed.select("template", F.xxhash64("end", "node").alias("node")), shared, "node")
    # one copy of each is enough, so frequent lines don't meet in one task
    first = counts.join(wanted.select("template").distinct(), "template", "left_semi")
    copies = lines.join(first.select("template", F.col("first_doc").alias("doc_id")), ["template", "doc_id"])
    return copies.groupBy("template").agg(F.min("doc_id").alias("first_doc"), F.first("words").alias("words"))


def _down_the_tree(lines: DataFrame, from_end: bool) -> DataFrame:
    """``(template, kept)``: lines that go, each with the one that stays for it.

    ``lines`` may tell in ``holds`` which of them stay for others already.
    """
    gone = []
    for level in range(len(LEVELS)):
        placed = lines.withColumn("node", _node(F.col("words"), level, from_end))
        nodes = placed.groupBy("node").agg(
            F.count("*").alias("n"), F.min(F.struct("first_doc", "template", "words")).alias("earliest")
        )
        # a line that is alone here is alone further down
        nodes = settle(nodes.where("n > 1"), "line-nodes")
        goes = (
            (F.col("first_doc") > F.col("earliest.first_doc"))
            & ~F.col("holds")
            & _alike(F.col("words"), F.col("earliest.words"))
        )
        met = join_frequent(placed, nodes, "node").where("template != earliest.template")
        met = settle(
            met.select("template", "first_doc", "words", "holds", F.when(goes, F.col("earliest.template")).alias("kept")),
            "compared-lines",
        )
        gone.append(met.where("kept is not null").select("template", "kept"))
        lines = met.where("kept is null").drop("kept")
    return reduce(DataFrame.unionByName, gone)


def varied_templates(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``(template)`` of lines for which an alike line of an earlier document stays."""
    pool = settle(_lines_with_company(lines, counts), "lines-with-company")
    forward = _down_the_tree(pool.withColumn("holds", F.lit(False)), from_end=False)
    holders = forward.select(F.col("kept").alias("template")).distinct().withColumn("holds", F.lit(True))
    left = pool.join(forward, "template", "left_anti").join(holders, "template", "left")
    backward = _down_the_tree(left.withColumn("holds", F.coalesce("holds", F.lit(False))), from_end=True)
    return forward.unionByName(backward).select("template")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line_no)`` of lines that an earlier document has.

    Documents are in the order of ``doc_id``. A line that recurs only inside
    one document is not listed, nor are lines of null texts or null ids.
    """
    lines = settle(line_templates(docs.where("doc_id is not null")), "line-templates")
    counts = lines.groupBy("template").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    counts = settle(counts, "template-counts")
    varied = varied_templates(lines, counts).withColumn("varied", F.lit(True))
    again = counts.join(varied, "template", "left").where("varied or first_doc < last_doc").drop("last_doc")
    places = lines.select("doc_id", "text_hash", "line_no", "template")
    found = join_frequent(places, settle(again, "recurring-templates"), "template")
    return found.where("varied or doc_id > first_doc").select("doc_id", "text_hash", "line_no")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``.

    A line goes only if an earlier document keeps one of the same template.
    Lines without letters and digits, such as blank ones, are layout and stay.
    Every row stays, with an empty text if all its lines recur. ``n_chars``,
    if there is such a column, counts the new text where lines were dropped.
    Other columns, null texts and rows with a null id stay as they are. Rows
    that share an id are one document: they take no lines from each other.
    """
    dropped = (
        recurring_lines(docs)
        .groupBy(F.col("doc_id").alias("_dropped_from"), F.col("text_hash").alias("_dropped_text"))
        .agg(F.collect_set("line_no").alias("_dropped_lines"))
    )
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped_lines"))
    text = F.when(
        F.col("_dropped_lines").isNotNull(), F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    ).otherwise(F.col("text"))
    same = (docs["doc_id"] == dropped["_dropped_from"]) & (F.xxhash64(docs["text"]) == dropped["_dropped_text"])
    edited = docs.join(dropped, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        counted = F.when(F.col("_dropped_lines").isNotNull(), chars).otherwise(F.col("n_chars"))
        edited = edited.withColumn("n_chars", counted)
    return edited.select(*docs.columns)
