"""Secrets in texts: a random forest that removes false findings, as DataFrame operations only.

Every long run of key-like characters with a digit or mixed case is a candidate, and so is
whatever is assigned to a name for secrets, such as a short password. A candidate is
described by its length, how often it changes between lower case, capitals, digits and signs,
how much of it is made of words that the corpus uses, whether it is part of a path or address,
and the words before it. The forest learns from labelled findings which candidates are secrets.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Names that secrets are assigned to.
NAMES = r"(?:token|secret(?:.?access)?(?:.?key)?|passw(?:or)?d|pwd|api.?key|private.?key|auth|bearer|credential)s?[\"']?"
#: Values of any length behind such a name: all between quotes, or up to a space or the next name of a list.
ASSIGNED = (
    rf"(?<=[:=][ \t]{{0,8}}[\"']?)(?<=(?i:{NAMES})[ \t]{{0,8}}[:=]{{1,2}}[ \t]{{0,8}}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')"
    r"|(?![:=])[^\s\"'<>&;,]+(?:[&;,](?![\w.-]{1,40}[:=])[^\s\"'<>&;,]+){0,20}(?<![.:)\]}]))"
)
#: Other values: 16 characters or more between which no word ends. An equals sign ends a name, or pads a value.
LONG = (
    r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*+[0-9]|[A-Z0-9+/_.@-]*+[a-z][a-z0-9+/_.@-]*+[A-Z])"
    r"[A-Za-z0-9+/_.@-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=.@-]))?+"
)
CANDIDATE = f"{ASSIGNED}|{LONG}"
#: A name for secrets at the end of the text before a candidate.
NAMED = rf"(?i){NAMES}\s*[:=]{{0,2}}\s*[\"']?$"
FEATURES = ["length", "digits", "changes", "known", "path", "assigned", "quoted", "named"]
#: Labelled findings that the forest is fitted on, at most.
MAX_LABELLED = 50_000
#: How often the corpus has to use a word for it to be in the dictionary.
MIN_USES = 5


def candidates(docs: DataFrame) -> DataFrame:
    """All candidates with document, place in characters (end exclusive), features and text before."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = F.arrays_zip(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("match"), F.split("text", CANDIDATE, -1).alias("gap"))
    rows = (
        texts.select("doc_id", "text_hash", F.posexplode(found).alias("i", "found"))
        .select("doc_id", "text_hash", "i", "found.match", F.length("found.gap").alias("gap"), F.right("found.gap", F.lit(40)).alias("before"))
        .where("match IS NOT NULL").distinct()
    )
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(in_order)
    # a long name is a candidate itself, and stands before its value all the same
    rows = rows.withColumns({"end": end, "before": F.right(F.concat(F.coalesce(F.lag("match").over(in_order), F.lit("")), "before"), F.lit(40))})
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace("match", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9"), "[^aA9]+", "-")
    return rows.select(
        "doc_id", "text_hash", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before",
        F.length("match").cast("double").alias("length"),
        (F.length(F.regexp_replace("match", "[^0-9]", "")) / F.length("match")).alias("digits"),
        (F.length(kinds) / F.length("match")).alias("changes"),
        F.col("match").rlike(r"/.*/|@|\.[a-z]{2,4}$").cast("double").alias("path"),
        F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike(r"[\"']$").cast("double").alias("quoted"),
        F.col("before").rlike(NAMED).cast("double").alias("named"),
    )


def with_dictionary(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``known``, the share of a candidate that is made of words the corpus uses."""
    runs = found.select("match", F.explode(F.regexp_extract_all("match", F.lit(r"\p{L}{3,}|^\p{L}{1,2}$"), F.lit(0))).alias("word")).distinct().withColumn("word", F.lower("word"))
    # counted before the join, so that only each task's distinct words are shuffled
    used = docs.select(F.explode(F.split(F.lower("text"), r"[ \t\n\r.,;:!?]+")).alias("word")).groupBy("word").count().where(F.col("count") >= MIN_USES)
    covered = runs.join(used, "word").groupBy("match").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "match", "left").withColumn("known", F.least(F.lit(1.0), F.coalesce(F.col("covered") / F.length("match"), F.lit(0.0)))).drop("covered")


def clear_cases() -> Column:
    """1 for what is plainly a secret, 0 for what is plainly none, NULL for all between.

    A mixed value assigned to a name for secrets is one, if it is long or has letters and
    digits; numbers, addresses, dates, words of the corpus, variables and calls are not. It
    stands in for reviewed findings where there are none.
    """
    both = (F.col("length") >= 8) & (F.col("digits") > 0) & (F.col("digits") < 1)
    mixed = (F.col("changes") > 0.2) & ((F.col("length") >= 20) | both)
    no_value = (F.col("digits") == 0) & (F.col("known") > 0.9) | F.col("match").rlike(r"^\$\{?\w+\}?$|^[A-Za-z_]\w*(\.\w+)*\(|^\w+(\.\w+)+\[")
    plain = (F.col("digits") == 1) | F.col("match").rlike(r"^[0-9.+/-]+$|^[\w.+-]+@[\w-]+(\.[\w-]+)+$|^https?:")
    return F.when(no_value, 0.0).when((F.col("named") == 1) & (F.col("assigned") == 1) & mixed, 1.0).when(plain & (F.col("named") == 0), 0.0)


def find_secrets(docs: DataFrame, label: Column | None = None, least: float = 0.5, seed: int = 0) -> DataFrame:
    """Secrets in the whole texts of ``docs``.

    ``label`` tells true from false findings by any column of :func:`candidates`, for instance
    by a reviewed list of values, and is NULL where unknown; :func:`clear_cases` by default.
    Returns doc_id, start, end (characters, end exclusive), ``secret`` as SHA-256 and its
    probability, from ``least`` on. If all labels are alike there is nothing to learn and the
    label itself decides. A missing text has no secrets; repeated rows are one document.
    """
    found = with_dictionary(candidates(docs).checkpoint(), docs).withColumn("label", clear_cases() if label is None else label).checkpoint()
    known = found.where("label IS NOT NULL")
    n, n_true = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if 0 < n_true < n:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        # half for each label, so that neither a rare label nor a much repeated secret is left out
        half, draw = MAX_LABELLED // 2, F.xxhash64("doc_id", "text_hash", "start", F.lit(seed))
        true, false = [known.where(F.col("label") == value).orderBy(draw, "doc_id", "start").limit(half) for value in (1, 0)]
        sample = true.union(false)
        # the copy is without the training summary, whose session cannot always be sent to tasks
        model = RandomForestClassifier(numTrees=50, maxDepth=6, seed=seed).fit(vectors.transform(sample)).copy()
        judged = model.transform(vectors.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    else:
        judged = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    return judged.where(F.col("probability") >= least).select("doc_id", "start", "end", F.sha2("match", 256).alias("secret"), "probability")
