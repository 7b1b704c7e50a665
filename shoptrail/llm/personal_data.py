"""Personal data in texts by weakly supervised labelers, as DataFrame operations only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; these spans
always stay. Wider patterns give further candidates, such as spelled-out e-mail addresses and
phone numbers without a plus sign. Labelers that know nothing of the strict patterns vote on
each candidate for, against or not at all: the way it is written, gazetteers of domain endings,
card issuers and reserved addresses, and the words before it, which may announce such data or
other numbers, as of orders. Expectation maximisation over the few distinct
vote patterns estimates how reliable each labeler is and how likely each pattern is personal
data. With these as soft labels, a classifier learns from what the candidates look like and
which word stands before them, and decides which ones to add.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. Possessive quantifiers and the look-behinds, which skip places that a match
#: cannot start at, change no match but keep long runs of digits or letters from taking long.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns for candidates: spelled-out and long IP addresses, other signs in cards, phones without a plus sign.
WIDE = {
    "email": r"(?i)(?<![\w.@-])[\w.+-]{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[\w-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]{1,63}){1,5}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])|(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./-]{0,2}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Cheap tests that every text with a match of the kind passes.
MAY_HOLD = {"email": r"@|(?i)[\[(]at[\])]", "ip": r"[0-9]\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:", "card": r"[0-9][0-9\x20./-]{12}", "phone": r"[0-9][\x20().0-9-]{7}"}
#: Gazetteers: what such data begins or ends with; and what is reserved and belongs to nobody.
KNOWN = {"email": r"(?i)(?:\.|dot[\])]\x20?)(com|org|net|edu|gov|info|[a-z]{2})$", "ip": r"^([1-9]|2[0-9a-f]{3}:)", "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": r"^\(?[2-9]"}
RESERVED = {"email": r"(?i)@(localhost|invalid)\b", "ip": r"(?i)^((0|10|127|255|192\.168|169\.254)\.|0*:|f[cdef][0-9a-f]{2}:)", "card": r"^(0|1|9)", "phone": r"^\(?[01]"}
#: Ways of writing that such data has, and ones that it does not have. Card numbers have a check digit instead.
WRITTEN = {"email": r"(?i)^[\w.+-]*[a-z]", "ip": r"^[1-9a-fA-F]", "card": None, "phone": r"^\([0-9]{3}\)|^[0-9]{3}([.-])[0-9]{3}\1"}
MISWRITTEN = {"email": r"^[0-9.+-]+[^\w.+-]", "ip": r"(?:^|\.)0[0-9]|25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}\.", "card": None, "phone": r"^\([0-9]{3}[^)]|^[0-9]{3}\)"}
#: Words that announce such data, in front of it; and words that announce other numbers.
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel)(\s+(address|to|me|us|at))?\W*$",
    "ip": r"(?i)\b(ip|address|host|server|from)\W*$",
    "card": r"(?i)\b(card|visa|mastercard|credit|tarjeta|carte|karte)(\s+(number|no|nr))?\W*$",
    "phone": r"(?i)\b(phone|tel|telephone|call|cell|mobile|fax|telefon|tél|móvil)(\s+(number|no|nr|us|me|at))?\W*$",
}
OTHER_CUES = dict.fromkeys(KINDS, r"(?i)\b(order|invoice|ref|reference|id|serial|part|sku|isbn|item|version|ticket|tracking|batch)(\s+(number|no|nr|code))?\W*$")
#: Probability from which a candidate is added.
ACCEPT = 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a strict match is of its kind."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(0)) <= 255
        )
    n = F.length(_digits(match))
    if kind == "card":
        return n.between(14, 19) & F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))")
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _matches(texts: DataFrame, patterns: dict[str, str], valid: bool) -> DataFrame:
    """All matches with kind, start and end in characters, and the text before them."""
    rows = None
    for order, kind in enumerate(KINDS):
        # what lies between the matches tells where they are
        found = F.arrays_zip(
            F.regexp_extract_all("text", F.lit(patterns[kind]), F.lit(0)).alias("match"), F.split("text", patterns[kind], -1).alias("gap")
        )
        some = (
            texts.where(F.col("text").rlike(MAY_HOLD[kind]))
            .select("doc_id", "text_hash", F.lit(order).alias("kind"), F.posexplode(found).alias("i", "found"))
            .select("doc_id", "text_hash", "kind", "i", "found.match", F.length("found.gap").alias("gap"), F.right("found.gap", F.lit(40)).alias("before"))
            .where("match IS NOT NULL")
        )
        rows = some if rows is None else rows.union(some)
    so_far = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i"))
    keep = F.lit(True)
    if valid:
        for order, kind in enumerate(KINDS):
            keep = F.when(F.col("kind") == order, _valid(kind, F.col("match"))).otherwise(keep)
    # rows of repeated documents are one
    return rows.distinct().withColumn("end", so_far).withColumn("start", F.col("end") - F.length("match")).where(keep)


def _by_kind(patterns: dict[str, str | None], text: str) -> Column:
    out = F.lit(False)
    for order, kind in enumerate(KINDS):
        if patterns[kind]:
            out = F.when(F.col("kind") == order, F.col(text).rlike(patterns[kind])).otherwise(out)
    return out


def reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of being true for each vote pattern, by expectation maximisation.

    ``votes`` has patterns of -1 (against), 0 (no vote) and 1 (for) with their numbers. Labelers
    are taken as independent given the truth; the first estimate is their majority.
    """
    if not votes:
        return {}
    true = {v: min(0.95, max(0.05, 0.5 + 0.25 * sum(v))) for v, _ in votes}
    for _ in range(rounds):
        share = sum(n * true[v] for v, n in votes) / sum(n for _, n in votes)
        rate = {}
        for labeler in range(len(votes[0][0])):
            for said in (-1, 0, 1):
                heard = [(true[v], n) for v, n in votes if v[labeler] == said]
                # a labeler is right more often than not, as far as few votes tell
                rate[labeler, said] = (
                    (sum(n * t for t, n in heard) + 2 + said) / (sum(n * true[v] for v, n in votes) + 6),
                    (sum(n * (1 - t) for t, n in heard) + 2 - said) / (sum(n * (1 - true[v]) for v, n in votes) + 6),
                )
        for v, _ in votes:
            odds = math.log((share + 1e-6) / (1 - share + 1e-6)) + sum(math.log(rate[i, said][0] / rate[i, said][1]) for i, said in enumerate(v))
            true[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return true


def _added(texts: DataFrame) -> DataFrame:
    """Spans of the wide patterns that the classifier takes for personal data."""
    found = _matches(texts, WIDE, valid=False)
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    # a card number's last digit checks the others
    checked = F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))")
    card = F.col("kind") == KINDS.index("card")
    written = F.when(card, vote(checked, ~checked)).otherwise(vote(_by_kind(WRITTEN, "match"), _by_kind(MISWRITTEN, "match")))
    candidates = found.select(
        "doc_id", "text_hash", "kind", "start", "end",
        F.array(written, vote(_by_kind(KNOWN, "match") & ~_by_kind(RESERVED, "match"), _by_kind(RESERVED, "match")), vote(_by_kind(CUES, "before"), _by_kind(OTHER_CUES, "before"))).alias("votes"),
        F.array(
            F.regexp_replace(F.regexp_replace("match", "[0-9]", "9"), r"\p{L}+", "a"),
            F.lower(F.regexp_extract("before", r"([^\s]*)\s*$", 1)),
            written.cast("string"),
        ).alias("features"),
    ).checkpoint()
    by_pattern: dict[int, list] = {}
    for kind, votes, n in candidates.groupBy("kind", "votes").count().collect():  # at most 27 patterns of each kind
        by_pattern.setdefault(kind, []).append((tuple(votes), n))
    true = F.lit(0.0)
    for kind, votes in by_pattern.items():
        for pattern, p in reliabilities(sorted(votes)).items():
            true = F.when((F.col("kind") == kind) & (F.col("votes") == F.array(*map(F.lit, pattern))), p).otherwise(true)
    labelled = candidates.withColumn("true", true)
    totals = labelled.groupBy("kind").agg(F.sum("true").alias("yes"), F.sum(1 - F.col("true")).alias("no"))
    seen = labelled.select("*", F.posexplode("features").alias("place", "feature"))
    ratio = F.log((F.sum("true") + 0.5) / (F.sum(1 - F.col("true")) + 0.5))
    evidence = seen.groupBy("kind", "place", "feature").agg(ratio.alias("ratio"))
    span = ["doc_id", "text_hash", "kind", "start", "end"]
    prior = F.log((F.first("yes") + 0.5) / (F.first("no") + 0.5))
    odds = prior + F.sum(F.col("ratio") - F.log((F.col("yes") + 0.5) / (F.col("no") + 0.5)))
    return (
        seen.join(evidence, ["kind", "place", "feature"]).join(totals, "kind").groupBy(*span).agg(odds.alias("odds"))
        .where(F.col("odds") > math.log(ACCEPT / (1 - ACCEPT))).select(*span)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole ``text``.

    Returns doc_id, ``base`` and ``spans``: arrays of (start, kind, end), sorted, in characters
    with the end exclusive; kinds are places in ``KINDS``. ``base`` has the strict matches and
    ``spans`` also the added ones, which never overlap them. A missing text has none.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = _matches(texts, STRICT, valid=True).select("doc_id", "text_hash", "kind", "start", "end", F.lit(True).alias("base"))
    every = spans.union(_added(texts).withColumn("base", F.lit(False)))
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("base"), "kind")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & F.coalesce(after >= F.col("end"), F.lit(True))
    span = F.struct("start", "kind", "end")
    held = (
        every.withColumn("free", free).where("base OR free").groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.array_sort(F.collect_list(span)).alias("spans"))
    )
    held = held.withColumnsRenamed({"doc_id": "held_id", "text_hash": "held_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_hash") == F.col("held_hash"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return texts.drop("text").join(held, same, "left").select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")
